"""Load a byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

END_OF_TEXT = "<|endoftext|>"
# Pre-tokenisation regex for byte-level BPE. Merges never cross pre-token boundaries.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a BPE rank file, using the next unused id for the end-of-text token.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``. Only the driver needs the
    file; operators broadcast the vocabulary to the executors.
    """
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"give the path of a rank file, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY)
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        Path(path).name,
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={END_OF_TEXT: max(ranks.values()) + 1},
    )
