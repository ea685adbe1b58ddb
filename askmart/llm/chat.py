"""Split conversations into training windows within a token budget, using DataFrame functions.

The cumulative token count is divided into strides, and each turn is assigned to the stride in which
it ends. A stride's turns are the new turns of one window. The stride length is the budget minus the
system turn and the history allowance, leaving space to prepend both as context. The loss mask
covers only new assistant turns, so each is trained on exactly once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    get,
    greatest,
    inline,
    lit,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from askmart.llm import chat_template
from askmart.operators.ordering import scan_groups

SYSTEM, ASSISTANT = "system", "assistant"

# Approximate a token as up to four letters or digits, or any other non-whitespace character.
_TOKEN_PATTERN = r"[\p{L}\p{N}]{1,4}|\S"


def estimate_token_count(text: Column) -> Column:
    """Estimate the number of subword tokens in a text."""
    return regexp_count(text, lit(_TOKEN_PATTERN))


def build_chat_windows(
    conversations: DataFrame,
    budget: int = 1_024,
    history: int = 256,
    tokens: Column | None = None,
) -> DataFrame:
    """Format ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), one row per window.

    Rows are ordered by ``turn``, nulls last, then by role and text; duplicates are separate turns.
    A null role or text is treated as empty, and null ids form one conversation. The first system
    turn is prepended to every later window. Turns are never truncated: one that exceeds the budget
    gets its own window. Conversations of any length are distributed across tasks. Empty input
    produces no windows, and other columns are ignored.

    Args:
        budget: maximum tokens per window, including template tokens.
        history: maximum tokens of earlier turns to repeat as context.
        tokens: expression for the token count of a row's text, overriding ``estimate_token_count``.

    Returns:
        conv_id, first_turn: the conversation and 1-based position of the window's first new turn.
        text: the formatted turns.
        repeated_turns: the number of leading turns included only as context.
        loss_spans: 0-based ``start`` and ``length``, in code points, of each training target.
        n_tokens, over_budget: the window's size, and whether one long turn puts it over budget.
    """
    if not 0 <= history < budget:
        raise ValueError("the history must be at least 0 and less than the budget")
    strides = _group_turns_by_stride(
        _index_turns(conversations, tokens), budget, history, conversations
    )

    turns = col("turns")
    available_tokens = budget - col("system_tokens")
    first = F.slice(turns, 1, 1)
    rest = F.slice(turns, 2, size(turns))
    # Only the first turn can start before the stride boundary and push the window over budget.
    must_split = (_end_token_offset(turns) - turns[0]["start"] > available_tokens) & (
        size(turns) > 1
    )
    unsplit = array(_make_span(col("earlier"), turns))
    split = array(_make_span(col("earlier"), first), _make_span(first, rest))
    spans = strides.select(
        "conv_id",
        "system",
        "system_tokens",
        inline(when(must_split, split).otherwise(unsplit)),
    )

    new_turns = col("new")
    context_start = greatest(
        _end_token_offset(new_turns) - available_tokens, new_turns[0]["start"] - history
    )
    repeated = F.filter(
        "before", lambda turn: (turn["start"] >= context_start) & ~turn["is_pinned"]
    )
    return _render_windows(spans.withColumn("repeated", repeated)).withColumn(
        "over_budget", col("n_tokens") > budget
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation checksums and counts from the windows' text and loss masks.

    ``turns_sha256`` hashes role, newline, text, newline for each of the ``n_turns`` new turns.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss spans. Compare them with
    the source to verify that nothing was dropped or trained on twice. Hashing needs the whole
    conversation, so unlike formatting, this audit requires each conversation to fit in one row.
    """
    text, parsed = col("text"), col("parsed")
    new_turns = F.slice(parsed, col("repeated_turns") + 1, size(parsed))
    turn_texts = transform(
        new_turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    targets = transform(
        "loss_spans",
        lambda span: chat_template.unescape_control_strings(
            substring(text, span["start"] + 1, span["length"])
        ),
    )
    content = struct(
        "first_turn",
        array_join(turn_texts, "").alias("turns"),
        array_join(targets, "").alias("loss"),
    )
    aggregated = (
        windows.withColumn("parsed", chat_template.parse_turns(text))
        .groupBy("conv_id")
        .agg(
            F.sum(size(new_turns)).alias("n_turns"),
            sort_array(collect_list(content)).alias("content"),
            F.sum(F.length(text)).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
    )
    loss_text = array_join("content.loss", "")
    return aggregated.select(
        "conv_id",
        "n_turns",
        sha2(array_join("content.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def _index_turns(conversations: DataFrame, tokens: Column | None) -> DataFrame:
    """Annotate each turn with its position, end token offset and its conversation's system turn."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    token_count = greatest(
        estimate_token_count(text) if tokens is None else tokens, lit(0)
    )
    turns = conversations.select(
        "conv_id",
        col("turn").isNull().alias("is_last"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        (token_count.cast("long") + chat_template.TOKENS_PER_TURN).alias("tokens"),
    )
    order_cols = ["is_last", "turn", "role", "text"]
    is_system = col("role") == SYSTEM
    first_system = F.min(struct(*order_cols, "tokens")).alias("system")
    return scan_groups(
        turns,
        "conv_id",
        order_cols,
        running={
            "place": lit(1),
            "end": col("tokens"),
            "systems": is_system.cast("int"),
        },
        attach=turns.filter(is_system).groupBy("conv_id").agg(first_system),
        probe=conversations,
    )


def _group_turns_by_stride(
    turns: DataFrame, budget: int, history: int, probe: DataFrame
) -> DataFrame:
    """Group ``turns`` by stride and attach the previous stride's turns as ``earlier``."""
    has_system = (col("systems") > 0) & col("system").isNotNull()
    is_pinned = has_system & (col("systems") == 1) & (col("role") == SYSTEM)
    # Every window reserves tokens for the system turn, so exclude it from the cumulative sum.
    reserved_tokens = zeroifnull(col("system.tokens"))
    end = col("end") - when(has_system, reserved_tokens).otherwise(0)
    turn = struct(
        "place",
        (end - when(is_pinned, 0).otherwise(col("tokens"))).alias("start"),
        end.alias("end"),
        is_pinned.alias("is_pinned"),
        (has_system & ~is_pinned).alias("follows_system"),
        (col("role") == ASSISTANT).alias("is_target"),
        chat_template.opening(col("role")).alias("opening"),
        chat_template.escape_control_strings(col("text")).alias("body"),
    )
    available_tokens = budget - reserved_tokens
    stride = greatest(
        ceil((end - available_tokens) / greatest(available_tokens - history, lit(1))),
        lit(0),
    )
    strides = turns.groupBy("conv_id", stride.alias("stride")).agg(
        sort_array(collect_list(turn)).alias("turns"),
        F.first("system.text").alias("system"),
        F.first(reserved_tokens).alias("system_tokens"),
    )
    with_previous = scan_groups(
        strides, "conv_id", ["stride"], previous={"earlier": col("turns")}, probe=probe
    )
    return with_previous.withColumn("earlier", coalesce("earlier", array()))


def _render_windows(spans: DataFrame) -> DataFrame:
    new_turns = col("new")
    repeated = col("repeated")
    suffix = chat_template.turn_suffix()
    repeats_system = new_turns[0]["follows_system"]

    def format_turns(turns: Column) -> Column:
        return array_join(
            transform(turns, lambda t: concat(t.opening, t.body, suffix)), ""
        )

    system_parts = [
        chat_template.opening(lit(SYSTEM)),
        chat_template.escape_control_strings(col("system")),
        suffix,
    ]
    context = concat(
        when(repeats_system, concat(*system_parts)).otherwise(""),
        format_turns(repeated),
    )
    start = coalesce(get(repeated, 0)["start"], new_turns[0]["start"])
    has_system = repeats_system | array_contains(new_turns["is_pinned"], True)
    system_tokens = when(has_system, col("system_tokens")).otherwise(0)
    return spans.withColumn("context", context).select(
        "conv_id",
        new_turns[0]["place"].alias("first_turn"),
        concat("context", format_turns(new_turns)).alias("text"),
        (size(repeated) + repeats_system.cast("int")).alias("repeated_turns"),
        _loss_spans(new_turns, F.length("context")).alias("loss_spans"),
        (_end_token_offset(new_turns) - start + system_tokens).alias("n_tokens"),
    )


def _loss_spans(turns: Column, offset: Column) -> Column:
    def accumulate(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["opening"])
        length = F.length(turn["body"])
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(turn["is_target"], array_append(acc["spans"], span))
        next_offset = start + length + F.length(chat_template.turn_suffix())
        return struct(
            next_offset.alias("at"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(
        turns, struct(offset.alias("at"), empty_spans.alias("spans")), accumulate
    )["spans"]


def _make_span(previous_turns: Column, new_turns: Column) -> Column:
    return struct(previous_turns.alias("before"), new_turns.alias("new"))


def _end_token_offset(turns: Column) -> Column:
    return element_at(turns, -1)["end"]
