"""Column expressions for the chat template, ``<s>role[INST]text[/INST]</s>`` per turn.

Control strings in a role or text are escaped by inserting a backslash after their first character,
even if backslashes are already there. Other text is unchanged, and unescaping removes one
backslash.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
)

TURN_START = "<s>"
TEXT_START = "[INST]"
TEXT_END = "[/INST]"
TURN_END = "</s>"
CONTROL_STRINGS = (TURN_START, TEXT_START, TEXT_END, TURN_END)

# Template overhead: one token per control string, plus one for the role.
TOKENS_PER_TURN = len(CONTROL_STRINGS) + 1


def escape_control_strings(text: Column) -> Column:
    """Escape every control string in the text."""
    for first_char, suffix_pattern in _suffix_patterns_by_first_char().items():
        text = regexp_replace(
            text, rf"{re.escape(first_char)}(?=\\*(?:{suffix_pattern}))", r"$0\\"
        )
    return text


def unescape_control_strings(text: Column) -> Column:
    """Restore text escaped by ``escape_control_strings``."""
    for first_char, suffix_pattern in _suffix_patterns_by_first_char().items():
        text = regexp_replace(
            text, rf"({re.escape(first_char)})\\(?=\\*(?:{suffix_pattern}))", "$1"
        )
    return text


def opening(role: Column) -> Column:
    """Return the template prefix that precedes a turn's text."""
    return concat(lit(TURN_START), escape_control_strings(role), lit(TEXT_START))


def turn_suffix() -> Column:
    """Return the template suffix that follows a turn's text."""
    return lit(TEXT_END + TURN_END)


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, TEXT_START, 1), TURN_START, -1)
        text = substring_index(turn, TEXT_START, -1)
        return struct(
            unescape_control_strings(role).alias("role"),
            unescape_control_strings(text).alias("text"),
        )

    raw_turns = split(formatted_text, re.escape(TEXT_END + TURN_END))
    return transform(array_remove(raw_turns, ""), parse_turn)


def _suffix_patterns_by_first_char() -> dict[str, str]:
    first_chars = dict.fromkeys(control[0] for control in CONTROL_STRINGS)
    return {
        first_char: "|".join(
            re.escape(control[1:])
            for control in CONTROL_STRINGS
            if control[0] == first_char
        )
        for first_char in first_chars
    }
