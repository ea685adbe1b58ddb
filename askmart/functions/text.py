"""Column expressions for the HTML text of posts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    substring_index,
    unhex,
)


def strip_markup(html: Column | str) -> Column:
    """Replace each HTML tag, from a ``<`` to the next ``>``, with a space.

    Text after the last ``>`` cannot contain markup and bypasses the regex, which would
    otherwise scan to the end of the string once for every unclosed ``<``.
    """
    plain_suffix = substring_index(html, ">", -1)
    markup_prefix = left(html, length(html) - length(plain_suffix))
    return concat(regexp_replace(markup_prefix, "<[^>]*>", " "), plain_suffix)


def word_count(html: Column | str) -> Column:
    """Count words split on spaces, tabs and line breaks, ignoring markup; null for null input."""
    return regexp_count(strip_markup(html), lit(r"[^ \t\r\n]+")).cast("long")


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash, for comparing values without shuffling the full text."""
    return unhex(sha2(text, 256))
