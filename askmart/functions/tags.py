"""Column expressions for pipe-delimited tag strings such as ``python|pandas``.

A tag string has three representations. Its *tokens* are the raw values split on the delimiter.
Its *tag group* drops empty tokens and sorts the rest. Its *tag set* is also deduplicated.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    when,
)

SEPARATOR = "|"

# Patterns that a valid tag name and a valid tag group must match in full.
TAG_NAME_PATTERN = r"[a-z0-9+#.-]+"
TAG_GROUP_PATTERN = r"[^|]+(\|[^|]+)*+"


def split_tags(tags: Column | str) -> Column:
    """Split a tag string into tokens, keeping empty and duplicate ones."""
    return split(tags, "\\" + SEPARATOR)


def tag_count(tags: Column | str) -> Column:
    """Return the number of tokens: 1 for an empty string and null for null input."""
    separator_count = octet_length(tags) - octet_length(replace(tags, lit(SEPARATOR)))
    return (separator_count + 1).cast("long")


def canonical_tag_group(tags: Column | str) -> Column:
    """Join the non-empty tokens in code point order, or return null if there are none."""
    sorted_tags = sort_array(_non_empty_tags(tags))
    return when(btrim(tags, lit(SEPARATOR)) != "", array_join(sorted_tags, SEPARATOR))


def tag_set(tags: Column | str) -> Column:
    """Return the distinct non-empty tokens as a sorted array, or null for null input."""
    return sort_array(array_distinct(_non_empty_tags(tags)))


def _non_empty_tags(tags: Column | str) -> Column:
    # Unlike filter() with a lambda, array_remove() supports whole-stage code generation.
    return array_remove(split_tags(tags), "")
