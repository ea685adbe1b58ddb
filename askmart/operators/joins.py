"""Helpers for skew-aware dimension joins, null-safe joins and unions by name."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from askmart.operators.skew import (
    SALT_COLUMN,
    Salting,
    fits_broadcast,
    detect_hot_keys,
    get_hot_keys_from_counts,
)


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    join_key: str,
    id_col: str,
    *,
    how: str = "left",
    probe: DataFrame | None = None,
    sizes: str | None = None,
) -> DataFrame:
    """Join ``df`` many-to-one to ``dimension``, handling skew in ``join_key``.

    A dimension within Spark's broadcast threshold needs no shuffle. Otherwise hot keys, including
    null, are salted; adaptive execution alone cannot split a join whose other side is aggregated
    on the join key.

    Args:
        id_col: a column that distinguishes rows with the same key. Deduplicate rows beforehand.
        probe: a cheaper DataFrame with a similar key distribution, used to detect hot keys.
        sizes: a dimension column with each key's row count, used instead of hot key detection.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or an inner join, not {how!r}")
    if fits_broadcast(dimension):
        return df.join(dimension, join_key, how)
    probe = df if probe is None else probe
    hot_key_sizes = (
        get_hot_keys_from_counts(dimension, join_key, sizes)
        if sizes
        else detect_hot_keys(probe, join_key)
    )
    salting = Salting.of_sizes(df.sparkSession, join_key, hot_key_sizes)
    salted = salting.scatter(df, id_col)
    return salted.join(salting.replicate(dimension), salting.join_keys, how).drop(
        SALT_COLUMN
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
