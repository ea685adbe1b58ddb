"""Apriori-style frequent itemset mining on weighted baskets (Agrawal and Srikant, 1994)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, concat, posexplode

from askmart.operators.joins import union_all
from askmart.sources.files import materialize


def find_frequent_itemsets(
    baskets: DataFrame,
    items_col: str,
    weight_col: str,
    min_weight: int,
    max_size: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Find each ``subset`` of up to ``max_size`` items with weighted support >= ``min_weight``.

    ``items_col`` must be a sorted array without duplicates. ``weight_col`` and ``sum_cols`` are
    summed exactly over the baskets that contain the itemset. Only frequent itemsets are extended,
    so a large basket is never expanded into all of its subsets.
    """
    agg_exprs = [F.sum(name).alias(name) for name in (weight_col, *sum_cols)]
    candidates = baskets.select(
        F.slice(items_col, 1, 0).alias("subset"),
        col(items_col).alias("rest"),
        weight_col,
        *sum_cols
    )
    levels = []
    for size in range(1, max_size + 1):
        candidates = _extend_itemsets(candidates)
        support = candidates.groupBy("subset").agg(*agg_exprs)
        levels.append(materialize(support.filter(col(weight_col) >= min_weight)))
        if size == max_size or levels[-1].isEmpty():
            break
        extensible = candidates.filter(array_size("rest") > 0)
        candidates = extensible.join(levels[-1].select("subset"), "subset", "left_semi")
        if size > 1:
            # Few multi-item candidates survive pruning, so storing is cheaper than recomputing.
            candidates = materialize(candidates)
    return union_all(levels)


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each ``subset`` with each item of ``rest``; later items become the new ``rest``."""
    exploded = itemsets.select("*", posexplode("rest").alias("_index", "_item"))
    return exploded.withColumns(
        {
            "subset": concat("subset", array("_item")),
            "rest": F.slice("rest", col("_index") + 2, array_size("rest")),
        }
    ).drop("_index", "_item")
