"""Tag co-occurrence analyses: pairs, frequent itemsets and clusters.

Questions with the same tag set are pre-aggregated into one weighted basket, so a popular
combination is exploded only once. Tags are combined only within a basket, never across questions.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from askmart.functions.outcomes import acceptance_counts
from askmart.functions.tags import SEPARATOR, tag_set
from askmart.operators.graph import connected_components
from askmart.operators.itemsets import find_frequent_itemsets
from askmart.operators.joins import join_dimension
from askmart.sources.files import materialize


def tag_pair_performance(questions: DataFrame) -> DataFrame:
    """Compute the question count and acceptance metrics for each pair of co-occurring tags.

    ``acceptance_gain`` is the pair's acceptance rate divided by the higher of its tags' rates.
    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    baskets = _count_by_tag_set(questions)
    pair_rate = col("accepted") / col("questions")
    max_tag_rate = greatest(
        expr("accepted_a / questions_a"), expr("accepted_b / questions_b")
    )
    expected_count = (
        col("questions_a") / _count_questions(baskets).scalar() * col("questions_b")
    )
    return _count_tag_pairs(baskets, _count_by_tag(baskets)).select(
        "tag_a",
        "tag_b",
        col("questions").alias("pair_questions"),
        pair_rate.alias("acceptance_rate"),
        try_divide(pair_rate, max_tag_rate).alias("acceptance_gain"),
        (col("questions") / expected_count).alias("lift"),
    )


def cluster_tags(
    questions: DataFrame,
    min_questions: int = 2,
    min_jaccard: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Cluster tags into the connected components of their co-occurrence graph.

    Two tags share an edge if they co-occur on at least ``min_questions`` questions with a Jaccard
    similarity of at least ``min_jaccard``. Each cluster is labeled by its first tag in sort order.
    """
    baskets = _count_by_tag_set(questions)
    tag_counts = _count_by_tag(baskets)
    intersection_size = col("questions")
    union_size = expr("questions_a + questions_b - questions")
    edges = materialize(
        _count_tag_pairs(baskets, tag_counts, min_questions)
        .filter(
            intersection_size * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
        .select(col("tag_a").alias("a"), col("tag_b").alias("b"))
    )
    degrees = edges.select(explode(array("a", "b")).alias("tag")).groupBy("tag").count()
    members = materialize(connected_components(edges).withColumnRenamed("node", "tag"))
    clusters = members.groupBy("component").agg(
        F.min("tag").alias("first_tag"), count("*").alias("size")
    )
    clustered_tags = join_dimension(members, clusters, "component", "tag").join(
        degrees, "tag"
    )
    return tag_counts.join(clustered_tags, "tag", "left").select(
        "tag",
        "questions",
        zeroifnull("count").alias("links"),
        coalesce("first_tag", "tag").alias("cluster_tag"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def find_frequent_tag_sets(
    questions: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_questions: int = 2,
    max_size: int = 5,
) -> DataFrame:
    """Find tag itemsets that meet the support thresholds, counting occurrences in supersets."""
    baskets = _count_by_tag_set(questions)
    total = _count_questions(baskets).first()[0]
    threshold = max(min_questions, math.ceil(total * min_support))
    itemsets = find_frequent_itemsets(
        baskets, "tags", "questions", threshold, max_size, ["accepted"]
    )
    return itemsets.select(
        array_join("subset", SEPARATOR).alias("tag_set"),
        array_size("subset").cast("long").alias("set_size"),
        "questions",
        (col("questions") / total).alias("support"),
        (col("accepted") / col("questions")).alias("acceptance_rate"),
    )


def _count_by_tag_set(questions: DataFrame) -> DataFrame:
    return materialize(
        questions.groupBy(tag_set("tags").alias("tags")).agg(*acceptance_counts())
    )


def _count_questions(baskets: DataFrame) -> DataFrame:
    return baskets.agg(zeroifnull(F.sum("questions")))


def _sum_counts(df: DataFrame, *group_by: str) -> DataFrame:
    return df.groupBy(*group_by).agg(
        *[F.sum(name).alias(name) for name in ("questions", "accepted")]
    )


def _count_by_tag(baskets: DataFrame) -> DataFrame:
    return materialize(_sum_counts(baskets.withColumn("tag", explode("tags")), "tag"))


def _count_tag_pairs(
    baskets: DataFrame, tag_counts: DataFrame, min_questions: int = 1
) -> DataFrame:
    """Count each tag pair and join the per-tag counts, suffixed with ``_a`` and ``_b``."""
    exploded = baskets.select("*", posexplode("tags").alias("index", "tag_a"))
    remaining_tags = F.slice("tags", col("index") + 2, array_size("tags"))
    pair_counts = _sum_counts(
        exploded.withColumn("tag_b", explode(remaining_tags)), "tag_a", "tag_b"
    )
    pairs = pair_counts = materialize(
        pair_counts.filter(col("questions") >= min_questions)
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        side_counts = tag_counts.toDF(
            *[f"{name}_{side}" for name in tag_counts.columns]
        )
        pairs = join_dimension(
            pairs, side_counts, f"tag_{side}", f"tag_{other_side}", probe=pair_counts
        )
    return pairs
