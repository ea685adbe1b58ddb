"""Test that generic operators match reference implementations and spread hot keys across tasks."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    ntile,
    pmod,
    rank,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from askmart.operators import ordering
from askmart.operators.buckets import aggregate_ntile_cells
from askmart.operators.graph import connected_components
from askmart.operators.itemsets import find_frequent_itemsets
from askmart.operators.joins import join_dimension
from askmart.operators.merge import get_max_timestamps, upsert, within_lookback
from askmart.operators.skew import Salting, detect_hot_keys
from askmart.sources.files import materialize
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    parse_utc,
    collect_column_by_key,
    get_physical_plan,
    rows_of,
    session_settings,
    session_settings,
)

NUM_ROWS = 3_000


@pytest.fixture
def events(spark):
    """Return events with tied and null values. Keys 0 and null each hold a third of the rows."""
    return spark.range(NUM_ROWS).select(
        (col("id") * 1_001 - 50_000).alias("id"),
        expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 + 1 END").alias("key"),
        expr("nullif(pmod(hash(id), 7) - 3, 2)").cast("long").alias("value"),
    )


def get_largest_task_share(df) -> float:
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(df.sparkSession, settings):
        rows = rows_of(df.withColumn("task", spark_partition_id()))
    return max(Counter(row["task"] for row in rows).values()) / len(rows)


@pytest.mark.usefixtures("tiny_pieces")
def test_hot_keys_include_null(events):
    assert detect_hot_keys(events, "key") == {0: NUM_ROWS // 3, None: NUM_ROWS // 3}


@pytest.mark.usefixtures("tiny_pieces")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, events, how):
    dimension_df = spark.range(400).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    salted_df = join_dimension(events, dimension_df, "key", "id", how=how)
    unsalted_df = events.join(dimension_df, "key", how)
    assert_same_rows(rows_of(salted_df), rows_of(unsalted_df))
    assert (
        get_largest_task_share(salted_df) < 0.25 < get_largest_task_share(unsalted_df)
    )


@pytest.mark.usefixtures("tiny_pieces")
def test_preserves_rows_when_hot_keys_exceed_limit(spark):
    keys = 200
    df = spark.range(30 * keys).withColumn("key", (col("id") % keys).cast("string"))
    counts_df = df.groupBy("key").count()
    assert len(detect_hot_keys(df, "key")) < keys
    assert (
        join_dimension(df, counts_df, "key", "id").filter("count = 30").count()
        == 30 * keys
    )
    numbered_df = ordering.scan_groups(df, "key", ["id"], running={"n": lit(1)})
    assert numbered_df.filter(f"n = id DIV {keys} + 1").count() == 30 * keys


def test_salts_all_oversized_keys_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    settings = LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "2000"}
    with session_settings(session, settings):
        df = session.range(1_200 * 100).withColumn("key", col("id") % 1_200)
        salting = Salting.measure(df, "key")
    salted_key_counts = Counter(
        salting.scatter(df, "id").select(*salting.join_keys).collect()
    )
    assert len(salting.salts) == 1_200 and max(salted_key_counts.values()) < 45


def test_small_dimension_uses_broadcast_join_without_shuffle(spark, events):
    plan = get_physical_plan(
        join_dimension(events, spark.range(400).toDF("key"), "key", "id")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.usefixtures("tiny_pieces")
def test_scan_groups_matches_window_functions_and_reduces_skew(spark, events):
    amount = zeroifnull("value")
    names_df = spark.range(9).selectExpr("id AS key", "-id AS name")
    actual_df = ordering.scan_groups(
        events,
        "key",
        ["value", "id"],
        running={"so_far": amount},
        total={"overall": amount},
        previous={"before": col("value")},
        attach=names_df,
    )
    window = Window.partitionBy("key")
    expected_df = events.join(names_df, "key", "left").select(
        "*",
        F.sum(amount).over(window.orderBy("value", "id")).alias("so_far"),
        F.sum(amount).over(window).alias("overall"),
        lag("value").over(window.orderBy("value", "id")).alias("before"),
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))
    assert (
        get_largest_task_share(actual_df) < 0.25 < get_largest_task_share(expected_df)
    )


@pytest.mark.usefixtures("tiny_pieces")
def test_row_number_and_rank_match_window_functions(events):
    scored_df = events.withColumn("score", pmod(F.hash("id"), 200))
    actual_df = ordering.with_row_number(
        scored_df, [-col("score"), col("id")], "position"
    )
    actual_df = ordering.with_descending_rank(actual_df, "key", "score", "rank")
    expected_df = scored_df.select(
        "*",
        row_number().over(Window.orderBy(desc("score"), "id")).alias("position"),
        rank().over(Window.partitionBy("key").orderBy(desc("score"))).alias("rank"),
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))


@pytest.mark.parametrize(("buckets", "copies"), [(1, 1), (10, 1), (4, 90)])
def test_cell_aggregates_roll_up_to_ntile_buckets(events, buckets, copies):
    # Two large groups and a few small ones, with IDs spread across the 64-bit range.
    df = events.filter("key IS NULL OR key < 5")
    df = df.select("*", explode(sequence(lit(1), lit(copies))).alias("copy"))
    df = df.withColumn("id", xxhash64("id", "copy"))
    aggregates = [count("*").alias("size"), F.sum(F.hash("id")).alias("members")]
    cells = aggregate_ntile_cells(df, "key", "value", "id", buckets, aggregates)
    actual_df = cells.groupBy("key", "bucket").agg(
        *[F.sum(c).alias(c) for c in ("size", "members")]
    )
    bucket = ntile(buckets).over(Window.partitionBy("key").orderBy("value", "id"))
    expected_df = (
        df.withColumn("bucket", bucket).groupBy("key", "bucket").agg(*aggregates)
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))


def test_ntile_limits_materialized_rows_for_ties_with_outlier_id(spark):
    materialized_counts = []

    def materialize_and_count(input_df):
        materialized_counts.append((materialized_df := materialize(input_df)).count())
        return materialized_df

    ids = spark.range(199_999).union(spark.range(2**62, 2**62 + 1))
    df = ids.withColumns({"key": lit(0), "value": lit(7)})
    with patch("askmart.operators.buckets.materialize", materialize_and_count):
        cells = aggregate_ntile_cells(
            df, "key", "value", "id", 4, [F.min("id").alias("first")]
        )
    min_ids = cells.groupBy("bucket").agg(F.min("first").alias("first"))
    assert collect_column_by_key(min_ids, "bucket", "first") == {
        1: 0,
        2: 50_000,
        3: 100_000,
        4: 150_000,
    }
    assert max(materialized_counts) <= 1_001


def test_exact_quantiles_do_not_interpolate(spark):
    histogram = spark.sql(
        "VALUES ('a', 1, 5), ('a', 9, 4), ('a', 70, 1) AS t (name, wait, times)"
    )
    probabilities = {
        "median": Fraction(1, 2),
        "p90": Fraction(9, 10),
        "p91": Fraction(91, 100),
    }
    actual_df = ordering.exact_quantiles(
        histogram, "name", "wait", "times", probabilities
    )
    assert rows_of(actual_df) == [{"name": "a", "median": 1, "p90": 9, "p91": 70}]


def test_upsert_handles_updates_inserts_deletes_and_null_keys(spark):
    target = spark.sql(
        "VALUES (1, 'kept'), (2, 'old'), (3, 'old'), (NULL, 'old') AS t (k, v)"
    )
    batch = spark.sql(
        "VALUES (2, NULL), (3, 'gone'), (4, 'new'), (NULL, 'new') AS t (k, v)"
    )
    merged = upsert(target, batch, ["k"], deleted=col("v") == "gone")
    assert collect_column_by_key(merged, "k", "v") == {
        1: "kept",
        2: None,
        4: "new",
        None: "new",
    }


def test_lookback_is_inclusive_and_ignores_null_watermark(spark):
    def make_df(created):
        return spark.range(1).select(
            lit(parse_utc(created)).alias("created"),
            lit(None).cast("timestamp").alias("edited"),
        )

    is_recent = within_lookback(
        get_max_timestamps(make_df("2022-06-05"), ["created", "edited"]), days=3
    )
    assert make_df("2022-06-02").filter(is_recent).count() == 1
    assert make_df("2022-06-01 23:59:59.999999").filter(is_recent).count() == 0


def test_connected_components_of_long_chain_and_star(spark):
    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    star = spark.range(1_001, 1_200).selectExpr("1000L AS a", "id AS b")
    labels = collect_column_by_key(
        connected_components(chain.union(star)), "node", "component"
    )
    assert len(labels) == 501
    assert {labels[node] for node in range(301)} == {labels[0]} <= set(range(301))
    assert (
        {labels[node] for node in range(1_000, 1_200)} == {labels[1_000]} != {labels[0]}
    )


def test_frequent_itemsets_match_brute_force_without_expanding_large_basket(spark):
    rng = random.Random(3)
    baskets = [
        (sorted(rng.sample(range(9), n % 8)), rng.randint(1, 3)) for n in range(60)
    ]
    expected = Counter()
    for items, weight in [*baskets, (range(9), 1)]:
        for size in range(1, 5):
            expected.update(dict.fromkeys(combinations(items, size), weight))

    df = spark.createDataFrame(
        [*baskets, (list(range(500)), 1)], "items ARRAY<INT>, n BIGINT"
    )
    actual_df = find_frequent_itemsets(df, "items", "n", min_weight=8, max_size=4)
    assert {tuple(row["subset"]): row["n"] for row in rows_of(actual_df)} == {
        subset: weight for subset, weight in expected.items() if weight >= 8
    }
