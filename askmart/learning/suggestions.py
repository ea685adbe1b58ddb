"""Suggest tags for a question from the words in its title and body.

The model is a table of word-to-tag association rules, each scored by the Wilson lower bound of its
confidence. A tag's score is the maximum over the rules that match the question's words. The most
frequent tags are always included as fallback candidates, scored by their share of all questions.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    lower,
    map_from_arrays,
    map_from_entries,
    regexp_extract_all,
    row_number,
    sqrt,
    struct,
    upper,
)

from askmart.analyses.tags import explode_tags
from askmart.functions.tags import tag_set
from askmart.functions.text import strip_markup
from askmart.learning.holdout import DEFAULT_CUTOFF, split_by_creation
from askmart.operators.joins import join_dimension, union_all
from askmart.operators.skew import repartition_small_input
from askmart.sources.files import materialize

# Number of standard errors used for the Wilson lower bound on a rule's confidence.
_WILSON_Z_SCORE = 2.0

# Sentinel tag for counting all questions that contain a word. Real tags are never empty.
_ANY_TAG = ""


def suggest_tags(
    questions: DataFrame, cutoff: datetime = DEFAULT_CUTOFF, top_n: int = 3
) -> DataFrame:
    """Rank the ``top_n`` tags of each question at or after ``cutoff``, training on earlier ones."""
    train_df, holdout_df = split_by_creation(questions, cutoff)
    tag_shares = (
        explode_tags(train_df)
        .groupBy("tag")
        .agg((count("*") / train_df.count()).alias("score"))
    )
    top_tags = dict(tag_shares.orderBy(desc("score"), "tag").take(top_n))
    rules = materialize(_build_word_tag_rules(train_df, top_tags, top_n))

    words = repartition_small_input(holdout_df).select(
        "question_id", explode(_distinct_words()).alias("word")
    )
    matched_rules = join_dimension(words, rules, "word", "question_id", how="inner")
    defaults = map_from_arrays(lit(list(top_tags)), lit(list(top_tags.values())))
    fallback = holdout_df.select(
        "question_id", defaults.cast("map<string, double>").alias("scores")
    )
    candidates = (
        union_all([matched_rules.drop("word"), fallback])
        .select("question_id", explode("scores").alias("tag", "score"))
        .groupBy("question_id", "tag")
        .agg(F.max("score").alias("score"))
    )
    return _top_n_per_group(candidates, "question_id", top_n).select(
        "question_id",
        col("place").cast("long").alias("suggestion_rank"),
        col("tag").alias("suggested_tag"),
    )


def _build_word_tag_rules(
    train_df: DataFrame, top_tags: dict[str, float], top_n: int
) -> DataFrame:
    """Return one row per ``word`` with a map of ``scores`` by tag.

    Rules outside a word's ``top_n``, or scoring below every fallback tag, are pruned because they
    cannot affect the suggestions.
    """
    tags = concat(coalesce(tag_set("tags"), array()), array(lit(_ANY_TAG)))
    cooccurrences = materialize(
        repartition_small_input(train_df)
        .withColumn("tags", tags)
        .select("tags", explode(_distinct_words()).alias("word"))
        .select("word", explode("tags").alias("tag"))
        .groupBy("word", "tag")
        .count()
    )
    is_total = col("tag") == _ANY_TAG
    totals = cooccurrences.filter(is_total).select("word", col("count").alias("trials"))
    rules = join_dimension(
        cooccurrences.filter(~is_total), totals, "word", "tag", how="inner"
    )
    rules = rules.withColumn("score", _wilson_lower_bound(col("count"), col("trials")))
    pruned_rules = rules.filter(col("score") >= min(top_tags.values(), default=0.0))
    scores = map_from_entries(collect_list(struct("tag", "score")))
    return (
        _top_n_per_group(pruned_rules, "word", top_n)
        .groupBy("word")
        .agg(scores.alias("scores"))
    )


def _distinct_words() -> Column:
    """Extract all distinct title and body words, uppercasing title words to distinguish them."""
    text = concat_ws(" ", upper("title"), lower(strip_markup("body")))
    return array_distinct(
        regexp_extract_all(text, lit(r"[\p{L}\p{N}][\p{L}\p{N}+#-]*"), 0)
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    variance = successes * (1 - successes / trials)
    margin = _WILSON_Z_SCORE * sqrt(variance + _WILSON_Z_SCORE**2 / 4)
    return (successes + _WILSON_Z_SCORE**2 / 2 - margin) / (trials + _WILSON_Z_SCORE**2)


def _top_n_per_group(scored_df: DataFrame, group_col: str, top_n: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(desc("score"), "tag")
    )
    return scored_df.withColumn("place", rank).filter(col("place") <= top_n)
