"""Incremental refresh rules that apply changed questions to stored models.

A lookback refresh selects the source questions within a lookback window of the model's high
watermark and upserts them by key. It never deletes, and it misses questions that arrive later than
the lookback allows; ``askmart.quality.drift`` measures the resulting drift.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from askmart.models import questions, tags
from askmart.operators.joins import join_null_safe, union_all
from askmart.operators.merge import (
    get_latest_per_key,
    get_max_timestamps,
    upsert,
    within_lookback,
)

LOOKBACK_DAYS = 3


@dataclass(frozen=True)
class RefreshRule:
    """Defines how one model is refreshed incrementally.

    Attributes:
        inputs: the staged columns that the model is built from.
        times: the timestamp columns checked against the lookback window.
        build: builds the full stored model from staged questions.
        new_rows: takes the ``old_rows`` result and the batch, and returns the rows to upsert.
        old_rows: takes the stored model and the batch, and returns the rows that the batch
            replaces. Omit it if the merge only needs their count and partitions.
    """

    model: str
    key: str
    inputs: tuple[str, ...]
    times: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]
    new_rows: Callable[[DataFrame | None, DataFrame], DataFrame]
    old_rows: Callable[[DataFrame, DataFrame], DataFrame] | None = None

    def selects(
        self,
        stored: DataFrame,
        lookback_days: float = LOOKBACK_DAYS,
        watermarks: Mapping[str, int] | None = None,
    ) -> Column:
        """Return the filter condition that selects this model's batch from the staged questions.

        If ``watermarks`` is omitted, the stored model is scanned for its maximum timestamps.
        """
        watermarks = (
            get_max_timestamps(stored, self.times) if watermarks is None else watermarks
        )
        return within_lookback(watermarks, lookback_days)

    def refresh(
        self, stored: DataFrame, staged: DataFrame, lookback_days: float = LOOKBACK_DAYS
    ) -> DataFrame:
        """Return the full model after one refresh from the current staged questions."""
        batch = staged.filter(self.selects(stored, lookback_days))
        updates = self.new_rows(
            self.old_rows(stored, batch) if self.old_rows else None, batch
        )
        merged = upsert(stored.select(*updates.columns), updates, [self.key])
        if questions.VOLUME_COLUMN in stored.columns:
            merged = questions.with_group_volume(merged)
        return merged.select(*stored.columns)


def current_questions(staged: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each question's latest change (insert, update or delete) to the snapshot.

    The result has the columns of ``staged``, so prune unneeded columns before calling.
    """
    versions = changes.select(
        "change_id", "is_deleted", *staged.drop("change_id").columns
    )
    latest_changes = get_latest_per_key(versions, ["question_id"], "change_id")
    return upsert(staged, latest_changes, ["question_id"], deleted=col("is_deleted"))


def diff_tag_days(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the changes that turn a stored tag fact table into the rebuilt one.

    Each row's ``action`` is ``insert``, ``delete``, ``update`` if a measure differs, or ``relink``
    if only the catalog's ``tag_id`` differs.
    """
    payload = struct("tag_id", struct(*tags.TAG_MEASURES).alias("measures"))
    joined = join_null_safe(
        stored.select(*tags.TAG_DAY_GRAIN, payload.alias("old")),
        rebuilt.select(*tags.TAG_DAY_GRAIN, payload.alias("new")),
        tags.TAG_DAY_GRAIN,
        "full",
    )
    old, new = col("old"), col("new")
    action = when(old.isNull(), "insert").when(new.isNull(), "delete")
    action = action.when(old["measures"] == new["measures"], "relink").otherwise(
        "update"
    )
    changed = joined.filter(~old.eqNullSafe(new))
    return changed.select(*tags.TAG_DAY_GRAIN, action.alias("action"), "new.measures.*")


def compute_volume_deltas(dimension: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Compute the change in each tag group's volume from upserting rows into the dimension."""
    replaced = dimension.join(
        new_rows.select("question_id"), "question_id", "left_semi"
    )
    adjustments = [
        new_rows.withColumn("step", lit(1)),
        replaced.withColumn("step", lit(-1)),
    ]
    deltas = questions.group_volumes(union_all(adjustments), col("step"))
    return deltas.filter(col(questions.VOLUME_COLUMN) != 0)


def _build_fact_rows(_replaced: DataFrame | None, batch: DataFrame) -> DataFrame:
    return questions.fact_question(batch)


def _get_replaced_mapping_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    batch_tags = batch.select(col("tags").alias("raw_tags")).distinct()
    stored_timestamps = stored.select("raw_tags", "creation_date", "last_edit_date")
    return stored_timestamps.join(batch_tags, "raw_tags", "left_semi")


def _build_mapping_rows(replaced: DataFrame, batch: DataFrame) -> DataFrame:
    """Map the batch's tag strings, keeping the latest of the stored and batch timestamps."""
    existing = replaced.withColumnRenamed("raw_tags", "tags")
    return questions.canonical_tags(union_all([batch, existing]))


def _get_replaced_dimension_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored creation date and tag group of each question that the batch replaces."""
    existing = stored.select("question_id", "creation_date", "tags_group")
    return join_null_safe(
        existing, batch.select("question_id"), ["question_id"], "left_semi"
    )


def _build_dimension_rows(_replaced: DataFrame, batch: DataFrame) -> DataFrame:
    return questions.dimension_rows(batch)


FACT_QUESTION = RefreshRule(
    model="fact_question",
    key="question_id",
    inputs=questions.FACT_COLUMNS,
    times=("creation_date",),
    build=questions.fact_question,
    new_rows=_build_fact_rows,
)
CANONICAL_TAGS = RefreshRule(
    model="canonical_tags",
    key="raw_tags",
    inputs=questions.MAPPING_INPUTS,
    times=("creation_date", "last_edit_date"),
    build=questions.canonical_tags,
    new_rows=_build_mapping_rows,
    old_rows=_get_replaced_mapping_rows,
)
DIM_QUESTION = RefreshRule(
    model="dim_question",
    key="question_id",
    inputs=questions.DIMENSION_INPUTS,
    times=("creation_date", "last_edit_date"),
    build=questions.dimension_rows,
    new_rows=_build_dimension_rows,
    old_rows=_get_replaced_dimension_rows,
)
REFRESH_RULES = (FACT_QUESTION, CANONICAL_TAGS, DIM_QUESTION)
