"""SCD Type 2 history for the question dimension, preserving values that merges overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from askmart.functions.tags import canonical_tag_group
from askmart.operators.joins import union_all
from askmart.operators.ordering import scan_groups


def dim_question_history(questions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per ``version`` of a question's title, tag group, owner and accepted answer.

    ``valid_from`` is the version's load date, or null for the snapshot. ``valid_to`` is the load
    date of the next version or deletion, or null if still current. Untracked changes, such as
    reordered tags, do not create a version. Only questions in the change feed are sorted; all
    others keep their single snapshot version.
    """
    tags_group = canonical_tag_group("tags").alias("tags_group")
    tracked_fields = struct("title", tags_group, "owner_user_id", "accepted_answer_id")
    state = col("state")
    previous_state = col("previous")

    changed_ids_df = changes.select(
        "question_id", lit(True).alias("is_changed")
    ).distinct()
    snapshot_df = questions.select("question_id", tracked_fields.alias("state"))
    snapshot_df = snapshot_df.join(changed_ids_df, "question_id", "left")
    unchanged_df = snapshot_df.filter(col("is_changed").isNull()).withColumn(
        "version", lit(1)
    )

    # Deletes have a null state. Snapshot rows have a null change_id, so they sort first.
    new_state = when(~col("is_deleted"), tracked_fields).alias("state")
    change_feed_df = changes.select(
        "question_id", "change_id", "load_date", new_state
    ).distinct()
    scan_kwargs = {"by": "question_id", "probe": changes}
    states_df = scan_groups(
        union_all([snapshot_df.filter("is_changed"), change_feed_df]),
        order=["change_id"],
        running={"countdown": lit(-1)},
        previous={"previous": state},
        **scan_kwargs,
    )
    transitions_df = states_df.filter(~state.eqNullSafe(previous_state))
    version_spec = {"version": state.isNotNull().cast("long")}
    transitions_df = scan_groups(
        transitions_df, order=["change_id"], running=version_spec, **scan_kwargs
    )
    valid_to_spec = {"valid_to": col("load_date")}
    transitions_df = scan_groups(
        transitions_df, order=["countdown"], previous=valid_to_spec, **scan_kwargs
    )

    return union_all([transitions_df.filter(state.isNotNull()), unchanged_df]).select(
        "question_id",
        "version",
        "state.*",
        col("load_date").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
