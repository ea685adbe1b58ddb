"""Split questions into training and holdout sets by creation time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

DEFAULT_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


def split_by_creation(
    questions: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split questions into those before ``cutoff`` and those at or after it; drop null dates."""
    creation_date = col("creation_date")
    return questions.filter(creation_date < cutoff), questions.filter(
        creation_date >= cutoff
    )
