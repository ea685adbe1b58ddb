"""Test helpers for building small DataFrames and generating synthetic text."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

# Syllables for three synthetic test languages.
SYLLABLES = {
    "ka": "ka ki ku ke ko ta chi tsu na ni mo ra ri yo".split(),
    "or": "or st br and gr ull th ing wh eck pl ow".split(),
    "zh": "жа ло ми ше ру ды ко вя чи зо".split(),
}


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("clash") for name in names})


def words(rng: random.Random, num_words: int, language: str = "ka") -> list[str]:
    """Generate words of one to four syllables, so that a few are frequent and most are rare."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(words(rng, num_words, language))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    parts = text.split()
    for index in rng.sample(range(len(parts)), num_replacements):
        parts[index] = f"new{rng.randrange(10**9)}"
    return " ".join(parts)
