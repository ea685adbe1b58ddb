"""Batch and streaming readers for the raw exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from askmart.sources.files import Storage
from askmart.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"


def read_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read a raw table with its declared schema.

    ``location`` is either a folder containing ``<name>.parquet`` (a file or a folder of files),
    or ``catalog:<namespace>`` to read from a namespace in one of the session's catalogs.
    """
    if location.startswith(CATALOG_PREFIX):
        return _apply_declared_schema(
            spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{name}"), name
        )
    return _apply_declared_schema(
        spark.read.schema(SCHEMAS[name]).parquet(f"{location}/{name}.parquet"), name
    )


def stream_source(
    spark: SparkSession, name: str, folder: str, options: Mapping[str, str]
) -> DataFrame:
    """Read the files of a raw table as a stream, with the given file source ``options``."""
    path = f"{folder}/{name}.parquet"
    if Storage(spark, path).is_file(path):
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        path = f"{folder}/{{{name}.parquet}}"
    return _apply_declared_schema(
        spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path), name
    )


def _apply_declared_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns in order, dropping extras such as partition columns."""
    schema = StructType.fromDDL(SCHEMAS[name])
    if df.schema == schema:
        return df
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])
