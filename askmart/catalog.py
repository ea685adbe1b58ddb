"""Register published tables in the session catalog under names like ``marts.fact_question``.

Each entry is a view over the table's directory. Files are listed on every query, so the view
reflects rebuilds and refreshes. Dropping a view does not delete any data.
"""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from askmart.models.questions import DIMENSION_COLUMNS, GROUP_KEY, VOLUME_COLUMN
from askmart.models.registry import MODELS
from askmart.reports.catalog import REPORTS, REPORTS_LAYER
from askmart.sources.files import Storage
from askmart.sources.tables import StoredTable
from askmart.warehouse import Warehouse

# Spark replaces a view with a non-atomic drop and create, so registration must be serialized.
_REGISTRATION_LOCK = Lock()


def register_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register a view for each published model and report; return their DataFrames by name."""
    spark, views = warehouse.spark, {}
    layers = {
        name: model.layer
        for name, model in MODELS.items()
        if warehouse.is_published(name)
    }
    stored_reports = [
        name for name in REPORTS if warehouse.table(name, REPORTS_LAYER).exists()
    ]
    layers |= dict.fromkeys(stored_reports, REPORTS_LAYER)
    with _REGISTRATION_LOCK:
        for layer in set(layers.values()):
            schema_path = _resolve_absolute_path(
                warehouse, f"{warehouse.output_dir}/_schemas/{layer}"
            )
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION {{home}}",
                home=schema_path,
            )
        for name, layer in layers.items():
            spark.sql(
                f"CREATE OR REPLACE VIEW {layer}.{name} AS {_build_view_query(warehouse, name)}"
            )
            views[name] = spark.table(f"{layer}.{name}")
    return views


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column's name, data type, row count and null count in a single scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _build_view_query(warehouse: Warehouse, name: str) -> str:
    if name == "dim_question":
        return _build_dimension_query(warehouse)
    table = warehouse.table(name, None if name in MODELS else REPORTS_LAYER)
    order_by = f" ORDER BY {', '.join(REPORTS[name].order)}" if name in REPORTS else ""
    return f"SELECT {', '.join(table.read().columns)} FROM {_files(warehouse, table)}{order_by}"


def _build_dimension_query(warehouse: Warehouse) -> str:
    dim_source = _files(warehouse, warehouse.table("dim_question"))
    join_key = "coalesce(tags_group, '')"
    volume_source = _files(warehouse, warehouse.group_volumes())
    if not warehouse.has_group_volumes():
        volume_source = f"(SELECT {join_key} AS {GROUP_KEY}, count(*) AS {VOLUME_COLUMN} FROM {dim_source} GROUP BY ALL)"
    volume_expr = f"coalesce({VOLUME_COLUMN}, 1) AS {VOLUME_COLUMN}"
    columns = ", ".join(
        volume_expr if name == VOLUME_COLUMN else name for name in DIMENSION_COLUMNS
    )
    # GROUP BY tells Spark the key is unique, so it eliminates the join when the volume is unused.
    # Otherwise the join must split skewed partitions, which it cannot do directly on an aggregate,
    # hence the REBALANCE hint.
    volume_subquery = (
        f"SELECT /*+ REBALANCE */ {GROUP_KEY}, max({VOLUME_COLUMN}) AS {VOLUME_COLUMN} "
        f"FROM {volume_source} WHERE {VOLUME_COLUMN} > 1 GROUP BY {GROUP_KEY}"
    )
    return f"SELECT {columns} FROM {dim_source} LEFT JOIN ({volume_subquery}) ON {GROUP_KEY} = {join_key}"


def _files(warehouse: Warehouse, table: StoredTable) -> str:
    return (
        f"parquet.`{_resolve_absolute_path(warehouse, table.path).replace('`', '``')}`"
    )


def _resolve_absolute_path(warehouse: Warehouse, location: str) -> str:
    return Storage(warehouse.spark, location).absolute(location)
