"""Test helpers for comparing results and writing small forum datasets."""

import io
import itertools
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from askmart.operators.skew import ROWS_PER_SPLIT_SETTING
from askmart.sources.schemas import SCHEMAS
from askmart.specs import load_sql_spec

# Force small inputs through the large-data code paths: lower the hot key threshold to 20 rows and
# disable automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    ROWS_PER_SPLIT_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
}


class JobInterrupted(Exception):
    """Raised by a test to simulate an interrupted job."""


def interrupt_after(target: type, method_name: str, after: int):
    """Return a patch that raises ``JobInterrupted`` once the method has run ``after`` times."""
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        call_number = next(call_counter)
        result = original(*args, **kwargs) if call_number <= after else None
        if call_number >= after:
            raise JobInterrupted
        return result

    return patch.object(target, method_name, wrapper)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Set Spark configs for a block, then unset them. Previous values are not restored."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the table name of each Parquet scan in a block's write, collect and count actions."""
    df_class, table_names = type(spark.range(0)), []

    def record_scans(df):
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                path = leaf.relation().location().rootPaths().take(1).mkString()
                table_names.append(Path(re.sub(r"/\w+=\d+$", "", path)).stem)

    def patch_action(target, method_name, get_df):
        original = getattr(target, method_name)

        def wrapper(instance, *args, **kwargs):
            record_scans(get_df(instance))
            return original(instance, *args, **kwargs)

        return patch.object(target, method_name, wrapper)

    with (
        patch_action(DataFrameWriter, "parquet", lambda writer: writer._df),
        patch_action(df_class, "collect", lambda df: df),
        patch_action(df_class, "count", lambda df: df),
    ):
        yield table_names


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def append_raw_file(
    source_dir: Path | str, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Append one Parquet file to a raw table, filling missing columns with nulls."""
    fields = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    table_dir = Path(source_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    temp_path = part_path.with_name(f".{part_path.name}")
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    temp_path.rename(part_path)


def write_forum(source_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all raw tables and return their directory. Tables not provided are written empty."""
    for name in SCHEMAS:
        append_raw_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def list_parquet_files(directory: Path | str) -> set[Path]:
    """Recursively list the Parquet files under a directory."""
    return set(Path(directory).rglob("*.parquet"))


def read_raw_rows(source_dir: str, table_name: str) -> list[dict]:
    """Read a raw table as a list of dicts."""
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def rows_of(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_column_by_key(df: DataFrame, key: str, column: str) -> dict:
    """Collect ``column`` into a dict keyed by the ``key`` column, which must be unique."""
    rows = rows_of(df.select(key, column))
    values = {row[key]: row[column] for row in rows}
    assert len(values) == len(rows), f"{key} repeats"
    return values


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``source_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_spec(df: DataFrame, source_dir: str, spec_name: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL spec's result."""
    actual = df.toArrow()
    expected = run_sql(source_dir, load_sql_spec(spec_name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Sequence[Mapping], expected: Sequence[Mapping]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _row_sort_key(row: Mapping) -> list[tuple[str, str]]:
    exact_values = {
        k: v for k, v in row.items() if v is not None and not isinstance(v, float)
    }
    return sorted((name, str(value)) for name, value in exact_values.items())


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
