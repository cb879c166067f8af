"""Test helpers for comparing results against reference SQL queries and plain Python values."""

import json
import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtrail.plans import sql
from jobtrail.skew.ordered import SLICE_ROWS_SETTING
from jobtrail.sources.schemas import TABLE_SCHEMAS

# Treat a key with a dozen rows as a hot key, so that even small inputs are split into slices.
HOT_KEY_SETTINGS = {SLICE_ROWS_SETTING: "6"}


def get_sample_folder(name: str) -> str:
    """Return the path to a sample dataset, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB statement against the tables in a telemetry folder and return the result."""
    with duckdb.connect() as connection:
        for table, schema in TABLE_SCHEMAS.items():
            path = Path(folder, f"{table}.parquet")
            files = [
                str(file)
                for file in (path.glob("*.parquet") if path.is_dir() else [path])
            ]
            if files:
                connection.execute(f"CREATE VIEW {table} AS FROM read_parquet({files})")
            else:
                connection.register(table, make_arrow_table([], schema))
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = table.to_pydict()
    if "frame" in columns:
        columns["frame"] = [
            json.dumps(json.loads(frame), sort_keys=True) for frame in columns["frame"]
        ]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns.values())]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC. Nulls sort first."""
    records = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, folder: str | Path
) -> int:
    """Assert that columns and rows match the reference SQL for `query_name`, and return the row count."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql.build_statement(query_name), folder)
    assert actual.column_names == expected.column_names
    actual_counts = Counter(_to_tuples(actual))
    expected_counts = Counter(_to_tuples(expected))
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{query_name}: {unexpected.total()} surplus rows, such as {list(unexpected)[:2]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:2]}"
    )
    return actual.num_rows


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(values: Sequence[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted fields default to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in values
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, values: Sequence[dict | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(values, schema))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
