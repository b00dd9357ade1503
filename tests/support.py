"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from treeledger.sources.tables import SCHEMAS

INPUT_TABLES = (
    *(
        "imports",
        "listings",
        "catalog_entries",
        "tombstones",
        "outbox",
        "stream_messages",
        "file_contents",
    ),
    *(
        "images",
        "galleries",
        "gallery_access",
        "gallery_items",
        "thumbnails",
        "restored_entries",
    ),
)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "short": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(millis: float) -> datetime:
    return EPOCH + timedelta(milliseconds=millis)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table. `schema` is a table name or DDL string; omitted trailing values are null."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [
            *non_floats,
            *((True, round(value, 6)) for value in row if isinstance(value, float)),
        ]

    return sorted(map(tuple, rows), key=lambda row: repr(sort_key(row)))


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    def normalize_timezone(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return [
        tuple(map(normalize_timezone, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC."""
    return arrow_to_rows((df.select(*columns) if columns else df).toArrow())


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match, including duplicate counts, ignoring order and floating-point rounding errors."""
    actual_rows = _sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)

    def is_close(a, b) -> bool:
        return a == b or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, abs_tol=1e-9)
        )

    if len(actual_rows) != len(expected_rows) or not all(
        len(a) == len(b) and all(map(is_close, a, b))
        for a, b in zip(actual_rows, expected_rows)
    ):
        unexpected = set(actual_rows) - set(expected_rows)
        missing = set(expected_rows) - set(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)}\nsurplus: {_sort_rows(unexpected)[:5]}\nmissing: {_sort_rows(missing)[:5]}"
        )


def run_sql(tables: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(tables, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).arrow().read_all()


def assert_matches_sql(result: DataFrame | pa.Table, tables: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running `sql` in DuckDB."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(tables, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(arrow_to_rows(actual), arrow_to_rows(expected))


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the reference SQL for a built-in query, or None if it has no SQL equivalent."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def submit_for_selected_tests(
    request: pytest.FixtureRequest, param_name: str, func: Callable
) -> dict[object, Future]:
    """Call `func` with the value of `param_name` for each selected test that uses the requesting fixture.

    Spark jobs on small tables mostly wait, so they run concurrently. Each test calls `result()` on its own future.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            value: pool.submit(func, value)
            for value in (test.callspec.params[param_name] for test in tests)
        }
