"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from colophon import schema

TABLE_SCHEMAS = {
    "dump_records": schema.RECORDS_SCHEMA,
    "dump_lines": schema.LINES_SCHEMA,
    "stored_books": schema.BOOKS_SCHEMA,
    "dump_drops": schema.DROPS_SCHEMA,
    "title_phrases": schema.PHRASES_SCHEMA,
}


def make_authors(*author_ids: str | None) -> list[dict | None]:
    """Build an ``authors`` list from the given author ids."""
    return [author_id and {"key": f"/authors/{author_id}"} for author_id in author_ids]


def record(**overrides: Any) -> dict:
    """Build a record that passes every validation rule, then apply ``overrides``."""
    defaults = {
        "title": "Tides",
        "authors": make_authors("A1"),
        "publish_date": "1999",
        "number_of_pages": 100,
    }
    return defaults | overrides


def make_arrow_table(rows: Iterable[dict], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def frame(
    spark: SparkSession, rows: Iterable[dict], spark_schema: StructType
) -> DataFrame:
    """Create a DataFrame from dict rows. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(rows, spark_schema), spark_schema)


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], columns: str
) -> DataFrame:
    spark_schema = StructType.fromDDL(columns)
    return frame(
        spark, (dict(zip(spark_schema.names, row)) for row in rows), spark_schema
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = make_df_from_tuples(
        spark, enumerate(values), f"place int, value {data_type}"
    )
    output_rows = input_df.select("place", function(input_df["value"])).collect()
    return [output for _, output in sorted(output_rows)]


def numbered(rows: Iterable[dict], start: int = 1) -> list[dict]:
    """Add a sequential ``record_id`` and a default ``drop_id`` to records that lack them."""
    return [
        {"record_id": index, "drop_id": 1} | row
        for index, row in enumerate(rows, start)
    ]


def records(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, numbered(rows), schema.RECORDS_SCHEMA)


def books(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, rows, schema.BOOKS_SCHEMA)


def phrases(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    rows = (
        {"phrase_id": phrase_id, "phrase": text}
        for phrase_id, text in enumerate(texts, 1)
    )
    return frame(spark, rows, schema.PHRASES_SCHEMA)


def _sort_key(value: Any) -> tuple:
    if isinstance(value, list | tuple):
        return 2, [_sort_key(element) for element in value]
    if isinstance(value, dict):
        return 2, [_sort_key(element) for element in value.values()]
    if isinstance(value, float):
        return 1, round(value, 6)
    return (0,) if value is None else (1, value)


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(map(tuple, rows), key=_sort_key)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, selecting only ``columns`` if any are given."""
    return sort_rows((result.select(*columns) if columns else result).collect())


def get_physical_plan(result: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the shuffle bytes written since entering the block."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    initial_bytes = get_total_shuffle_bytes()
    yield lambda: get_total_shuffle_bytes() - initial_bytes


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stopping(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to raise ``SimulatedCrash`` instead of running on call number ``call``."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_on_nth_call(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, method, crash_on_nth_call):
        yield


def run_duckdb_sql(query: str, catalogue_dir: Path) -> pa.Table:
    """Run a DuckDB query against the tables in a catalogue directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = catalogue_dir / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (
                field.name,
                (
                    f"list of {dtype.value_type}"
                    if pa.types.is_list(dtype)
                    else str(dtype)
                ),
            )
            for field, dtype in zip(table.schema, table.schema.types)
        ]

    assert get_column_types(actual) == get_column_types(expected)
    actual_rows, expected_rows = (
        sort_rows(row.values() for row in table.to_pylist())
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10)
    return one == other
