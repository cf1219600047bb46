"""The books table: an external Parquet table in the session's catalog."""

import json
import re
from collections.abc import Sequence
from random import SystemRandom

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colophon.schema import BOOKS_SCHEMA, RAW_RECORD_SCHEMA
from colophon.sources.storage import Storage

_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"

# Table subdirectory that stores the schema of added columns, for sessions without a metastore.
_ADDED_COLUMNS_DIR = "_added_columns"


def create_books_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the table at ``location``, and its database, if they do not exist.

    Existing data at the location becomes the table's rows. Raises ``ValueError`` if the table
    already exists at a different location, so a load never writes to an unintended path.
    """
    location = Storage(spark, location).qualified(location)
    added_fields = _load_added_columns(spark, location)
    if spark.catalog.tableExists(table):
        existing_location = get_table_location(spark, table)
        if existing_location != location:
            raise ValueError(
                f"{table} already exists at {existing_location}, not at {location}"
            )
        if added_fields:
            add_columns(spark, table, added_fields)
        return
    create_database_for_table(spark, table)
    table_schema = StructType([*BOOKS_SCHEMA, *added_fields])
    spark.catalog.createTable(
        table, path=location, source="parquet", schema=table_schema
    )
    discover_partitions(spark, table)


def attach_books_table(spark: SparkSession, table: str, location: str) -> None:
    """Register the table over existing data at ``location`` so it can be queried."""
    if not Storage(spark, location).exists(location):
        raise FileNotFoundError(f"there are no books at {location}")
    create_books_table(spark, table, location)


def create_database_for_table(spark: SparkSession, table: str) -> None:
    """Create the database for a qualified table name if it does not exist."""
    database, _, _ = table.rpartition(".")
    if database:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})


def add_columns(spark: SparkSession, table: str, fields: StructType | str) -> None:
    """Add dump fields, such as ``"subjects array<string>"``, to an existing table's schema.

    No files are rewritten, so existing rows read as null in the new columns. Fields already in the
    table are skipped. If any type conflicts with the table or dump schema, no columns are added.
    """
    fields = StructType.fromDDL(fields) if isinstance(fields, str) else fields
    existing_fields = {field.name.lower(): field for field in spark.table(table).schema}
    known_fields = {field.name: field for field in RAW_RECORD_SCHEMA} | existing_fields
    for field in fields:
        if (
            not re.fullmatch(r"[A-Za-z]\w*", field.name)
            or field.name.lower() == "drop_id"
        ):
            raise ValueError(f"{field.name!r} cannot be the name of a column")
        expected_type = known_fields.get(
            field.name.lower(), field
        ).dataType.simpleString()
        if expected_type != field.dataType.simpleString():
            raise ValueError(
                f"{field.name} is {expected_type}, not {field.dataType.simpleString()}"
            )
    if new_fields := [
        field for field in fields if field.name.lower() not in existing_fields
    ]:
        columns_ddl = StructType(new_fields).toNullable().toDDL()
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({columns_ddl})",
            {"name": table},
        )
    save_added_columns(spark, table)


def added_columns(spark: SparkSession, table: str) -> StructType:
    """Return the schema of any columns added beyond the 14 in ``BOOKS_SCHEMA``."""
    fields = spark.table(table).schema
    return StructType(
        [field for field in fields if field.name not in BOOKS_SCHEMA.names]
    )


def save_added_columns(spark: SparkSession, table: str) -> None:
    """Save the added columns to a sidecar schema file for tables registered at the same location."""
    location = get_table_location(spark, table)
    added_fields = added_columns(spark, table)
    if len(added_fields) > len(_load_added_columns(spark, location)):
        path = f"{location}/{_ADDED_COLUMNS_DIR}/{len(added_fields):05d}.json"
        Storage(spark, location).create_text(path, added_fields.json())


def _load_added_columns(spark: SparkSession, location: str) -> StructType:
    storage = Storage(spark, location)
    schema_dir = f"{location}/{_ADDED_COLUMNS_DIR}"
    if not (file_names := storage.visible_names(schema_dir)):
        return StructType()
    return StructType.fromJson(
        json.loads(storage.read_text(f"{schema_dir}/{file_names[-1]}"))
    )


def append_books(
    books: DataFrame, table: str, extra_columns: Sequence[str] = ()
) -> None:
    """Append all rows to the table as new files. Columns are matched by name, not by position.

    Added columns are populated if listed in ``extra_columns`` and are null otherwise.

    A killed load leaves uncommitted files, which Hadoop commits with the next write that has the
    same attempt ID. The ID defaults to 0 for all writes, so each append sets a random one.
    """
    spark = books.sparkSession
    attempt_option = f"'{_ATTEMPT_OPTION}' = '{SystemRandom().randrange(1, 2**31)}'"
    spark.sql(
        f"INSERT INTO IDENTIFIER(:table) WITH ({attempt_option}) BY NAME SELECT * FROM {{books}}",
        {"table": table},
        books=books.select(*BOOKS_SCHEMA.names, *extra_columns),
    )


def query_books(books: DataFrame, statement: str, view: str = "books") -> DataFrame:
    """Register the books as the temporary view ``view`` and run a SQL statement."""
    books.createOrReplaceTempView(view)
    return books.sparkSession.sql(statement)


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the fully qualified path of the table's data directory."""
    location = _describe_table(spark, table)["location"]
    return Storage(spark, location).qualified(location)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the names of the table's partition columns."""
    return _describe_table(spark, table).get("partition_columns", [])


def _describe_table(spark: SparkSession, table: str) -> dict:
    statement = "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON"
    return json.loads(spark.sql(statement, {"name": table}).first()[0])


def discover_partitions(spark: SparkSession, table: str) -> None:
    """Recover partitions and refresh the table to pick up files written directly to its location."""
    if partition_columns(spark, table):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
