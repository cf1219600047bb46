"""Readers for the five Parquet tables in a catalogue directory, used by the built-in reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colophon import schema


def read_table(spark: SparkSession, path: str, table_schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, keeping its column order regardless of partitioning."""
    return spark.read.schema(table_schema).parquet(path).select(*table_schema.names)


@dataclass(frozen=True)
class Catalogue:
    """Reader for tables stored as files or directories named ``<table>.parquet`` in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def records_path(self) -> str:
        return self._path("dump_records")

    @property
    def books_path(self) -> str:
        return self._path("stored_books")

    def records(self) -> DataFrame:
        """Read the raw records from all drops, typed but not cleansed."""
        return read_table(self.spark, self.records_path, schema.RECORDS_SCHEMA)

    def lines(self) -> DataFrame:
        """Read the dump lines archived as raw JSON text."""
        return read_table(self.spark, self._path("dump_lines"), schema.LINES_SCHEMA)

    def books(self) -> DataFrame:
        """Read the books stored by previous loads."""
        return read_table(self.spark, self.books_path, schema.BOOKS_SCHEMA)

    def drops(self) -> DataFrame:
        """Read the file listing of the landing directory."""
        return read_table(self.spark, self._path("dump_drops"), schema.DROPS_SCHEMA)

    def phrases(self) -> DataFrame:
        """Read the user search phrases to match against titles."""
        return read_table(
            self.spark, self._path("title_phrases"), schema.PHRASES_SCHEMA
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
