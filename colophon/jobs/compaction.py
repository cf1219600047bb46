"""Compact the books table and remove duplicates left by repeated loads."""

from uuid import uuid4

from pyspark.sql import SparkSession

from colophon.sources.books_table import create_database_for_table, save_added_columns
from colophon.sources.storage import Storage


def compact_books_table(
    spark: SparkSession, table: str, new_table: str, location: str
) -> None:
    """Create ``new_table`` from the distinct rows of ``table``, partitioned by ``publish_year``.

    The source table is not modified, and the new one is registered in the catalog only after all
    its files are written, so a failure cannot lose data. Each attempt writes to its own subfolder
    of ``location``. Point loads and readers at the new table once it exists.
    """
    create_database_for_table(spark, new_table)
    folder = Storage(spark, location).qualified(f"{location}/books-{uuid4().hex}")
    # Rebalance so that small partitions get one file and large ones are split across tasks.
    books = spark.table(table).distinct().hint("rebalance", "publish_year")
    books.write.saveAsTable(
        new_table, format="parquet", partitionBy="publish_year", path=folder
    )
    save_added_columns(spark, new_table)
