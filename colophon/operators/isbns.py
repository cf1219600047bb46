"""Validate ISBNs and find the books and records that share them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.distributed.components import connected_components
from colophon.distributed.joins import join_lookup
from colophon.functions.isbn import (
    compact_isbn,
    isbn_10_error,
    isbn_13_error,
    extract_valid_isbns,
)
from colophon.functions.values import evaluate_once
from colophon.sources.workspace import ensure_checkpointed


def _valid_isbns() -> Column:
    return extract_valid_isbns(F.col("isbn_10"), F.col("isbn_13"))


def find_invalid_isbns(records: DataFrame) -> DataFrame:
    """Return ISBNs that are empty, malformed or fail the checksum, with field and position."""
    isbns_by_field = F.create_map(
        F.lit("isbn_10"), "isbn_10", F.lit("isbn_13"), "isbn_13"
    )
    normalized = F.col("compact")
    error = F.when(F.col("field") == "isbn_10", isbn_10_error(normalized)).otherwise(
        isbn_13_error(normalized)
    )
    return (
        records.select("record_id", F.explode(isbns_by_field).alias("field", "isbns"))
        .select("record_id", "field", F.posexplode("isbns").alias("index", "isbn"))
        .withColumn("compact", evaluate_once(compact_isbn(F.col("isbn"))))
        .withColumns({"place": F.col("index") + 1, "problem": error})
        .dropna(subset="problem")
        .select("record_id", "field", "place", "isbn", "problem")
    )


def build_isbn_index(books: DataFrame) -> DataFrame:
    """Return the book count, distinct title count and first title in sort order per valid ISBN."""
    title_counts = (
        books.select(F.explode(_valid_isbns()).alias("isbn"), "title")
        .groupBy("isbn", "title")
        .agg(F.count("*").alias("books"))
    )
    return title_counts.groupBy("isbn").agg(
        F.sum("books").alias("book_count"),
        F.count("title").alias("title_count"),
        F.min("title").alias("title"),
    )


def isbn_clusters(records: DataFrame) -> DataFrame:
    """Assign each record with a valid ISBN to a cluster of records connected by shared ISBNs.

    Graph nodes are ISBNs rather than records. Only the few records with multiple distinct ISBNs
    add edges, and a placeholder ISBN shared by a third of all records is a single node.
    """
    numeric_isbns = evaluate_once(_valid_isbns().cast("array<long>"))
    record_isbns = ensure_checkpointed(
        records.select("record_id", numeric_isbns.alias("isbns")).filter(
            F.size("isbns") > 0
        )
    )
    min_isbn = F.array_min("isbns")
    edges = (
        record_isbns.filter(F.size("isbns") > 1)
        .select(min_isbn, F.explode("isbns"))
        .distinct()
    )
    components = connected_components(edges).select(
        F.col("node").alias("isbn"), "component"
    )

    members = join_lookup(
        record_isbns.select("record_id", min_isbn.alias("isbn")),
        components,
        ["isbn"],
        "left",
    )
    members = members.select(
        "record_id", F.coalesce("component", "isbn").alias("cluster")
    )
    multi_record_clusters = (
        members.groupBy("cluster")
        .agg(F.min("record_id").alias("first_record"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return join_lookup(members, multi_record_clusters, ["cluster"], "left").select(
        "record_id",
        F.coalesce("first_record", "record_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
