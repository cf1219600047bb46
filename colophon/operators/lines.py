"""Data quality checks on raw dump lines, before any cleansing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.distributed.joins import join_lookup
from colophon.distributed.pairs import count_pairs
from colophon.functions.json_lines import (
    untag_field_name,
    is_blank,
    is_one_marked_object,
    json_type,
    parse_tagged_values,
)
from colophon.functions.values import evaluate_once, digest
from colophon.schema import RAW_RECORD_SCHEMA
from colophon.sources.dump import parse_lines
from colophon.sources.workspace import ensure_checkpointed

# A type mismatch in any of these fields excludes the record from the books table.
_TYPE_CHECKED_FIELDS = StructType(
    [RAW_RECORD_SCHEMA["number_of_pages"], RAW_RECORD_SCHEMA["authors"]]
)


def find_bad_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines unchanged, with ``fault`` set to ``broken`` or ``mistyped``.

    A broken line is neither blank nor exactly one JSON object. A mistyped line is an object whose
    page count or authors have the wrong type.
    """
    parsed = parse_lines(lines.filter(~is_blank(F.col("line"))), _TYPE_CHECKED_FIELDS)
    error_type = F.when(F.col("record").isNull(), "broken").when(
        F.col("mistyped"), "mistyped"
    )
    return parsed.select(*lines.columns, error_type.alias("fault")).dropna(
        subset="fault"
    )


def count_lines_by_drop(
    lines: DataFrame, bad_lines: DataFrame, drops: DataFrame
) -> DataFrame:
    """Count total, blank and bad lines (see ``find_bad_lines``) per listed or non-empty drop."""
    line_counts = lines.groupBy("drop_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_blank(F.col("line"))).alias("blank_count"),
    )
    error_counts = bad_lines.groupBy("drop_id").agg(
        F.count_if(F.col("fault") == "broken").alias("broken_count"),
        F.count_if(F.col("fault") == "mistyped").alias("mistyped_count"),
    )
    drop_files = drops.select("drop_id", "file_name")
    return drop_files.join(
        line_counts.join(error_counts, "drop_id", "left"), "drop_id", "full"
    ).fillna(0)


def profile_field_types(lines: DataFrame) -> DataFrame:
    """Return the line count and first drop for each top-level field and observed JSON type.

    ``mixed`` flags schema drift: fields with more than one non-null type. If an object has
    duplicate keys, the first value is used.
    """
    fields, name = F.get("values", 0), F.col("name")
    profile = (
        lines.withColumn("values", evaluate_once(parse_tagged_values(F.col("line"))))
        .filter(is_one_marked_object(F.col("values")))
        .withColumn("name", F.explode(F.array_distinct(F.map_keys(fields))))
        .withColumn("value", evaluate_once(fields[name]))
        .groupBy(
            untag_field_name(name).alias("field"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(F.count("*").alias("line_count"), F.min("drop_id").alias("first_drop_id"))
    )
    type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("field")
    )
    return profile.withColumn("mixed", type_count > 1)


def redelivered_drops(lines: DataFrame) -> DataFrame:
    """Return pairs of drops that share lines, with the fraction of the later drop that was resent.

    Lines are shuffled once, as digests, and each is reduced to the set of drops that contain it.
    """
    drop_sets = ensure_checkpointed(
        lines.filter(~is_blank(F.col("line")))
        .groupBy(digest(F.col("line")))
        .agg(F.sort_array(F.collect_set("drop_id")).alias("drops"))
        .groupBy("drops")
        .agg(F.count("*").alias("line_count"))
    )
    line_counts = (
        drop_sets.select(F.explode("drops").alias("drop_id"), "line_count")
        .groupBy("drop_id")
        .agg(F.sum("line_count"))
    )
    overlaps = count_pairs(drop_sets, F.col("drops"), weight=F.col("line_count"))
    overlaps = overlaps.toDF("drop_a", "drop_b", "shared_lines")
    overlaps = join_lookup(overlaps, line_counts.toDF("drop_a", "size_a"), ["drop_a"])
    overlaps = join_lookup(overlaps, line_counts.toDF("drop_b", "size_b"), ["drop_b"])
    return overlaps.select(
        "drop_a",
        "drop_b",
        "shared_lines",
        (F.col("shared_lines") / F.col("size_b")).alias("resent_share"),
        (F.col("shared_lines") == F.greatest("size_a", "size_b")).alias("identical"),
    )
