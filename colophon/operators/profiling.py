"""Data profiling for raw dump records: fill rates, date parsing coverage and rule failures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.distributed.ranking import top_k_per_group
from colophon.functions.dates import (
    ADDITIONAL_FORMATS,
    date_shape,
    first_matching_format,
    extract_max_year,
    year_from_formats,
)
from colophon.functions.rules import Rules, book_rules, fails
from colophon.functions.values import evaluate_once, is_non_empty
from colophon.operators.cleansing import apply_rules, passes_all, with_publish_year
from colophon.schema import RAW_RECORD_SCHEMA

# Field combinations used to assess whether names could substitute for author ids.
NAME_FIELD_SETS = {
    "with_name": ("name",),
    "with_name_and_title": ("name", "title"),
    "with_personal_name_and_title": ("personal_name", "title"),
}


def count_populated_fields(
    records: DataFrame, field_sets: Mapping[str, Sequence[str]] = NAME_FIELD_SETS
) -> DataFrame:
    """Return one row counting, per field set, the records with all of its fields populated."""

    def count_populated(names: Sequence[str]) -> Column:
        return F.count_if(
            passes_all(is_non_empty(records.schema[name]) for name in names)
        )

    return records.agg(
        *(count_populated(names).alias(label) for label, names in field_sets.items())
    )


def compute_fill_rates_by_drop(records: DataFrame) -> DataFrame:
    """Compute each raw field's fill rate per drop and across all drops."""
    drop_counts = records.groupBy("drop_id").agg(
        F.count("*").alias("record_count"),
        *(
            F.count_if(is_non_empty(field)).alias(field.name)
            for field in RAW_RECORD_SCHEMA
        ),
    )
    field_window = Window.partitionBy("field")
    overall_rate = F.sum("filled_count").over(field_window) / F.sum(
        "record_count"
    ).over(field_window)
    return drop_counts.unpivot(
        ["drop_id", "record_count"], RAW_RECORD_SCHEMA.names, "field", "filled_count"
    ).select(
        "drop_id",
        "field",
        "record_count",
        "filled_count",
        (F.col("filled_count") / F.col("record_count")).alias("fill_rate"),
        overall_rate.alias("overall_rate"),
    )


def count_rule_rejections(records: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Count, per rule, the records that fail it, fail it first, and remain after it."""
    rules = book_rules() if rules is None else rules
    flag_names = [f"fails_{index}" for index in range(len(rules))]
    failure_flags = with_publish_year(records).select(
        *(
            fails(rule).alias(flag_name)
            for flag_name, rule in zip(flag_names, rules.values())
        )
    )
    rule_stats, passed_previous = [], F.lit(True)
    for name, failed in zip(rules, map(F.col, flag_names)):
        rule_stats.append(
            F.struct(
                F.lit(name).alias("rule_name"),
                F.count_if(failed).alias("failed_count"),
                F.count_if(passed_previous & failed).alias("first_failed_count"),
                F.count_if(passed_previous & ~failed).alias("remaining_count"),
            )
        )
        passed_previous &= ~failed
    return failure_flags.agg(F.array(*rule_stats).alias("lines")).select(
        F.inline("lines")
    )


def _count_publish_dates(records: DataFrame) -> DataFrame:
    """Count records per date string. Values repeat heavily, so aggregating first saves parsing."""
    return records.groupBy("publish_date").agg(F.count("*").alias("record_count"))


def build_year_lookup(records: DataFrame) -> DataFrame:
    """Map each distinct publish date to the year parsed by the load and its record count."""
    return with_publish_year(_count_publish_dates(records)).select(
        "publish_date", "publish_year", "record_count"
    )


def build_format_lookup(records: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Map each distinct publish date to its first match in ``formats`` and the parsed year."""
    date_counts = _count_publish_dates(records.dropna(subset="publish_date"))
    return date_counts.withColumn(
        "fit", first_matching_format(F.col("publish_date"), formats)
    ).select("publish_date", "fit.format_number", "fit.publish_year", "record_count")


def profile_unparsed_dates(records: DataFrame) -> DataFrame:
    """Group dates with no parseable year by pattern, to show which formats are worth adding."""
    publish_date = F.col("publish_date")
    return (
        build_year_lookup(records)
        .filter((publish_date != "") & F.col("publish_year").isNull())
        .groupBy(date_shape(publish_date).alias("shape"))
        .agg(
            F.sum("record_count").alias("record_count"),
            F.count("*").alias("text_count"),
            F.min(publish_date).alias("example"),
        )
    )


def find_recoverable_books(
    records: DataFrame,
    formats: Sequence[str] = ADDITIONAL_FORMATS,
    rules: Rules | None = None,
) -> DataFrame:
    """Find records with no parseable year that would be valid books given a fallback year.

    ``year_source`` is ``format`` if one of ``formats`` parses the date, otherwise ``copyright``.
    """
    rules = book_rules() if rules is None else rules
    parsed_year = F.col("by_format")
    recovered = (
        with_publish_year(records)
        .filter(F.col("publish_year").isNull())
        .withColumn(
            "by_format",
            evaluate_once(year_from_formats(F.col("publish_date"), formats)),
        )
        .withColumn(
            "publish_year",
            F.coalesce(parsed_year, extract_max_year(F.col("copyright_date"))),
        )
        .dropna(subset="publish_year")
    )
    books = apply_rules(
        recovered, (rule for name, rule in rules.items() if name != "publish_date")
    )
    source = F.when(parsed_year.isNotNull(), "format").otherwise("copyright")
    return books.select(
        "record_id", "publish_date", "publish_year", source.alias("year_source")
    )


def review_sample(records: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample ``size`` records uniformly from each drop for manual review.

    The sample depends only on the seed and the record ids, so it is reproducible.
    """
    sort_keys = [F.xxhash64(F.lit(seed), "record_id"), F.col("record_id")]
    return top_k_per_group(records, ["drop_id"], sort_keys, size).drop("place")
