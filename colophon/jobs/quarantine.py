"""Quarantine data that the load would silently discard, so it can be inspected and repaired.

Each job writes to a folder that must not already exist and is published only when complete. A
failed job is safe to retry. Rerunning a completed job fails rather than mixing old and new rows.
"""

from pyspark.sql import DataFrame

from colophon.functions.rules import Rules
from colophon.operators.cleansing import build_books, get_rejected_records
from colophon.operators.lines import find_bad_lines, count_lines_by_drop
from colophon.sources.storage import Storage


def quarantine_records(
    records: DataFrame, folder: str, rules: Rules | None = None
) -> DataFrame:
    """Write valid and rejected records to separate subfolders, and return the rejected records.

    Records that pass the rules go to ``books``. The rest go to ``quarantine`` with all their
    fields and their rejection reasons.
    """
    spark = records.sparkSession
    rejected_records = get_rejected_records(records, rules)
    with Storage(spark, folder).drafting(folder) as staging:
        build_books(records, rules).write.parquet(f"{staging}/books")
        rejected_records.write.parquet(f"{staging}/quarantine")
    return spark.read.schema(rejected_records.schema).parquet(f"{folder}/quarantine")


def audit_lines(lines: DataFrame, drops: DataFrame, folder: str) -> DataFrame:
    """Write lines with syntax or type errors to ``folder``, and return line counts per drop."""
    spark = lines.sparkSession
    bad_lines = find_bad_lines(lines)
    with Storage(spark, folder).drafting(folder) as staging:
        bad_lines.write.parquet(staging)
    return count_lines_by_drop(
        lines, spark.read.schema(bad_lines.schema).parquet(folder), drops
    )
