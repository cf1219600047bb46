"""Read and write JSON Lines dump files, tolerating malformed lines and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from colophon.functions.json_lines import (
    END_SENTINEL,
    STRICT_JSON,
    is_blank,
    is_json_object,
    is_one_marked_object,
    wrap_with_sentinel,
)
from colophon.functions.values import evaluate_once
from colophon.schema import RAW_RECORD_SCHEMA

# By default, Spark also splits lines on a bare carriage return, which JSON treats as whitespace.
LINE_END = "\n"


def read_dump(
    spark: SparkSession, path: str, schema: StructType | None = RAW_RECORD_SCHEMA
) -> DataFrame:
    """Read plain or compressed dump files into one typed record per non-blank line.

    A line that is not exactly one JSON object yields an all-null record. A type mismatch nulls
    only the affected field. ``schema=None`` infers the schema, at the cost of a second pass.
    """
    if schema is None:
        reader = spark.read.options(
            **STRICT_JSON, mode="DROPMALFORMED", lineSep=LINE_END
        )
        schema = reader.json(path).schema
    return parse_text_records(spark.read.text(path, lineSep=LINE_END), schema)


def parse_text_records(
    text_df: DataFrame, schema: StructType = RAW_RECORD_SCHEMA
) -> DataFrame:
    """Parse records from text split on ``LINE_END``, stripping the trailing CR of CRLF endings."""
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return parse_line_records(text_df.select(line.alias("line")), schema)


def parse_line_records(
    lines: DataFrame, schema: StructType = RAW_RECORD_SCHEMA
) -> DataFrame:
    """Parse the ``line`` column of a batch or streaming DataFrame with ``read_dump`` semantics."""
    parsed_df = parse_lines(lines.filter(~is_blank(F.col("line"))), schema)
    return parsed_df.select("record.*")


def parse_lines(lines: DataFrame, schema: StructType = RAW_RECORD_SCHEMA) -> DataFrame:
    """Parse the ``line`` column and add ``record`` and ``mistyped`` columns.

    ``record`` is null unless the line is exactly one JSON object. ``mistyped`` flags records with
    a field whose type does not match ``schema``. Valid lines are parsed once; only the few with
    parse errors are parsed again, to distinguish type mismatches from malformed JSON.
    """
    sentinel_schema = StructType([*schema, StructField(END_SENTINEL, StringType())])
    # The array field is also named after the sentinel, so a line cannot inject a second array.
    envelope_schema = StructType(
        [
            StructField(END_SENTINEL, ArrayType(sentinel_schema)),
            StructField("error", StringType()),
        ]
    )
    envelope_json = F.concat(
        F.lit(f'{{"{END_SENTINEL}":'), wrap_with_sentinel(F.col("line")), F.lit("}")
    )
    parsed = F.from_json(
        envelope_json,
        envelope_schema,
        {**STRICT_JSON, "columnNameOfCorruptRecord": "error"},
    )

    values = F.col("parsed")[END_SENTINEL]
    has_error = F.col("parsed.error").isNotNull()
    is_well_formed = F.when(has_error, is_json_object(F.col("line"))).otherwise(
        is_one_marked_object(values)
    )
    record = F.when(is_well_formed, F.get(values, 0))

    return (
        lines.withColumn("parsed", evaluate_once(parsed))
        .withColumn("marked", evaluate_once(record))
        .select(
            *lines.columns,
            F.col("marked").dropFields(END_SENTINEL).alias("record"),
            (has_error & F.col("marked").isNotNull()).alias("mistyped"),
        )
    )


def write_dump(lines: DataFrame, output_dir: str) -> None:
    """Write archived lines as dump files to ``output_dir``, which must not already exist."""
    lines.select("line").write.text(output_dir)
