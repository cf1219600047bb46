"""Schemas for dump records, books and the tables in a catalogue directory."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_STRING_ARRAY = ArrayType(StringType())
_KEY_ARRAY = ArrayType(StructType([StructField("key", StringType())]))


def _build_struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The fields that the load reads from a dump line. All others are ignored.
RAW_RECORD_SCHEMA = _build_struct_type(
    title=_STRING,
    genres=_STRING_ARRAY,
    authors=_KEY_ARRAY,
    copyright_date=_STRING,
    languages=_KEY_ARRAY,
    latest_revision=LongType(),
    url=_STRING_ARRAY,
    number_of_pages=LongType(),
    publish_date=_STRING,
    publish_country=_STRING,
    series=_STRING_ARRAY,
    publishers=_STRING_ARRAY,
    isbn_10=_STRING_ARRAY,
    isbn_13=_STRING_ARRAY,
    name=_STRING,
    personal_name=_STRING,
)

# The books table's columns, in table order. There is no primary key: each row counts as one book.
BOOKS_SCHEMA = _build_struct_type(
    title=_STRING,
    genres=_STRING_ARRAY,
    copyright_date=_STRING,
    languages=_STRING_ARRAY,
    latest_revision=IntegerType(),
    url=_STRING_ARRAY,
    number_of_pages=IntegerType(),
    publish_country=_STRING,
    series=_STRING_ARRAY,
    publishers=_STRING_ARRAY,
    isbn_10=_STRING_ARRAY,
    isbn_13=_STRING_ARRAY,
    author_id=_STRING,
    publish_year=IntegerType(),
)

# A landed raw record with its metadata: record ID, drop ID, source key and modification time.
RECORDS_SCHEMA = _build_struct_type(
    record_id=LongType(),
    drop_id=LongType(),
    record_key=_STRING,
    last_modified=TimestampNTZType(),
    **{field.name: field.dataType for field in RAW_RECORD_SCHEMA},
)

# A dump file line, stored as raw text.
LINES_SCHEMA = _build_struct_type(line_id=LongType(), drop_id=LongType(), line=_STRING)

# The file listing of the landing directory. Timestamps are UTC.
DROPS_SCHEMA = _build_struct_type(
    drop_id=LongType(), file_name=_STRING, landed_at=TimestampNTZType()
)

# User search phrases to match against titles.
PHRASES_SCHEMA = _build_struct_type(phrase_id=LongType(), phrase=_STRING)
