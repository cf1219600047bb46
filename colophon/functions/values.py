"""General-purpose column predicates and hashing helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str, *other_dfs: DataFrame) -> str:
    """Generate a temporary column name that is unused in all the given DataFrames."""
    existing_names = {
        column.lower() for frame in (df, *other_dfs) for column in frame.columns
    }
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def is_non_empty(field: StructField) -> Column:
    """Check that a field is not null, an empty string or an empty array. Whitespace passes."""
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return value.isNotNull() & (value != "")
    if isinstance(field.dataType, ArrayType):
        return value.isNotNull() & (F.size(value) > 0)
    return value.isNotNull()


def evaluate_once(expression: Column) -> Column:
    """Prevent an expression from being re-evaluated. Use as a top-level column in ``select``.

    The optimizer inlines a column's expression into every downstream filter that references it,
    but cannot do so across a generator. Filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(expression))


def distinct_elements(values: Column) -> Column:
    """Remove nulls and duplicates from an array."""
    return F.array_distinct(F.array_compact(values))


def digest(text: Column) -> Column:
    """Return the text's 32-byte SHA-256 hash, for shuffling in place of the full text."""
    return F.unhex(F.sha2(text, 256))


def row_digest(columns: Sequence[str]) -> Column:
    """Return a row hash that matches only for rows that are equal in all ``columns``.

    Nulls compare equal, array order matters, and a null array differs from an empty one.
    """
    return digest(F.to_json(F.struct(*columns)))
