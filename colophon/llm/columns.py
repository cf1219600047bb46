"""Shared Spark helpers for reading text columns, building row keys and joining results."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.values import unique_column_name
from colophon.llm.arrays import blocks, byte_lengths

BLOCK_BYTES = 2 << 20

_NULL_ID_SENTINEL = 2**63 - 1

BlockFunction = Callable[[pa.Array], pa.Array]


def text_or_empty(column: str | Column) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def to_utf8_bytes(column: str | Column) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def to_valid_unicode(column: str | Column) -> Column:
    """Sanitize text for libraries: null becomes empty and malformed UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def id_nulls_last(id_column: str) -> Column:
    """Cast the id to long, replacing null with a sentinel that sorts last."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(_NULL_ID_SENTINEL))


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Build a composite document key that handles null ids and ids shared by different texts."""
    return {
        "doc": id_nulls_last(id_column),
        "variant": F.hash(text_or_empty(text_column)),
    }


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_blocks(
    column: str | Column,
    result_type: str,
    block_fn_factory: Callable[[], BlockFunction],
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply a Python function to a string or binary column in blocks of about ``block_bytes``.

    ``block_fn_factory`` is called once per non-empty task and returns the function to apply.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = None
        for batch in batches:
            for block in blocks(byte_lengths(batch), block_bytes):
                block_fn = block_fn or block_fn_factory()
                yield block_fn(batch[block])

    # Mark the UDF nondeterministic so the optimizer cannot inline it in a filter and run it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of the struct as a top-level column."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({name: F.col(temp_column)[name] for name in fields}).drop(
        temp_column
    )


def join_results(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    results_df: DataFrame,
    join_fn: Callable[..., DataFrame] = lambda left, right, on, how: left.join(
        right, on, how
    ),
) -> DataFrame:
    """Left join the non-key columns of ``results_df``, which must have at most one row per key.

    ``join_keys`` maps each key column of ``results_df`` to an expression over ``df``. Unmatched
    rows get nulls.
    """
    key_aliases = {name: unique_column_name(df, name) for name in join_keys}
    keyed_df = df.withColumns(
        {key_aliases[name]: expr for name, expr in join_keys.items()}
    )
    keyed_df = keyed_df.drop(
        *(name for name in results_df.columns if name not in join_keys)
    )
    joined_df = join_fn(
        keyed_df,
        results_df.withColumnsRenamed(key_aliases),
        list(key_aliases.values()),
        "left",
    )
    return joined_df.drop(*key_aliases.values())
