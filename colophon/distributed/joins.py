"""Skew-resistant joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.values import quoted_col, unique_column_name
from colophon.sources.workspace import ensure_checkpointed

BROADCAST_BYTES_CONF = "spark.colophon.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Per-row overhead in a join's hash table.
_BYTES_PER_HASHED_ROW = 40

# Salts are hash-partitioned, so a hot key needs several per task for collisions to even out.
SALTS_PER_TASK = 8

# A stream's keys cannot be counted in advance, so every key gets this many salts.
STREAM_SALTS = 32

# Maximum Bloom filter size in 64-bit words, which takes under 48 MiB as a broadcast table.
MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_FILTER_WORD = 2
_BITS_PER_KEY = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether ``rows`` is small enough to broadcast. Scans the data to measure it."""
    estimated_size = F.sum(
        F.octet_length(F.to_json(F.struct("*"))) + _BYTES_PER_HASHED_ROW
    )
    row_count, byte_count = rows.agg(F.count("*"), estimated_size).first()
    max_bytes = int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    return (byte_count or 0) <= max_bytes and (
        max_rows is None or row_count <= max_rows
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key, to a lookup with few rows per key.

    The lookup is materialised and measured first. A small lookup is broadcast, which avoids
    shuffling ``rows``. Otherwise, the hot keys are salted. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    lookup = ensure_checkpointed(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle-join ``rows`` to ``lookup``, salting each key in proportion to its frequency.

    Only lookup rows with hot keys are replicated. Non-key columns may have any names and types.
    """
    hash_col, num_salts_col, salt_col = (
        unique_column_name(rows, name, lookup) for name in ("key", "salts", "salt")
    )
    if rows.isStreaming:
        left, right = (
            df.withColumn(num_salts_col, F.lit(STREAM_SALTS)) for df in (rows, lookup)
        )
    else:
        hot_keys = F.broadcast(_find_hot_keys(rows, keys).toDF(hash_col, num_salts_col))
        left, right = (
            df.withColumn(hash_col, _key_hash(rows, keys))
            .join(hot_keys, hash_col, "left")
            .withColumn(num_salts_col, F.coalesce(num_salts_col, F.lit(1)))
            .drop(hash_col)
            for df in (rows, lookup)
        )
    # The partition id spreads exact duplicates across salts and, unlike a random number, is stable
    # on retry. The row is cast to a string because Spark cannot hash maps or variants.
    hash_bucket = F.pmod(
        F.xxhash64(F.spark_partition_id(), F.struct("*").cast("string")),
        F.col(num_salts_col),
    )
    row_salt = F.when(F.col(num_salts_col) > 1, hash_bucket.cast("int")).otherwise(0)
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col(num_salts_col) - 1))
    left = left.withColumn(salt_col, row_salt).drop(num_salts_col)
    right = right.withColumn(salt_col, exploded_salts).drop(num_salts_col)
    return left.join(right.hint("merge"), [*keys, salt_col], how).drop(salt_col)


def bloom_prefilter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the keys in ``wanted``, allowing false positives, without shuffling them.

    Uses a Bloom filter of bounded size. The false positive rate is about 0.1% for up to two
    million keys and rises beyond that. ``wanted`` is read twice.
    """
    word_count = min(wanted.count() // _KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    word_col, bits_col = (unique_column_name(rows, name) for name in ("word", "bits"))
    key_hash = _key_hash(rows, keys)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % word_count
    bit_positions = (
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63)
        for i in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (
            F.call_function("shiftleft", one, position.cast("int"))
            for position in bit_positions
        ),
    )
    bloom_filter = wanted.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bitmask).alias(bits_col)
    )
    might_contain = (F.col(word_col) == word_index) & (
        F.col(bits_col).bitwiseAND(bitmask) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``rows`` so that both sides hash identically."""
    return F.xxhash64(
        *(quoted_col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key's hash and salt count. There are fewer hot keys than total salts."""
    total_salts = SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    key_counts = rows.select(_key_hash(rows, keys).alias("key")).groupBy("key").count()
    key_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    num_salts = F.ceil(key_fraction * total_salts).cast("int")
    return ensure_checkpointed(
        key_counts.select("key", num_salts.alias("salts")).filter(F.col("salts") > 1)
    )
