"""Write and read compressed token ids in document order.

A token folder holds three Parquet tables. ``shards`` is written last and marks it as complete.

``code``
    Each ``token``'s canonical Huffman code length (``bits``) and the block size (``block_ids``).
``documents``
    One row per document, sorted by ``doc_id`` within and across files: ``n_tokens``, the encoded
    ids (``data``), block bit offsets (``checkpoints``), ``shard`` and ``offset`` within the shard.
``shards``
    The global token offset (``shard_start``) of each ``shard``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colophon.llm.arrays import (
    TOKEN_ID_DTYPE,
    lengths_to_offsets,
    rebatch_by_bytes,
    to_binary,
    to_flat,
    to_lists,
)
from colophon.llm.huffman import (
    EncodedRows,
    HuffmanCode,
    count_blocks,
    compute_code_lengths,
)
from colophon.sources.workspace import ScratchSpace, dropping_shuffles

MAX_CODE_BITS = 18
BLOCK_IDS = 256

_BYTES_PER_PASS = 1 << 20

_CODEBOOK_SCHEMA = "token long, bits int, block_ids int"
_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, data binary"
_SHARDED_DOCS_SCHEMA = f"{_ENCODED_SCHEMA}, shard int, offset long"
_SHARDS_SCHEMA = "shard int, shard_start long"


def write_token_files(
    documents: DataFrame,
    folder: str,
    max_code_bits: int = MAX_CODE_BITS,
    block_ids: int = BLOCK_IDS,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> None:
    """Write each row's token ids, given as little-endian uint32 values, to a new folder.

    The Huffman code is built from global token counts and supports up to ``2 ** max_code_bits``
    distinct ids. Null ids are treated as an empty document. Every row is written: duplicate
    document ids are ordered by token count and then encoded bytes, and null document ids sort
    last. Empty input produces a folder that reads back as an empty table.
    """
    spark = documents.sparkSession
    with ScratchSpace(spark, "tokens") as scratch:
        raw_df = scratch.table(
            documents.select(
                F.col(id_column).cast("long").alias("doc_id"),
                F.col(ids_column).alias("ids"),
            )
        )
        partial_counts = raw_df.select("ids").mapInArrow(
            _count_ids, "token long, count long"
        )
        totals = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        # One id over the limit is enough for ``compute_code_lengths`` to reject the vocabulary.
        totals = totals.limit(2**max_code_bits + 1).toArrow().sort_by("token")
        ids = totals["token"].to_numpy()
        lengths = compute_code_lengths(totals["count"].to_numpy(), max_code_bits)
        codebook = {
            "token": ids,
            "bits": lengths,
            "block_ids": np.full(len(ids), block_ids),
        }
        spark.createDataFrame(pa.table(codebook), _CODEBOOK_SCHEMA).coalesce(
            1
        ).write.parquet(f"{folder}/code")

        # Encode before sorting so the shuffle moves only a third of the bytes.
        encode = partial(_encode, ids=ids, lengths=lengths, block_ids=block_ids)
        encoded_df = scratch.table(raw_df.mapInArrow(encode, _ENCODED_SCHEMA))
        scratch.release(raw_df)
        by_id = F.asc_nulls_last("doc_id")
        sorted_df = encoded_df.repartitionByRange(by_id).sortWithinPartitions(
            by_id, "n_tokens", "data"
        )
        with dropping_shuffles(spark):
            sorted_df.mapInArrow(
                _assign_shard_offsets, _SHARDED_DOCS_SCHEMA
            ).write.parquet(f"{folder}/documents")

    shard_sizes = (
        _read_table(spark, folder, "documents", _SHARDED_DOCS_SCHEMA)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and the decoded ``ids``."""
    codebook = _read_table(spark, folder, "code", _CODEBOOK_SCHEMA).toArrow()
    ids = codebook["token"].to_numpy()
    lengths = codebook["bits"].to_numpy()
    block_ids = codebook["block_ids"][0].as_py() if len(ids) else BLOCK_IDS

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        huffman = HuffmanCode(ids, lengths, block_ids)
        for batch in rebatch_by_bytes(batches, "data", _BYTES_PER_PASS):
            checkpoints = batch["checkpoints"].flatten().to_numpy()
            counts = batch["n_tokens"].to_numpy()
            decoded = huffman.decode(
                EncodedRows(*to_flat(batch["data"]), checkpoints, counts)
            )
            metadata = batch.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column("ids", to_binary(*decoded))

    # Small enough to broadcast: there is one shard per write task.
    shards = F.broadcast(_read_table(spark, folder, "shards", _SHARDS_SCHEMA))
    return (
        _read_table(spark, folder, "documents", _SHARDED_DOCS_SCHEMA)
        .join(shards, "shard")
        .withColumn("start", F.col("shard_start") + F.col("offset"))
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
    )


def _read_table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{name}")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, counts = (
            pa.array(to_flat(batch["ids"], TOKEN_ID_DTYPE)[0]).value_counts().flatten()
        )
        yield pa.record_batch({"token": tokens.cast(pa.int64()), "count": counts})


def _encode(
    batches: Iterator[pa.RecordBatch],
    ids: np.ndarray,
    lengths: np.ndarray,
    block_ids: int,
) -> Iterator[pa.RecordBatch]:
    huffman = HuffmanCode(ids, lengths, block_ids)
    for batch in rebatch_by_bytes(batches, "ids", _BYTES_PER_PASS):
        encoded = huffman.encode(*to_flat(batch["ids"], TOKEN_ID_DTYPE))
        block_offsets = lengths_to_offsets(count_blocks(encoded.id_counts, block_ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": encoded.id_counts,
                "checkpoints": to_lists(encoded.checkpoints, block_offsets),
                "data": to_binary(encoded.data, encoded.byte_bounds),
            }
        )


def _assign_shard_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    next_offset = 0
    for batch in batches:
        offsets = next_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        next_offset = offsets[-1]
        sharded = batch.append_column(
            "shard", pa.array(np.full(batch.num_rows, shard, np.int32))
        )
        yield sharded.append_column("offset", pa.array(offsets[:-1]))
