"""Find frequent phrases per language using dynamic itemset counting.

The corpus is split into *shards* that are scanned round-robin. A *stop* is the boundary between two
scans. Single words are counted from the first scan. A longer phrase is activated at the first stop
where both subphrases (dropping its first or last word) have reached the threshold, and is then
counted for one full cycle. All phrase lengths are counted concurrently, and every count is exact.

Active phrases are never enumerated, since that would require pairing all frequent phrases. Tasks
receive a *schedule* instead: a bounded hash table of the stop at which each phrase reached the
threshold. Hash collisions may activate phrases early or unnecessarily, which adds work but does not
affect counts. Counters are keyed by exact text and partitioned into *buckets*, which Spark shuffles
as compressed blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.distributed.joins import get_shuffle_partitions
from colophon.llm.arrays import (
    lengths_to_offsets,
    byte_lengths,
    hash_values,
    pack_numbers,
    rebatch_by_bytes,
    run_start_mask,
    mix_bits,
    to_binary,
    to_flat,
    unpack_numbers,
    rebatch_by_group,
)
from colophon.llm.bitmaps import collect_bitmap, lookup_slots, compute_slot_count
from colophon.llm.columns import to_utf8_bytes
from colophon.llm.words import split_pieces
from colophon.sources.workspace import ScratchSpace, materialize_work_table

UNKNOWN_LANG = "und"

_NEVER = 255

# Per-counter state. The key (phrase, newline, language) is stored separately.
_STATE_DTYPE = np.dtype([("key_bytes", "<u4"), ("start", "u1"), ("count", "<i8")])

_SEGMENT_SCHEMA = (
    "shard int, langs array<string>, lengths array<long>, terms binary, codes binary"
)
_BLOCK_SCHEMA = "bucket long, is_stored boolean, keys binary, states binary"


@dataclass(frozen=True)
class CountingConfig:
    """Settings for finding phrases of up to ``max_words`` words with at least ``min_count`` occurrences.

    The other settings only affect performance. More ``shards`` activate phrases sooner, but each
    scan is a Spark job. A task processes ``segment_bytes`` of text at a time, one counter bucket is
    allocated per ``words_per_bucket`` corpus words, and ``schedule_bytes`` caps the schedule size.
    """

    min_count: int = 100
    max_words: int = 5
    shards: int = 3
    segment_bytes: int = 3 << 20
    words_per_bucket: int = 1 << 20
    schedule_bytes: int = 1 << 26

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.max_words * self.shards >= _NEVER:
            raise ValueError(
                f"settings must be positive, and max_words * shards below {_NEVER}"
            )


class PhraseCounts(NamedTuple):
    """Frequent ``phrases`` (lang, phrase, count), ``totals`` (lang, n) and the number of scans."""

    phrases: DataFrame
    totals: DataFrame
    scans: int


def count_phrases(
    documents: DataFrame,
    counting: CountingConfig = CountingConfig(),
    text_column: str = "text",
    lang_column: str = "lang",
) -> PhraseCounts:
    """Return the frequent words and phrases and the total word count ``n`` for each language.

    Text is tokenized with ``split_pieces``. A phrase is a space-joined sequence of words within one
    piece. Overlapping occurrences and duplicate rows are all counted. Null text is treated as empty,
    a null language becomes ``und``, and other columns are ignored. Empty input produces no phrases
    or totals.
    """
    spark = documents.sparkSession
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN_LANG))
    texts = documents.select(
        lang.alias("lang"), to_utf8_bytes(text_column).alias("text")
    )
    with ScratchSpace(spark, "phrases") as scratch:
        segments = texts.mapInArrow(
            partial(_encode_segments, counting=counting), _SEGMENT_SCHEMA
        )
        segments = scratch.table(segments, folders_by="shard")
        lengths = segments.select(F.inline(F.arrays_zip("langs", "lengths"))).toDF(
            "lang", "words"
        )
        totals = materialize_work_table(
            lengths.groupBy("lang").agg(F.sum("words").alias("n")), "totals"
        )

        total_words = totals.agg(F.sum("n")).first()[0] or 0
        buckets = max(
            total_words // counting.words_per_bucket, 4 * get_shuffle_partitions(spark)
        )
        # There are at most total_words / min_count frequent phrases of each length.
        max_phrases = counting.max_words * total_words // counting.min_count
        schedule = np.full(
            compute_slot_count(max_phrases, counting.schedule_bytes), _NEVER, np.uint8
        )

        counters, scans, last_activation = (
            spark.createDataFrame([], _BLOCK_SCHEMA).limit(0),
            0,
            0,
        )
        while scans < last_activation + counting.shards:
            scan = partial(
                _scan_segments,
                packed_schedule=zstandard.compress(schedule, 1),
                stop=scans,
                buckets=buckets,
                counting=counting,
            )
            shard = segments.filter(F.col("shard") == scans % counting.shards)
            scans += 1
            merged = (
                shard.mapInArrow(scan, _BLOCK_SCHEMA)
                .union(counters.drop("reached"))
                .repartition("bucket")
                .sortWithinPartitions("bucket")
                .mapInArrow(
                    partial(_merge_counters, stop=scans, counting=counting),
                    f"{_BLOCK_SCHEMA}, reached array<long>",
                )
            )
            previous, counters = counters, scratch.table(merged)
            scratch.release(previous)

            newly_frequent = counters.select(F.explode("reached").alias("hash"))
            is_new = collect_bitmap(newly_frequent, F.col("hash"), len(schedule)) & (
                schedule == _NEVER
            )
            if is_new.any():
                schedule[is_new] = last_activation = scans

        decoded = counters.mapInArrow(
            _decode_phrase_counts, "phrase binary, lang binary, count long"
        )
        phrases = decoded.selectExpr(
            "string(lang) AS lang", "string(phrase) AS phrase", "count"
        )
        return PhraseCounts(materialize_work_table(phrases, "phrases"), totals, scans)


def _encode_segments(
    batches: Iterator[pa.RecordBatch], counting: CountingConfig
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode texts into segments. A code's lowest bit marks the start of a piece."""
    partition_id = TaskContext.get().partitionId()
    for i, batch in enumerate(
        rebatch_by_bytes(batches, "text", counting.segment_bytes), partition_id
    ):
        (terms, codes, bounds), is_piece_start = split_pieces(batch["text"])
        yield pa.record_batch(
            {
                "shard": pa.array([i % counting.shards], pa.int32()),
                "langs": pa.ListArray.from_arrays([0, batch.num_rows], batch["lang"]),
                "lengths": [np.diff(bounds)],
                "terms": [b" ".join(terms.to_pylist())],
                "codes": [pack_numbers(codes << 1 | is_piece_start)],
            }
        )


def _scan_segments(
    batches: Iterator[pa.RecordBatch],
    packed_schedule: bytes,
    stop: int,
    buckets: int,
    counting: CountingConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's partial counts for phrases active after ``stop``, grouped by bucket."""
    schedule = np.frombuffer(zstandard.decompress(packed_schedule), np.uint8)
    for batch in batches:
        for row in zip(*batch.columns):
            segment = dict(zip(batch.schema.names, row))
            if partial_counts := list(
                _count_active_phrases(segment, schedule, stop, counting)
            ):
                keys, states, hashes = zip(*partial_counts)
                bucket_ids = (np.concatenate(hashes) >> np.uint64(32)).astype(
                    np.int64
                ) % buckets
                order = np.argsort(
                    bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
                )
                keys = pa.concat_arrays(keys).take(order)
                states = np.concatenate(states)[order]
                yield _pack_counters(bucket_ids[order], keys, states, is_stored=False)


def _count_active_phrases(
    segment: dict[str, pa.Scalar],
    schedule: np.ndarray,
    stop: int,
    counting: CountingConfig,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the keys, states and hashes of a segment's active phrases, one length at a time."""
    vocabulary = segment["terms"].as_py().split(b" ")
    codes, is_piece_start = np.divmod(unpack_numbers(segment["codes"]), 2)
    langs = segment["langs"].values.cast(pa.binary()).dictionary_encode()
    lang_codes = np.repeat(
        langs.indices.to_numpy(), segment["lengths"].values.to_numpy()
    )
    terms = pa.array(vocabulary, pa.binary())
    word_hashes = hash_values(vocabulary)[codes]

    # Start positions and activation stops of the activated phrases of the current length.
    positions, activated_at = np.arange(len(codes)), np.zeros(len(codes), np.uint8)
    hashes = hash_values(langs.dictionary.to_pylist())[lang_codes]
    for length in range(1, counting.max_words + 1):
        hashes = mix_bits(hashes + word_hashes[positions + length - 1])
        if len(
            active := np.flatnonzero(activated_at >= max(stop - counting.shards + 1, 0))
        ):
            columns = (codes[positions[active] + offset] for offset in range(length))
            unique_indices, counts = _distinct_rows(
                lang_codes[positions[active]], *columns
            )
            selected = active[unique_indices]
            words = (
                terms.take(codes[positions[selected] + offset])
                for offset in range(length)
            )
            phrases = pc.binary_join_element_wise(*words, b" ")
            phrase_langs = langs.dictionary.take(lang_codes[positions[selected]])
            keys = pc.binary_join_element_wise(phrases, phrase_langs, b"\n")
            yield keys, _build_states(keys, activated_at[selected], counts), hashes[
                selected
            ]

        frequent_at = np.maximum(activated_at, lookup_slots(schedule, hashes))
        eligible_at = np.maximum(frequent_at[:-1], frequent_at[1:])
        extendable = np.flatnonzero(
            (eligible_at <= stop)
            & (np.diff(positions) == 1)
            & (is_piece_start[positions[1:]] == 0)
        )
        positions, activated_at, hashes = (
            positions[extendable],
            eligible_at[extendable],
            hashes[extendable],
        )


def _distinct_rows(
    first_column: np.ndarray, *other_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and a count for each distinct row of the 32-bit columns."""
    group_ids = first_column
    for column in other_columns:
        paired = pa.array(group_ids.astype(np.int64) << 32 | column)
        group_ids = paired.dictionary_encode().indices.to_numpy()
    counts = np.bincount(group_ids)
    unique_indices = np.empty(len(counts), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    return unique_indices, counts


def _merge_counters(
    batches: Iterator[pa.RecordBatch], stop: int, counting: CountingConfig
) -> Iterator[pa.RecordBatch]:
    """Merge each bucket's counters and list the hashes of newly frequent phrases in ``reached``.

    Counters still below the threshold after a full cycle are dropped.
    """
    for batch, bounds in rebatch_by_group(batches, ["bucket"]):
        for start, end in pairwise(bounds):
            keys, states, is_stored = _unpack_counters(batch[start:end])
            encoded = keys.dictionary_encode()
            keys = encoded.dictionary
            key_ids = encoded.indices.to_numpy()
            activated_at = np.empty(len(keys), np.uint8)
            counts = np.zeros(len(keys), np.int64)
            activated_at[key_ids] = states["start"]
            np.add.at(counts, key_ids, np.ascontiguousarray(states["count"]))

            is_frequent = counts >= counting.min_count
            keep_mask = is_frequent | (
                activated_at >= max(stop - counting.shards + 1, 0)
            )
            is_frequent[
                key_ids[is_stored & (states["count"] >= counting.min_count)]
            ] = False
            if keep_mask.any():
                retained = keys.filter(keep_mask)
                bucket_ids = np.broadcast_to(
                    batch["bucket"][start].as_py(), len(retained)
                )
                block = _pack_counters(
                    bucket_ids,
                    retained,
                    _build_states(retained, activated_at[keep_mask], counts[keep_mask]),
                    True,
                )
                newly_frequent = _hash_extendable_phrases(
                    keys.filter(is_frequent), counting.max_words
                )
                yield block.append_column(
                    "reached", pa.array([newly_frequent], pa.list_(pa.int64()))
                )


def _hash_extendable_phrases(keys: pa.Array, max_words: int) -> np.ndarray:
    """Hash phrases shorter than ``max_words`` with the same hash function that scans use."""
    phrases, langs = _split_phrase_keys(keys)
    (terms, codes, bounds), _ = split_pieces(phrases)
    word_hashes = hash_values(terms.to_pylist())[codes]
    lengths = np.diff(bounds)
    hashes = hash_values(langs.to_pylist())
    for offset in range(max_words - 1):
        active = np.flatnonzero(lengths > offset)
        hashes[active] = mix_bits(hashes[active] + word_hashes[bounds[active] + offset])
    return hashes[lengths < max_words].view(np.int64)


def _decode_phrase_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for blocks in rebatch_by_bytes(batches, "keys", 1 << 20):
        keys, states, _ = _unpack_counters(blocks)
        columns = [*_split_phrase_keys(keys), np.ascontiguousarray(states["count"])]
        yield pa.record_batch(columns, ["phrase", "lang", "count"])


def _split_phrase_keys(keys: pa.Array) -> tuple[pa.Array, pa.Array]:
    parts = pc.split_pattern(keys, b"\n", max_splits=1)
    return pc.list_element(parts, 0), pc.list_element(parts, 1)


def _build_states(
    keys: pa.Array, activated_at: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return np.rec.fromarrays(
        [byte_lengths(keys), activated_at, counts], _STATE_DTYPE
    ).view(np.ndarray)


def _pack_counters(
    bucket_ids: np.ndarray, keys: pa.Array, states: np.ndarray, is_stored: bool
) -> pa.RecordBatch:
    """Compress consecutive counters with the same bucket ID into one block."""
    key_buffer, bounds = to_flat(keys)
    run_starts = np.flatnonzero(run_start_mask(bucket_ids))
    runs = [*pairwise([*run_starts, len(bucket_ids)])]
    compress = zstandard.ZstdCompressor(1).compress
    return pa.record_batch(
        {
            "bucket": bucket_ids[run_starts],
            "is_stored": np.full(len(run_starts), is_stored),
            "keys": [
                compress(key_buffer[bounds[start] : bounds[end]]) for start, end in runs
            ],
            "states": [compress(states[start:end].tobytes()) for start, end in runs],
        }
    )


def _unpack_counters(blocks: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decompress blocks into keys, states and a mask of the counters stored before this scan."""
    decompress = zstandard.ZstdDecompressor().decompress
    key_buffers, state_buffers = (
        [*map(decompress, blocks[name].to_pylist())] for name in ("keys", "states")
    )
    states = np.frombuffer(b"".join(state_buffers), _STATE_DTYPE)
    keys = to_binary(
        np.frombuffer(b"".join(key_buffers), np.uint8),
        lengths_to_offsets(states["key_bytes"]),
    )
    sizes = [len(buffer) // _STATE_DTYPE.itemsize for buffer in state_buffers]
    return keys, states, np.repeat(blocks["is_stored"].to_pylist(), sizes)
