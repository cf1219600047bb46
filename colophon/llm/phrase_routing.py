"""Route each passage of a large query set only to the index segments where it can match.

Consecutive windows of an item are grouped into a passage, and their overlap is its *anchor*. The
anchor is split into ``slop + 1`` n-grams, so any match contains at least one intact n-gram. A
passage is routed to the segments that contain one of its n-grams. The cost is that of scanning the
items and the index, plus the candidate pairs found, rather than that of a cross join.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.distributed.joins import join_lookup
from colophon.llm.arrays import (
    lengths_to_offsets,
    hash_values,
    concat_ranges,
    rebatch_by_bytes,
    mix_bits,
    iter_rows,
    to_lists,
)
from colophon.llm.bitmaps import collect_bitmap, lookup_slots, compute_slot_count
from colophon.llm.columns import BLOCK_BYTES
from colophon.llm.words import split_words
from colophon.sources.workspace import ScratchSpace

# An n-gram of this length is selective even when its words are common.
MAX_NGRAM_WORDS = 8

# Segment n-grams are prefiltered against a bitmap of the query n-grams.
_SLOTS_PER_RUN, _MAX_SLOTS = 256, 1 << 27

_ANCHOR_NGRAMS_SCHEMA = "item string, source long, text binary, words long, run long"

# Returns the hashes of a segment's words in text order.
WordHashFunction = Callable[[dict[str, pa.Scalar]], np.ndarray]


def route_passages(
    index: DataFrame,
    word_hashes: WordHashFunction,
    items: DataFrame,
    window_words: int,
    slop: int,
    block_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Join each segment to its candidate ``passages`` (item, text), dropping segments with none.

    Passages are split into blocks of about ``block_bytes``, with one row per segment and block.
    """
    query_ngrams = scratch.table(
        items.withColumn("source", F.xxhash64("item", "text")).mapInArrow(
            partial(_emit_anchor_ngrams, window_words=window_words, slop=slop),
            _ANCHOR_NGRAMS_SCHEMA,
        )
    )
    ngram_count, lengths = query_ngrams.agg(
        F.count("*"), F.collect_set("words")
    ).first()
    bitmap = collect_bitmap(
        query_ngrams,
        F.col("run"),
        compute_slot_count(_SLOTS_PER_RUN * ngram_count, _MAX_SLOTS),
    )
    emit_ngrams = partial(
        _emit_segment_ngrams,
        hashes=word_hashes,
        lengths=lengths,
        wanted=np.packbits(bitmap),
    )

    index = index.withColumn("segment", F.xxhash64("documents"))
    segment_ngrams = scratch.table(
        index.mapInArrow(emit_ngrams, "segment long, run long").distinct()
    )
    candidates = scratch.table(
        join_lookup(segment_ngrams, query_ngrams.drop("words"), ["run"])
    )
    passage_bytes = F.sum(F.length("text") + F.octet_length("item"))
    block_counts = candidates.groupBy("segment").agg(
        F.ceil(passage_bytes / block_bytes).alias("blocks")
    )
    passage_blocks = (
        join_lookup(candidates, block_counts, ["segment"])
        .groupBy("segment", F.pmod("source", "blocks"))
        .agg(F.collect_list(F.struct("item", "text")).alias("passages"))
        .select("segment", "passages")
    )
    return join_lookup(index, passage_blocks, ["segment"])


def _emit_anchor_ngrams(
    batches: Iterator[pa.RecordBatch], window_words: int, slop: int
) -> Iterator[pa.RecordBatch]:
    """Split items into passages and emit one row per passage and anchor n-gram hash."""
    for batch in rebatch_by_bytes(batches, "text", BLOCK_BYTES // (slop + 1) ** 2):
        terms, codes, bounds = split_words(batch["text"])
        lengths = np.diff(bounds)
        window_sizes = np.minimum(lengths, window_words)
        item_ngram_lengths = np.clip(window_sizes // (slop + 1), 1, MAX_NGRAM_WORDS)
        # A gap cannot split a unigram, so one is enough.
        ngram_counts = np.where(item_ngram_lengths > 1, slop + 1, 1)
        stride = np.maximum(window_sizes - item_ngram_lengths * ngram_counts + 1, 1)

        passage_counts = np.where(
            lengths > 0, (lengths - window_sizes) // stride + 1, 0
        )
        item_idx = np.repeat(np.arange(len(lengths)), passage_counts)
        passage_starts = (
            bounds[item_idx] + concat_ranges(0, passage_counts) * stride[item_idx]
        )
        anchors = np.minimum(
            passage_starts + stride[item_idx] - 1,
            bounds[item_idx + 1] - window_sizes[item_idx],
        )
        sizes = anchors + window_sizes[item_idx] - passage_starts
        passage_words = to_lists(
            terms.take(codes[concat_ranges(passage_starts, sizes)]),
            lengths_to_offsets(sizes),
        )

        passage_idx = np.repeat(np.arange(len(item_idx)), ngram_counts[item_idx])
        ngram_lengths = item_ngram_lengths[item_idx[passage_idx]]
        starts = (
            anchors[passage_idx]
            + concat_ranges(0, ngram_counts[item_idx]) * ngram_lengths
        )
        word_hashes = hash_values(terms.to_pylist())[codes]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(MAX_NGRAM_WORDS):
            active = ngram_lengths > offset
            hashes[active] = mix_bits(
                hashes[active] + word_hashes[starts[active] + offset]
            )
        yield pa.record_batch(
            {
                "item": batch["item"].take(item_idx[passage_idx]),
                "source": batch["source"].take(item_idx[passage_idx]),
                "text": pc.binary_join(passage_words, b" ").take(passage_idx),
                "words": ngram_lengths,
                "run": hashes.view(np.int64),
            }
        )


def _emit_segment_ngrams(
    batches: Iterator[pa.RecordBatch],
    hashes: WordHashFunction,
    lengths: list[int],
    wanted: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Emit each segment's n-gram hashes for the given lengths, filtered by the ``wanted`` bitmap."""
    bitmap = np.unpackbits(wanted).view(bool)
    for segment in iter_rows(batches):
        word_hashes = hashes(segment)
        ngram_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
        for length in range(1, max(lengths, default=0) + 1):
            ngram_hashes = mix_bits(ngram_hashes[:-1] + word_hashes[length - 1 :])
            if length in lengths:
                matches = np.unique(
                    ngram_hashes[lookup_slots(bitmap, ngram_hashes)]
                ).view(np.int64)
                segment_ids = np.full(len(matches), segment["segment"].as_py())
                yield pa.record_batch({"segment": segment_ids, "run": matches})
