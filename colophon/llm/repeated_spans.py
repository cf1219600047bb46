"""Exact substring deduplication: remove byte spans that already occur earlier in the corpus.

A *window* is a suffix of a text truncated to ``min_bytes``. Suffixes are sorted only to that depth
with a most-significant-digit radix sort, so the groups that remain at the end are the duplicates.

The first digit is the window's *anchor* (minimizer): the smallest hash among its fixed-length
substrings. Equal windows have equal anchors, and adjacent windows usually share one, so a whole run
of them is shuffled as one short *piece* of text. Each pass drops singleton groups. The first pass
shuffles only positions, so text that does not recur is never shuffled as pieces. Hashes determine
how windows are partitioned, never whether they are duplicates.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.distributed.joins import join_lookup
from colophon.llm.arrays import (
    blocks,
    lengths_to_offsets,
    byte_lengths,
    concat_ranges,
    run_start_mask,
    mix_bits,
    to_binary,
    to_flat,
    to_lists,
    rebatch_by_group,
)
from colophon.llm.columns import to_utf8_bytes, document_key, let, named, join_results
from colophon.sources.workspace import ScratchSpace, materialize_work_table

MIN_BYTES = 100
MAX_PIECES_PER_ANCHOR = 2000

# Anchor lengths to try in order, as percentages of the window length.
_ANCHOR_PERCENTS = (40, 85, 100)

_DIGIT_BYTES = 5
_SUFFIXES_PER_SORT = 1 << 17
_POSITION_BITS = 16
_WINDOWS_PER_SCAN = 1 << 15
_BYTES_PER_BLOCK = 1 << 18

_RUN_SCHEMA = "doc long, variant int, start int, end int"
_PIECE_SCHEMA = "doc long, variant int, start int, anchor long, bytes binary"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    pieces_per_anchor: int = MAX_PIECES_PER_ANCHOR,
) -> DataFrame:
    """Return the ``spans`` to remove for each document (see ``document_key``) that has any.

    An anchor with more than ``pieces_per_anchor`` distinct pieces, such as one inside a common
    line, is a hot key. Its pieces are split again with longer anchors, up to the window length.
    """
    if not 1 <= min_bytes <= _WINDOWS_PER_SCAN:
        raise ValueError(f"min_bytes must be from 1 to {_WINDOWS_PER_SCAN}")
    key_columns = named(document_key(id_column, text_column))
    texts = documents.select(*key_columns, to_utf8_bytes(text_column).alias("bytes"))
    anchor_lengths = sorted(
        {-(-min_bytes * percent // 100) for percent in _ANCHOR_PERCENTS}
    )

    with ScratchSpace(documents.sparkSession, "suffixes") as scratch:
        # Run and piece boundaries depend on how rows were batched. Materialize them before
        # shuffling so that a retried task emits the same rows.
        anchored = scratch.table(
            _build_anchored_runs(texts, min_bytes, anchor_lengths[0])
        )
        recurring = scratch.table(
            _merge_runs_into_spans(_filter_recurring_runs(anchored), 1)
        )
        scratch.release(anchored)
        pending = scratch.table(_extract_span_bytes(texts, recurring, min_bytes))
        unskewed_pieces = []
        for anchor_bytes in anchor_lengths:
            split = partial(
                _split_pieces, min_bytes=min_bytes, anchor_bytes=anchor_bytes
            )
            pieces = scratch.table(
                _deduplicate_pieces(pending.mapInArrow(split, _PIECE_SCHEMA))
            )
            scratch.release(pending)
            counts = pieces.groupBy("anchor").count()
            hot_keys = scratch.table(
                counts.filter(F.col("count") > pieces_per_anchor).drop("count")
            )
            if anchor_bytes == min_bytes or hot_keys.isEmpty():
                break
            unskewed_pieces.append(
                join_lookup(pieces, hot_keys, ["anchor"], "left_anti")
            )
            pending = scratch.table(
                join_lookup(pieces, hot_keys, ["anchor"], "left_semi")
            )

        first_occurrences = scratch.table(
            reduce(lambda acc, df: acc.unionByName(df), unskewed_pieces, pieces)
            .repartition("anchor")
            .sortWithinPartitions("anchor", "doc", "variant", "start")
            .mapInArrow(
                partial(_find_first_occurrences, min_bytes=min_bytes), _RUN_SCHEMA
            )
        )
        candidates = recurring.select(
            "doc", "variant", F.inline("spans"), F.lit(False).alias("is_first")
        )
        runs = candidates.unionByName(
            first_occurrences.withColumn("is_first", F.lit(True))
        )
        return materialize_work_table(_merge_runs_into_spans(runs, min_bytes), "spans")


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    pieces_per_anchor: int = MAX_PIECES_PER_ANCHOR,
) -> DataFrame:
    """Add ``spans`` (the maximal UTF-8 byte ranges removed) and ``kept`` (the remaining bytes).

    A byte is removed if it is part of a substring of length ``min_bytes`` that also occurs earlier:
    in a document with a smaller id, or at a lower offset in the same document. Substrings may
    overlap, never cross documents and are matched against the original input. ``kept`` is binary
    because a span may end within a multi-byte character.

    A null text is treated as empty. Rows with the same id and text count as one document and get
    the same result. Different texts with the same id are ordered by hash, and null ids sort last.
    An empty input returns no rows.
    """
    spans = find_repeated_spans(
        documents, min_bytes, id_column, text_column, pieces_per_anchor
    )
    joined = join_results(documents, document_key(id_column, text_column), spans)
    joined = joined.withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )
    return joined.withColumn(
        "kept", _remove_spans(to_utf8_bytes(text_column), F.col("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
        )

    return F.array_join(let(text, extract_gaps), "").cast("binary")


def _build_anchored_runs(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return runs of windows as ``[start, end)`` ranges, and whether each ``recurs`` in its batch.

    Each ``anchor`` is kept on only one run per batch, so frequent anchors do not cause skew.
    """

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, ends, anchors = _compute_anchor_runs(
                batch["bytes"], min_bytes, anchor_bytes
            )
            _, first_indices, inverse, counts = np.unique(
                anchors, return_index=True, return_inverse=True, return_counts=True
            )
            is_repeat = first_indices[inverse] != np.arange(len(anchors))
            columns = {
                "anchor": pa.array(anchors, mask=is_repeat),
                "recurs": counts[inverse] > 1,
            }
            yield pa.record_batch(
                _build_run_columns(batch, rows, starts, ends) | columns
            )

    return texts.mapInArrow(
        generate_runs, f"{_RUN_SCHEMA}, anchor long, recurs boolean"
    )


def _filter_recurring_runs(anchored: DataFrame) -> DataFrame:
    """Return the runs whose anchor occurs more than once."""
    has_anchor = F.col("anchor").isNotNull()
    is_shared = F.count("*").over(Window.partitionBy("anchor")) > 1
    representatives = anchored.filter(has_anchor).withColumn(
        "recurs", F.col("recurs") | is_shared
    )
    recurring = representatives.unionByName(anchored.filter(~has_anchor)).filter(
        "recurs"
    )
    return recurring.drop("anchor", "recurs").withColumn("is_first", F.lit(False))


def _extract_span_bytes(
    texts: DataFrame, recurring: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the ``bytes`` and ``start`` offset of each span of windows."""

    def slice_span(data: Column, span: Column) -> Column:
        length = span["end"] - span["start"] + min_bytes - 1
        span_bytes = F.substring(data, span["start"] + 1, length)
        return F.struct(span["start"].alias("start"), span_bytes.alias("bytes"))

    slices = let(
        F.col("bytes"), lambda data: F.transform("spans", lambda s: slice_span(data, s))
    )
    joined = texts.join(recurring, ["doc", "variant"])
    return joined.select("doc", "variant", F.inline_outer(slices))


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Keep the earliest copy of each piece, since later copies contain no first occurrences."""
    earliest = F.min(F.struct("doc", "variant", "start")).alias("earliest")
    return (
        pieces.groupBy("anchor", "bytes")
        .agg(earliest)
        .select("earliest.*", "anchor", "bytes")
    )


def _merge_runs_into_spans(runs: DataFrame, window_bytes: int) -> DataFrame:
    """Merge each document's windows into maximal ``spans``, excluding those in ``is_first`` runs.

    Each window covers ``window_bytes`` bytes from its start position.
    """

    def merge_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, ["doc", "variant"]):
            # Give each document a disjoint offset range so that one sweep handles the whole batch.
            base_offsets = (
                np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) << 32
            )
            starts, ends = (
                base_offsets + batch[name].to_numpy() for name in ("start", "end")
            )
            is_first = batch["is_first"].to_numpy(zero_copy_only=False)
            boundaries = np.unique(np.concatenate([starts, ends]))
            in_recurring, in_first = (
                np.searchsorted(np.sort(starts[mask]), boundaries[:-1], "right")
                > np.searchsorted(np.sort(ends[mask]), boundaries[:-1], "right")
                for mask in (~is_first, is_first)
            )
            is_repeat = in_recurring & ~in_first
            starts, ends = (
                boundaries[:-1][is_repeat],
                boundaries[1:][is_repeat] + window_bytes - 1,
            )
            is_span_start = starts > np.concatenate([[-1], ends])[:-1]
            starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]
            groups, counts = np.unique(starts >> 32, return_counts=True)
            span_fields = [positions.astype(np.int32) for positions in (starts, ends)]
            spans = to_lists(
                pa.StructArray.from_arrays(span_fields, ["start", "end"]),
                lengths_to_offsets(counts),
            )
            yield (
                batch.select(["doc", "variant"])
                .take(offsets[groups])
                .append_column("spans", spans)
            )

    return (
        runs.repartition("doc", "variant")
        .sortWithinPartitions("doc", "variant")
        .mapInArrow(merge_intervals, f"doc long, variant int, spans {_SPANS_TYPE}")
    )


def _split_pieces(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(byte_lengths(batch["bytes"]), _BYTES_PER_BLOCK):
            source = batch[block]
            flat, offsets = to_flat(source["bytes"])
            rows, starts, ends, anchors = _compute_anchor_runs(
                source["bytes"], min_bytes, anchor_bytes
            )
            lengths = ends - starts + min_bytes - 1
            base_offsets = source["start"].to_numpy()[rows]
            pieces = to_binary(
                flat[concat_ranges(offsets[rows] + starts, lengths)],
                lengths_to_offsets(lengths),
            )
            columns = _build_run_columns(
                source, rows, base_offsets + starts, base_offsets + ends
            )
            yield pa.record_batch(
                columns | {"anchor": anchors, "bytes": pieces}
            ).drop_columns("end")


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows. Input pieces must be sorted by anchor and position."""
    for batch, offsets in rebatch_by_group(batches, ["anchor"]):
        window_counts = byte_lengths(batch["bytes"]) - min_bytes + 1
        for block in blocks(
            np.add.reduceat(window_counts, offsets[:-1]), _SUFFIXES_PER_SORT
        ):
            rows = slice(offsets[block.start], offsets[block.stop])
            pieces, counts = batch[rows], window_counts[rows]
            flat, piece_offsets = to_flat(pieces["bytes"])
            suffixes = concat_ranges(piece_offsets[:-1], counts)
            groups = np.repeat(
                np.cumsum(run_start_mask(pieces["anchor"].to_numpy())), counts
            )

            is_first = np.zeros(len(flat) + 1, bool)
            is_first[suffixes] = True
            is_first[find_duplicate_suffixes(flat, suffixes, groups, min_bytes)] = False
            piece_indices = np.repeat(np.arange(len(counts)), counts)
            is_first = is_first[suffixes]
            is_run_start = run_start_mask(piece_indices, is_first)
            start_mask = is_run_start & is_first
            end_mask = np.roll(is_run_start, -1) & is_first
            shift = (pieces["start"].to_numpy() - piece_offsets[:-1])[
                piece_indices[start_mask]
            ]
            starts = suffixes[start_mask] + shift
            ends = suffixes[end_mask] + shift + 1
            yield pa.record_batch(
                _build_run_columns(pieces, piece_indices[start_mask], starts, ends)
            )


def find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose first ``depth`` bytes match an earlier entry in the same group.

    Each radix pass splits every group by its next digit with a stable sort and drops singletons.
    """
    words = np.ndarray(len(data), ">u8", np.pad(data, (0, 8)), strides=1).astype(
        np.uint64
    )
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = words[suffixes + offset] >> np.uint64(
            64 - 8 * min(_DIGIT_BYTES, depth - offset)
        )
        keys = groups.astype(np.uint64) << np.uint64(8 * _DIGIT_BYTES) | digits
        order = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[order])
        has_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[order[has_duplicate]]
        groups = np.cumsum(is_group_start[has_duplicate])
    return suffixes[~run_start_mask(groups)]


def _compute_anchor_runs(
    texts: pa.Array, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, end and anchor of each run of windows sharing an anchor occurrence."""
    flat, offsets = to_flat(texts)
    rows = np.flatnonzero(np.diff(offsets) >= min_bytes)
    if not len(rows):
        return (np.empty(0, np.int64),) * 4
    text_starts = offsets[rows]
    limits = offsets[rows + 1] - min_bytes + 1
    boundaries = np.union1d(text_starts, limits)
    starts, anchors = [], []
    for scan_start in range(0, limits[-1], _WINDOWS_PER_SCAN):
        hashes = _hash_substrings(
            flat[scan_start:][: _WINDOWS_PER_SCAN + min_bytes - 1], anchor_bytes
        )
        anchor_positions = _sliding_window_argmin(hashes, min_bytes - anchor_bytes + 1)
        is_run_start = run_start_mask(anchor_positions)
        low, high = np.searchsorted(
            boundaries, [scan_start, scan_start + len(is_run_start)]
        )
        is_run_start[boundaries[low:high] - scan_start] = True
        starts.append(scan_start + np.flatnonzero(is_run_start))
        anchors.append(hashes[anchor_positions[is_run_start]].view(np.int64))
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], limits[-1]), limits[text_indices])
    valid = (text_indices >= 0) & (starts < limits[text_indices])
    base_offsets = text_starts[text_indices[valid]]
    return (
        rows[text_indices[valid]],
        starts[valid] - base_offsets,
        ends[valid] - base_offsets,
        anchors[valid],
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position using prefix doubling."""
    covered = min(length, 8)
    words = np.ndarray(len(data) - covered + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    hashes = mix_bits(words << np.uint64(64 - 8 * covered) | np.uint64(covered < 8))
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix_bits(hashes[:-step] * np.uint64(3) + hashes[step:])
        covered = covered + step
    return hashes


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing only the high bits."""
    bits = np.uint64(_POSITION_BITS)
    min_keys = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return min_keys.astype(np.uint16)


def _build_run_columns(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    keys = {name: batch[name].take(rows) for name in ("doc", "variant")}
    return keys | {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
