"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document into *segments* of a few megabytes, each stored as one table
row. A segment holds its terms and a posting list of positions for each term. Frequent words are
therefore spread across all segments, and neither indexing nor searching shuffles postings.

Phrase search starts from the phrase's rarest term in the segment. That term's positions, minus its
offset in the phrase, give the candidate starts, which the remaining posting lists then filter.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.llm.arrays import (
    blocks,
    lengths_to_offsets,
    hash_values,
    pack_numbers,
    concat_ranges,
    rebatch_by_bytes,
    run_start_mask,
    iter_rows,
    to_binary,
    to_flat,
    to_lists,
    unpack_numbers,
)
from colophon.llm.columns import to_utf8_bytes, document_key, named, text_or_empty
from colophon.llm.phrase_routing import route_passages
from colophon.llm.words import split_words
from colophon.sources.workspace import ScratchSpace, materialize_work_table

SEGMENT_BYTES = 2 << 20
QUERY_BLOCK_BYTES = 1 << 19

_CANDIDATES_PER_PASS = 1 << 19

_DOCUMENTS_TYPE = "array<struct<id: long, doc: long, variant: int, n_words: long>>"
_POSTINGS_SCHEMA = "terms binary, term_bytes binary, counts binary, gaps binary"
INDEX_SCHEMA = f"documents {_DOCUMENTS_TYPE}, {_POSTINGS_SCHEMA}"
MATCH_SCHEMA = "doc long, variant int, item string, start long, end long"


def build_index(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Tokenize all documents with ``split_words`` and return a table of index segments.

    Each segment stores its ``documents``, concatenated ``terms``, term lengths (``term_bytes``),
    posting ``counts`` and delta-encoded positions (``gaps``). Positions are segment-relative.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", segment_bytes):
            terms, codes, bounds = split_words(batch["text"])
            postings = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
            metadata = batch.drop_columns("text").append_column(
                "n_words", pa.array(np.diff(bounds))
            )
            term_buffer, term_bounds = to_flat(terms)
            gaps = np.diff(postings.astype(np.uint32), prepend=np.uint32(0))
            yield pa.record_batch(
                {
                    "documents": to_lists(
                        metadata.to_struct_array(), [0, batch.num_rows]
                    ),
                    "terms": [term_buffer.tobytes()],
                    "term_bytes": [pack_numbers(np.diff(term_bounds))],
                    "counts": [pack_numbers(np.bincount(codes, minlength=len(terms)))],
                    "gaps": [pack_numbers(gaps)],
                }
            )

    key_columns = named(document_key(id_column, text_column))
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        *key_columns,
        to_utf8_bytes(text_column).alias("text"),
    )
    return texts.mapInArrow(build_segments, INDEX_SCHEMA)


class _Phrases(NamedTuple):
    """Distinct phrases as rows of indices into ``terms`` (padded with -1), and their source items."""

    terms: pa.Array
    words: np.ndarray
    item_names: pa.Array
    items: np.ndarray
    item_bounds: np.ndarray


def _build_window_phrases(items: pa.Table, window_words: int) -> _Phrases:
    terms, codes, bounds = split_words(items["text"].combine_chunks())
    lengths = np.diff(bounds)
    window_counts = np.where(lengths > 0, np.maximum(lengths - window_words + 1, 1), 0)
    item_idx = np.repeat(np.arange(len(lengths)), window_counts)
    positions = concat_ranges(bounds[:-1], window_counts)[:, None] + np.arange(
        window_words
    )
    words = np.where(
        positions < bounds[item_idx + 1, None],
        np.append(codes, -1).take(positions, mode="clip"),
        -1,
    )
    phrases, phrase_ids = np.unique(words.astype(np.int32), axis=0, return_inverse=True)
    item_names = items["item"].combine_chunks().dictionary_encode()
    phrase_items = np.unique(
        phrase_ids.ravel().astype(np.int64) << 32
        | item_names.indices.to_numpy()[item_idx]
    )
    item_bounds = np.searchsorted(phrase_items >> 32, np.arange(len(phrases) + 1))
    return _Phrases(
        terms, phrases, item_names.dictionary, phrase_items & 0xFFFFFFFF, item_bounds
    )


class _Segment:
    """A decoded, searchable segment. ``_postings`` holds sorted ``term << 32 | position`` values."""

    def __init__(self, row: dict[str, pa.Scalar]) -> None:
        self.documents = row["documents"].values
        self.bounds = lengths_to_offsets(self.documents.field("n_words").to_numpy())
        term_buffer = np.frombuffer(row["terms"].as_buffer(), np.uint8)
        self._terms = to_binary(
            term_buffer, lengths_to_offsets(unpack_numbers(row["term_bytes"]))
        )
        self._counts = unpack_numbers(row["counts"]).astype(np.int64)
        self._starts = lengths_to_offsets(self._counts)
        positions = np.cumsum(unpack_numbers(row["gaps"]), dtype=np.uint32)
        postings = (
            np.repeat(np.arange(len(self._counts)) << 32, self._counts) | positions
        )
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def word_hashes(self) -> np.ndarray:
        """Return the hash of the term at each position."""
        hashes = np.empty(len(self._postings) - 1, np.uint64)
        term_hashes = hash_values(self._terms.to_pylist())
        hashes[self._postings[:-1] & 0xFFFFFFFF] = np.repeat(term_hashes, self._counts)
        return hashes

    def search(self, phrases: _Phrases, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matches as arrays of phrase indices, start positions and exclusive end positions."""
        query_codes = (
            pc.index_in(self._terms, value_set=phrases.terms).fill_null(-1).to_numpy()
        )
        # The extra entry is for padding, which is treated as more frequent than any term.
        terms = np.full(len(phrases.terms) + 1, -1)
        terms[query_codes[query_codes >= 0]] = np.flatnonzero(query_codes >= 0)
        frequencies = np.append(self._counts, 0)[terms]
        frequencies[-1] = len(self._postings)
        candidates = np.flatnonzero(frequencies[phrases.words].all(axis=1))
        words = phrases.words[candidates]
        frequency_order = np.argsort(frequencies[words], axis=1, kind="stable")
        rarest = terms[words[np.arange(len(words)), frequency_order[:, 0]]]

        for block in blocks(self._counts[rarest] * (slop + 1), _CANDIDATES_PER_PASS):
            counts = self._counts[rarest[block]]
            rows = np.repeat(np.arange(block.start, block.stop), counts)
            positions = (
                self._postings[concat_ranges(self._starts[rarest[block]], counts)]
                & 0xFFFFFFFF
            )
            starts = positions - frequency_order[rows, 0]
            if slop:
                rows = np.repeat(rows, slop + 1)
                starts = (starts[:, None] - np.arange(slop + 1)).ravel()
            rows = rows[starts >= 0]
            starts = starts[starts >= 0]
            for step in range(1, words.shape[1]):
                offsets = frequency_order[rows, step]
                query_terms = words[rows, offsets]
                min_positions = starts + offsets
                keep_mask = (query_terms < 0) | (
                    self._next(terms[query_terms], min_positions)
                    <= min_positions + slop
                )
                rows, starts = rows[keep_mask], starts[keep_mask]

            lengths = (words[rows] >= 0).sum(axis=1)
            ends = (
                self._ends_in_order(terms[words[rows]], starts)
                if slop
                else starts + lengths
            )
            doc_ends = self.bounds[np.searchsorted(self.bounds[:-1], starts, "right")]
            is_match = ends <= np.minimum(doc_ends, starts + lengths + slop)
            yield candidates[rows[is_match]], starts[is_match], ends[is_match]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or ``1 << 31`` if none."""
        postings = self._postings[
            np.searchsorted(self._postings, terms << 32 | positions)
        ]
        return np.where(postings >> 32 == terms, postings & 0xFFFFFFFF, 1 << 31)

    def _ends_in_order(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Greedily match each row of terms in order from its start and return the end positions."""
        ends = np.where(self._next(terms[:, 0], starts) == starts, starts + 1, 1 << 31)
        for next_terms in terms.T[1:]:
            ends = np.where(next_terms < 0, ends, self._next(next_terms, ends) + 1)
        return ends


def _search_segments(
    batches: Iterator[pa.RecordBatch],
    for_all: _Phrases | None,
    window_words: int,
    slop: int,
) -> Iterator[pa.RecordBatch]:
    """Search each segment for the shared ``for_all`` phrases, or its routed ``passages`` if None."""
    for row in iter_rows(batches):
        segment = _Segment(row)
        phrases = for_all or _build_window_phrases(
            pa.Table.from_struct_array(row["passages"].values), window_words
        )
        for phrase_ids, starts, ends in segment.search(phrases, slop):
            item_counts = np.diff(phrases.item_bounds)[phrase_ids]
            for block in blocks(item_counts, _CANDIDATES_PER_PASS):
                item_idx = phrases.items[
                    concat_ranges(
                        phrases.item_bounds[phrase_ids[block]], item_counts[block]
                    )
                ]
                spans = (
                    np.repeat(positions[block], item_counts[block])
                    for positions in (starts, ends)
                )
                yield _build_match_batch(segment, phrases.item_names, item_idx, *spans)


def _build_match_batch(
    segment: _Segment,
    item_names: pa.Array,
    item_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Merge overlapping matches per item and convert them to document-relative positions."""
    order = np.argsort(item_idx << 32 | starts)
    item_idx, starts = item_idx[order], starts[order]
    max_ends = np.maximum.accumulate(item_idx << 32 | ends[order]) & 0xFFFFFFFF
    is_span_start = run_start_mask(item_idx) | (starts >= np.roll(max_ends, 1))
    doc_idx = np.searchsorted(segment.bounds[:-1], starts[is_span_start], "right") - 1
    documents = segment.documents.take(doc_idx)
    doc_starts = segment.bounds[doc_idx]
    return pa.record_batch(
        {
            "doc": documents.field("doc"),
            "variant": documents.field("variant"),
            "item": item_names.take(item_idx[is_span_start]),
            "start": starts[is_span_start] - doc_starts,
            "end": max_ends[np.roll(is_span_start, -1)] - doc_starts,
        }
    )


def search_index(
    index: DataFrame,
    items: DataFrame,
    window_words: int,
    slop: int = 0,
    id_column: str = "item_id",
    text_column: str = "text",
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the word spans ``[start, end)`` where a document matches a window of a query ``item``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A match may contain up to ``slop`` intervening words. Documents are identified by
    ``document_key`` and items by their id cast to a string (empty if null). Spans may overlap.

    The index is searched once regardless of the number of items. If the items fit in
    ``block_bytes``, their windows are built once and sent to every segment. Larger query sets are
    never collected to the driver. They are routed to candidate segments, which takes an extra scan.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("a window needs words, and slop cannot be negative")
    item_id = text_or_empty(F.col(id_column).cast("string")).alias("item")
    items = items.select(item_id, to_utf8_bytes(text_column).alias("text")).distinct()
    query_bytes = (
        items.agg(F.sum(F.length("text") + F.length("item") + 16)).first()[0] or 0
    )
    with ScratchSpace(index.sparkSession, "routes") as scratch:
        shared_phrases = (
            _build_window_phrases(items.toArrow(), window_words)
            if query_bytes <= block_bytes
            else None
        )
        if shared_phrases is None:
            index = route_passages(
                index,
                _compute_word_hashes,
                items,
                window_words,
                slop,
                block_bytes,
                scratch,
            )
        search = partial(
            _search_segments,
            for_all=shared_phrases,
            window_words=window_words,
            slop=slop,
        )
        return materialize_work_table(index.mapInArrow(search, MATCH_SCHEMA), "matches")


def _compute_word_hashes(row: dict[str, pa.Scalar]) -> np.ndarray:
    return _Segment(row).word_hashes()
