"""Document fingerprinting with the winnowing algorithm, using only built-in Spark functions.

A rolling hash is computed for each n-gram of ``k`` words. The minimum of every ``window``
consecutive hashes (the rightmost on a tie) is kept with its position. Two texts that share a run
of ``window + k - 1`` words are guaranteed to share a fingerprint hash, and about
``2 / (window + 1)`` of the hashes are stored.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.llm.columns import let, text_or_empty

NGRAM_WORDS = 5
WINDOW_SIZE = 8

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Bits to rotate a word's hash per position in the n-gram. Coprime to 64.
_ROTATION_BITS = 11


def word_hashes(text: str | Column) -> Column:
    """Hash each lowercased run of letters, combining marks and digits."""
    words = F.array_remove(
        F.split(F.lower(text_or_empty(text)), _WORD_SEPARATOR_PATTERN), ""
    )
    return F.transform(words, lambda word: F.xxhash64(word))


def rolling_hashes(hashes: Column, k: int) -> Column:
    """Compute the cyclic polynomial hash of every ``k`` consecutive values, or of all if fewer.

    The usual recurrence rotates the previous hash, removes the outgoing value and adds the incoming
    one. Spark array functions cannot carry that state, so the closed form is used.
    """

    def rotate_left(value: Column, steps: int) -> Column:
        bits = steps * _ROTATION_BITS % 64
        rotated = F.shiftleft(value, bits).bitwiseOR(
            F.shiftrightunsigned(value, 64 - bits)
        )
        return rotated if bits else value

    def hash_ngrams(values: Column) -> Column:
        def hash_ngram(start: Column) -> Column:
            terms = (rotate_left(values[start + i], k - 1 - i) for i in range(k))
            return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

        return F.transform(F.sequence(F.lit(0), F.size(values) - k), hash_ngram)

    def pad(values: Column) -> Column:
        return F.concat(
            values, F.array_repeat(F.lit(0).cast("long"), k - F.size(values))
        )

    return let(
        hashes,
        lambda values: F.when(
            F.size(values) > 0, let(pad(values), hash_ngrams)
        ).otherwise(values),
    )


def select_minima(hashes: Column, window: int) -> Column:
    """Return the (``hash``, ``position``) of each window's rightmost minimum.

    Results are deduplicated and ordered by zero-based position. Input shorter than ``window`` is
    treated as a single window.
    """

    def select(values: Column) -> Column:
        def find_rightmost_min(start: Column) -> Column:
            reversed_window = F.reverse(F.slice(values, start + 1, window))
            offset = let(
                reversed_window,
                lambda arr: F.size(arr) - F.array_position(arr, F.array_min(arr)),
            )
            return start + offset.cast("int")

        starts = F.sequence(F.lit(0), F.greatest(F.size(values) - window, F.lit(0)))
        positions = F.array_compact(
            F.array_distinct(F.transform(starts, find_rightmost_min))
        )
        return F.transform(
            positions,
            lambda pos: F.struct(values[pos].alias("hash"), pos.alias("position")),
        )

    return let(hashes, select)


def winnow(
    text: str | Column, k: int = NGRAM_WORDS, window: int = WINDOW_SIZE
) -> Column:
    """Return the text's fingerprint: an array of n-gram ``hash`` and starting word ``position``.

    Case, spacing and punctuation are ignored. Null text or text without words has an empty
    fingerprint; any other text has at least one entry.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be positive")
    return select_minima(rolling_hashes(word_hashes(text), k), window)


def likeness(one: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = F.size(F.array_intersect(one["hash"], other["hash"]))
    union_size = F.size(F.array_union(one["hash"], other["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def shared_positions(one: Column, other: Column) -> Column:
    """Return each ``hash`` common to both fingerprints, with its first position in each."""

    def deduplicate_by_hash(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["hash"].eqNullSafe(F.get(entries, i - 1)["hash"]),
        )

    def build_match(hash_value: Column, left_pos: Column, right_pos: Column) -> Column:
        return F.struct(
            hash_value.alias("hash"), left_pos.alias("one"), right_pos.alias("other")
        )

    position_maps = (
        F.map_from_entries(let(F.array_sort(side), deduplicate_by_hash))
        for side in (one, other)
    )
    pairs = F.map_values(F.map_zip_with(*position_maps, build_match))
    return F.filter(
        pairs, lambda pair: pair["one"].isNotNull() & pair["other"].isNotNull()
    )


def fingerprint_documents(
    documents: DataFrame,
    k: int = NGRAM_WORDS,
    window: int = WINDOW_SIZE,
    text_column: str = "text",
    result_column: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint of each document's full text (see ``winnow``). Requires no shuffle.

    Rows are processed independently, so duplicate rows get identical fingerprints and empty input
    returns no rows.
    """
    return documents.withColumn(result_column, winnow(text_column, k, window))
