"""Sets of hashes stored as fixed-size bitmaps, so driver memory is bounded for any set size."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_bitmap(df: DataFrame, hashes: Column, slot_count: int) -> np.ndarray:
    """Collect a bitmap marking the slot indexed by the low bits of each row's hash.

    ``slot_count`` must be a power of two.
    """
    slot = hashes.bitwiseAND(slot_count - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    nonzero_words = df.groupBy(F.shiftright(slot, 6)).agg(F.bit_or(bit)).toArrow()
    words = np.zeros(-(-slot_count // 64), "<i8")
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return np.unpackbits(
        words.view(np.uint8), count=slot_count, bitorder="little"
    ).view(bool)


def lookup_slots(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Look up each hash in ``table`` by its low bits. The table size must be a power of two."""
    return table[hashes.view(np.int64) & len(table) - 1]


def compute_slot_count(wanted: int, max_slots: int) -> int:
    """Round ``wanted`` up to a power of two, capped at the largest one within ``max_slots``."""
    return min(1 << max(wanted - 1, 0).bit_length(), 1 << max_slots.bit_length() - 1)
