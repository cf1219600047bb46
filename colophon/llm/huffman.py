"""Canonical, length-limited Huffman codes for token ids."""

from typing import NamedTuple

import numpy as np

from colophon.llm.arrays import (
    TOKEN_ID_DTYPE,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# The decoder reads a byte-aligned 32-bit window, and up to 7 of those bits precede the code.
MAX_CODE_BITS = 25


class EncodedRows(NamedTuple):
    """Bit-packed rows of token ids. Each row starts on a byte boundary.

    ``checkpoints`` holds the row-relative bit offset of each block of ids, in row order.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    checkpoints: np.ndarray
    id_counts: np.ndarray


def count_blocks(id_counts: np.ndarray, block_ids: int) -> np.ndarray:
    return -(-id_counts // block_ids)


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using package-merge."""
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 2**max_bits:
        raise ValueError(
            f"{len(counts)} ids cannot have codes of at most {max_bits} bits"
        )
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    weights = leaves
    levels = [np.ones(len(leaves), bool)]
    for _ in range(max_bits - 1):
        merged = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        merged_order = np.argsort(merged, kind="stable")
        weights = merged[merged_order]
        levels.append(merged_order < len(leaves))

    lengths = np.zeros(len(leaves), np.int64)
    n_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(levels):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[order[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths, with codes ordered by length and then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, block_ids: int) -> None:
        order = np.lexsort((ids, lengths))
        ids = ids[order].astype(np.int64)
        lengths = lengths[order].astype(np.int64)
        self._block_ids = block_ids
        self._width = int(lengths.max(initial=1))
        # Each code gets one decoding table slot per ``_width``-bit pattern that it is a prefix of.
        slot_counts = 1 << (self._width - lengths)
        self._slot_ids = np.repeat(ids, slot_counts).astype(TOKEN_ID_DTYPE)
        self._slot_lengths = np.repeat(lengths, slot_counts).astype(np.uint8)
        self._lengths = np.zeros(ids.max(initial=0) + 1, np.uint8)
        self._lengths[ids] = lengths
        self._codes = np.zeros(len(self._lengths), np.uint64)
        self._codes[ids] = lengths_to_offsets(slot_counts)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedRows:
        """Encode rows of token ids, most significant bit first. Every id must have a code."""
        ids = ids.astype(np.intp)
        id_counts = np.diff(offsets)
        lengths = self._lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code")
        bit_offsets = lengths_to_offsets(lengths)
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) >> 3)
        code_starts = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[offsets[:-1]], id_counts
        )

        # OR together codes that start in the same 32-bit word. They may spill into the next word.
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        group_starts = np.flatnonzero(run_start_mask(code_starts >> 5))
        packed = np.bitwise_or.reduceat(
            self._codes[ids] >> (code_starts & 31).view(np.uint64), group_starts
        )
        words[code_starts[group_starts] >> 5] = packed >> np.uint64(32)
        words[(code_starts[group_starts] >> 5) + 1] |= packed.astype(np.uint32)

        block_counts = count_blocks(id_counts, self._block_ids)
        row_starts = np.repeat(offsets[:-1], block_counts)
        checkpoints = (
            bit_offsets[row_starts + concat_ranges(0, block_counts) * self._block_ids]
            - bit_offsets[row_starts]
        )
        data = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]
        return EncodedRows(data, byte_offsets, checkpoints, id_counts)

    def decode(self, rows: EncodedRows) -> tuple[np.ndarray, np.ndarray]:
        """Decode to ids and row offsets, vectorized across blocks with one table lookup per id."""
        block_counts = count_blocks(rows.id_counts, self._block_ids)
        remaining = (
            np.repeat(rows.id_counts, block_counts)
            - concat_ranges(0, block_counts) * self._block_ids
        )
        steps = int(min(self._block_ids, remaining.max(initial=0)))
        cursors = 8 * np.repeat(rows.byte_bounds[:-1], block_counts) + rows.checkpoints
        padded = np.pad(rows.data, (0, 4))
        words = np.ndarray(len(rows.data) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )

        # Short blocks are decoded past their end, and the extra ids are discarded.
        decoded = np.empty((steps, len(cursors)), TOKEN_ID_DTYPE)
        for step in range(steps):
            lookahead = words.take(cursors >> 3, mode="clip") << (cursors & 7).astype(
                np.uint32
            )
            slots = (lookahead >> np.uint32(32 - self._width)).astype(np.intp)
            decoded[step] = self._slot_ids.take(slots, mode="clip")
            cursors += self._slot_lengths.take(slots, mode="clip")
        return decoded.T[np.arange(steps) < remaining[:, None]], lengths_to_offsets(
            rows.id_counts
        )
