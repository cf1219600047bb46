"""Word tokenization for the operators that compare word sequences.

ASCII letters are lowercased; no other normalization is applied.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from colophon.llm.arrays import lengths_to_offsets, to_binary, to_flat

# Maps word bytes to their normalized form and word separators to zero.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalnum() else 0
    for byte in range(256)
)

# Punctuation and line breaks that end a piece, and the translation table for splitting its words.
_PIECE_DELIMITERS = b".,;:!?\n\v\f\r"
_PIECE_WORD_BYTE_TABLE = bytes(
    ord(" ") if byte in _PIECE_DELIMITERS + b"\t" else byte for byte in range(256)
)
_PIECE_DELIMITER_MASK = bytes(byte in _PIECE_DELIMITERS for byte in range(256))


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts: ``codes`` index the distinct ``terms``."""

    terms: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into maximal runs of ASCII alphanumeric and non-ASCII characters.

    Null text yields no words.
    """
    flat, text_bounds = to_flat(texts)
    normalized = np.frombuffer(flat.tobytes().translate(_WORD_BYTE_TABLE), np.uint8)
    return _extract_words(normalized, normalized != 0, text_bounds)[0]


def split_pieces(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words of each text and a mask marking the first word of each piece.

    Pieces are delimited by line breaks and ``. , ; : ! ?``, and their words by spaces and tabs.
    Null text yields no words.
    """
    flat, text_bounds = to_flat(texts)
    lowered = flat.tobytes().lower()
    normalized = np.frombuffer(lowered.translate(_PIECE_WORD_BYTE_TABLE), np.uint8)
    words, starts = _extract_words(normalized, normalized != ord(" "), text_bounds)
    delimiters = np.flatnonzero(
        np.frombuffer(lowered.translate(_PIECE_DELIMITER_MASK), bool)
    )
    is_piece_start = np.zeros(len(starts) + 1, bool)
    is_piece_start[np.searchsorted(starts, delimiters)] = is_piece_start[
        words.bounds
    ] = True
    return words, is_piece_start[:-1]


def _extract_words(
    normalized: np.ndarray, word_mask: np.ndarray, text_bounds: np.ndarray
) -> tuple[Words, np.ndarray]:
    """Return the byte runs selected by ``word_mask`` as words, along with their start offsets."""
    continues_word = np.zeros(len(normalized) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    words = to_binary(
        normalized[word_mask], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_bounds)
    return Words(words.dictionary, words.indices.to_numpy(), bounds), starts
