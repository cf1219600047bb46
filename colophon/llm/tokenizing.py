"""Byte-level BPE tokenization with a per-task cache of encoded substrings.

Byte-level BPE never merges across matches of its pre-tokenizer regex, and some match boundaries
do not depend on the rest of the text. Texts are split into *pieces* at those boundaries. Most
pieces repeat, and only cache misses are sent to the encoder.
"""

import codecs
import json
import os
import re
import string
from collections.abc import Callable
from itertools import count, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from colophon.llm.arrays import (
    TOKEN_ID_DTYPE,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_flat,
)
from colophon.llm.columns import (
    BlockFunction,
    map_blocks,
    to_valid_unicode,
    expand_struct,
)

# Cache memory budget per task, and the overhead per entry on top of its text and ids.
REMEMBERED_BYTES = 80 << 20
_BYTES_PER_PIECE = 120

# Such a piece is a single pre-tokenizer match, so it can be passed directly to the BPE model.
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# The pre-tokenizer character class of each byte, where it is unambiguous.
_BLANK = 1
_LINE_FEED = 2
_ALPHANUMERIC = 4
_MARK = 8
_CHAR_FLAGS = (
    {" ": _BLANK, "\n": _BLANK | _LINE_FEED}
    | dict.fromkeys(string.ascii_letters + string.digits, _ALPHANUMERIC)
    | dict.fromkeys(string.punctuation, _MARK)
)
_BYTE_FLAGS = bytes(_CHAR_FLAGS.get(chr(byte), 0) for byte in range(256))

RaggedArray = tuple[np.ndarray, np.ndarray]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class PieceCache:
    """Caches the results of ``encode_pieces``, which maps strings to flat token ids and offsets.

    ``budget_fraction`` scales down the cache budget for encoders that need memory of their own.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], RaggedArray],
        budget_fraction: float = 1,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._share = budget_fraction
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the flattened token ids and the offsets that delimit each text."""
        flat, text_bounds = to_flat(texts)
        piece_bounds = _find_piece_bounds(flat, text_bounds)
        pieces = to_binary(flat, piece_bounds).dictionary_encode()
        slots = self._slots(pieces.dictionary)[pieces.indices.to_numpy()]
        lengths = np.diff(self._bounds)[slots]
        ids = self._ids[concat_ranges(self._bounds[slots], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(piece_bounds, text_bounds)],
        )

    def _slots(self, pieces: pa.Array) -> np.ndarray:
        if self._spent > self._share * REMEMBERED_BYTES:
            self._forget()
        keys = pieces.cast(pa.string()).to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(self._known.get, keys, repeat(-1)), np.int64, len(keys))
        if misses := keys[slots < 0].tolist():
            ids, bounds = self._encode_pieces(misses)
            slots[slots < 0] = len(self._known) + np.arange(len(misses))
            self._known.update(zip(misses, count(len(self._known))))
            self._bounds = np.concatenate([self._bounds, bounds[1:] + len(self._ids)])
            self._ids = np.concatenate([self._ids, ids.astype(TOKEN_ID_DTYPE)])
            self._spent += (
                sum(map(len, misses)) + ids.nbytes + _BYTES_PER_PIECE * len(misses)
            )
        return slots

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._bounds, self._spent = (
            np.empty(0, TOKEN_ID_DTYPE),
            np.zeros(1, np.int64),
            0,
        )


def _find_piece_bounds(flat: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the texts can safely be split into pieces.

    Only ASCII is inspected, since other characters may be whitespace, letters or neither.
    """
    flags = np.frombuffer(flat.tobytes().translate(_BYTE_FLAGS), np.uint8)
    is_space, is_newline, is_punct = (
        flags & flag > 0 for flag in (_BLANK, _LINE_FEED, _MARK)
    )
    is_alnum = flags == _ALPHANUMERIC
    is_visible = is_alnum | is_punct
    is_boundary = np.zeros(len(flat) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & is_space[1:] | is_alnum[:-1] & is_punct[1:]
    # The last whitespace character before a visible character in the same text starts a match.
    # If it is a newline, it also ends that match.
    is_visible[text_bounds[text_bounds < len(flat)]] = False
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[1:-1] |= is_newline[:-1] & is_visible[1:]
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file, raising ValueError unless it is plain byte-level BPE."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    extends_vocab = not all(token["special"] for token in config["added_tokens"])
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not is_plain
        or config["normalizer"]
        or extends_vocab
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class ByteLevelTokenizer:
    """Wraps a ``tokenizers.Tokenizer``. Special token strings are encoded as ordinary text."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.encode_special_tokens = True
        self._library.no_truncation()
        self._library.no_padding()
        self.encode = PieceCache(self._encode_pieces).encode

    def decode(self, ids: np.ndarray) -> str:
        return self._library.decode(ids.tolist(), skip_special_tokens=False)

    def _encode_pieces(self, pieces: list[str]) -> RaggedArray:
        apply_bpe = self._library.model.tokenize
        ids = []
        bounds = [0]
        for piece in pieces:
            if _LATIN_WORD.fullmatch(piece):
                mapped_piece, _ = codecs.charmap_decode(
                    piece.encode(), "strict", _BYTE_TO_UNICODE
                )
                ids += [token.id for token in apply_bpe(mapped_piece)]
            else:
                ids += self._library.encode(piece, add_special_tokens=False).ids
            bounds.append(len(ids))
        return np.array(ids, TOKEN_ID_DTYPE), np.array(bounds)


def tokenize(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add the token ``ids`` (little-endian uint32 values) and their count, ``n_tokens``.

    ``eos_id``, if given, is appended to every text. Null text is treated as empty, and each row is
    encoded independently.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def make_encoder() -> BlockFunction:
        tokenizer = ByteLevelTokenizer(tokenizer_json)

        def encode(texts: pa.Array) -> pa.Array:
            ids, bounds = tokenizer.encode(texts)
            if eos_id is not None:
                ids = np.insert(ids, bounds[1:], eos_id)
                bounds = bounds + np.arange(len(bounds))
            fields = [to_binary(ids, bounds), pa.array(np.diff(bounds))]
            return pa.StructArray.from_arrays(fields, ["ids", "n_tokens"])

        return encode

    encoded = map_blocks(
        to_valid_unicode(text_column), "ids binary, n_tokens long", make_encoder
    )
    return expand_struct(documents, encoded)
