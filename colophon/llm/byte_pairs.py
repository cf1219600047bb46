"""Byte-level BPE from a rank file, computed by DuckDB inside each Spark task.

Each word is stored as one row per token. A recursive query joins adjacent token pairs to the merge
table and merges each word's leftmost lowest-rank pair, until no mergeable pairs remain. Decoding
joins ids to their bytes and aggregates them in order. A task encodes each word only once.

A word needs one iteration per merge, so long words are split into short windows that go through
the same query together. The results are then combined exactly (see ``long_words``).
"""

import base64
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from colophon.llm.arrays import (
    TOKEN_ID_DTYPE,
    blocks,
    lengths_to_offsets,
    byte_lengths,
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
from colophon.llm.long_words import WINDOW_BYTES, split_long_words
from colophon.llm.tokenizing import PieceCache, RaggedArray

# Pre-tokenization pattern for byte-level vocabularies. Each match is a word.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for positions beyond either end of a word. All ranks must be less than this value.
_NO_TOKEN = 2**24 - 1

# These limits keep a task's memory, including its database and cache, to about 150 MB.
_BLOCK_BYTES = 1 << 20
_CACHE_SHARE = 0.4
_LETTERS_PER_QUERY = 1 << 17
_IDS_PER_DECODE = 1 << 18

# Each pair of adjacent tokens is packed into a single join key. A token's id is its rank.
LOAD_MERGES_SQL = """
CREATE TABLE merges AS
SELECT head.token::BIGINT << 32 | tail.token AS pair, whole.token AS merged
FROM (SELECT token, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.hex = whole.hex[:whole.cut]
JOIN vocabulary AS tail ON tail.hex = whole.hex[whole.cut + 1:]
"""

# Each row also holds the previous and next tokens to avoid a self-join. A pair's rank and position
# are packed into one integer, so ``min`` finds the leftmost lowest-rank pair.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE state(word, place, before, token, after, done) AS (
    SELECT word, place, before, token, after, false FROM letters
    UNION ALL (
        WITH pairs AS (
            SELECT word, before, merged::BIGINT << 32 | place AS packed
            FROM state JOIN merges ON pair = (token::BIGINT << 32 | after)
            WHERE NOT done
        ),
        best AS (
            SELECT word, (min(packed) >> 32)::INT AS merged,
                   (min(packed) & 2147483647)::INT AS head, arg_min(before, packed) AS before_head
            FROM pairs GROUP BY word
        )
        SELECT word,
               CASE WHEN place > head THEN place - 1 ELSE place END,
               CASE place - head WHEN 1 THEN before_head WHEN 2 THEN merged ELSE before END,
               CASE WHEN place - head = 1 THEN merged ELSE token END,
               CASE WHEN place - head = -1 THEN merged ELSE after END,
               head IS NULL
        FROM state LEFT JOIN best USING (word)
        WHERE NOT done AND place IS DISTINCT FROM head
    )
)
SELECT word, place, token FROM state WHERE done
"""

DECODE_TOKENS_SQL = """
SELECT unhex(string_agg(hex, '' ORDER BY place)) FROM ids JOIN vocabulary USING (token)
"""


def read_ranks(path: str) -> pa.Table:
    """Read a rank file of ``<base64 token> <rank>`` lines into ``token`` and ``bytes`` columns."""
    lines = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    tokens = [base64.b64decode(token_base64) for token_base64, _ in lines]
    if sum(len(token) == 1 for token in set(tokens)) != 256:
        raise ValueError(f"{path} lacks a rank for some single byte")
    if max(int(rank) for _, rank in lines) >= _NO_TOKEN:
        raise ValueError(f"{path} has a rank of {_NO_TOKEN} or more")
    return pa.table(
        {
            "token": pa.array([int(rank) for _, rank in lines], pa.int32()),
            "bytes": tokens,
        }
    )


class BytePairCodec:
    """Per-task BPE encoder and decoder, backed by a single-threaded in-process DuckDB database."""

    def __init__(self, ranks: pa.Table, window_bytes: int = WINDOW_BYTES) -> None:
        self._window_bytes = window_bytes
        self._spellings = ranks["bytes"].combine_chunks()
        self._tokens = ranks["token"].to_numpy()
        single_bytes = pa.array([bytes([byte]) for byte in range(256)])
        self._byte_tokens = self._tokens[
            pc.index_in(single_bytes, value_set=self._spellings).to_numpy()
        ]
        # Unknown ids, including any above the maximum id, have length zero.
        self._token_lengths = np.zeros(self._tokens.max() + 2, np.int32)
        self._token_lengths[self._tokens] = byte_lengths(self._spellings)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.register("ranks", ranks)
        self._database.execute(
            "CREATE TABLE vocabulary AS SELECT token, hex(bytes) AS hex FROM ranks"
        )
        self._database.execute(LOAD_MERGES_SQL)
        self.encode = PieceCache(self._encode_pieces, _CACHE_SHARE).encode

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to bytes. Raises ``ValueError`` for an out-of-vocabulary id."""
        lengths = self._token_lengths.take(ids, mode="clip")
        if not lengths.all():
            raise ValueError("an id is not in the vocabulary")
        decoded = bytearray()
        for start in range(0, len(ids), _IDS_PER_DECODE):
            chunk = ids[start : start + _IDS_PER_DECODE]
            positions = np.arange(len(chunk), dtype=np.int32)
            self._database.register(
                "ids", pa.table({"place": positions, "token": chunk.view("<i4")})
            )
            [(chunk_bytes,)] = self._database.execute(DECODE_TOKENS_SQL).fetchall()
            decoded += chunk_bytes
        return to_binary(
            np.frombuffer(decoded, np.uint8), lengths_to_offsets(lengths)[offsets]
        )

    def _encode_pieces(self, pieces: list[str]) -> RaggedArray:
        piece_words = [self._split(piece) for piece in pieces]
        words = pa.array(
            [word for matches in piece_words for word in matches], pa.binary()
        ).dictionary_encode()
        ids, offsets = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        lengths = np.diff(offsets)[codes]
        piece_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets([len(matches) for matches in piece_words])
        ]
        return ids[concat_ranges(offsets[codes], lengths)], piece_offsets

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words. A word in the vocabulary maps to its token, even if no merges reach it."""
        vocab_indices = (
            pc.index_in(words, value_set=self._spellings).fill_null(-1).to_numpy()
        )
        is_long = byte_lengths(words) > self._window_bytes
        encoder_masks = {
            self._look_up: vocab_indices >= 0,
            self._contract: (vocab_indices < 0) & ~is_long,
            self._contract_in_windows: (vocab_indices < 0) & is_long,
        }
        results = [
            (mask, *encoder(words.filter(mask)))
            for encoder, mask in encoder_masks.items()
            if mask.any()
        ]
        counts = np.zeros(len(words), np.int64)
        for mask, _, offsets in results:
            counts[mask] = np.diff(offsets)
        ids = np.empty(counts.sum(), TOKEN_ID_DTYPE)
        id_offsets = lengths_to_offsets(counts)
        for mask, tokens, _ in results:
            ids[concat_ranges(id_offsets[:-1][mask], counts[mask])] = tokens
        return ids, id_offsets

    def _look_up(self, tokens: pa.Array) -> RaggedArray:
        vocab_indices = pc.index_in(tokens, value_set=self._spellings).to_numpy()
        return self._tokens[vocab_indices], np.arange(len(tokens) + 1)

    def _contract(self, words: pa.Array) -> RaggedArray:
        flat, offsets = to_flat(words)
        lengths, results = np.diff(offsets), []
        for block in blocks(lengths, _LETTERS_PER_QUERY):
            tokens = self._byte_tokens[flat[offsets[block.start] : offsets[block.stop]]]
            positions = concat_ranges(0, lengths[block]).astype(np.int32)
            initial_state = {
                "word": np.repeat(
                    np.arange(len(words), dtype=np.int32)[block], lengths[block]
                ),
                "place": positions,
                "before": np.where(positions == 0, _NO_TOKEN, np.roll(tokens, 1)),
                "token": tokens,
                "after": np.where(
                    np.roll(positions, -1) == 0, _NO_TOKEN, np.roll(tokens, -1)
                ),
            }
            self._database.register("letters", pa.table(initial_state))
            results.append(
                self._database.execute(MERGE_LEFTMOST_PAIR_SQL).fetchnumpy().values()
            )

        word_indices, positions, tokens = map(np.concatenate, zip(*results))
        id_offsets = lengths_to_offsets(np.bincount(word_indices, minlength=len(words)))
        ids = np.empty(len(tokens), TOKEN_ID_DTYPE)
        ids[id_offsets[word_indices] + positions] = tokens
        return ids, id_offsets

    def _contract_in_windows(self, words: pa.Array) -> RaggedArray:
        def find_token_boundaries(windows: list[bytes]) -> list[list[int]]:
            ids, offsets = self._contract(pa.array(windows, pa.binary()))
            lengths = np.split(self._token_lengths[ids], offsets[1:-1])
            return [
                lengths_to_offsets(token_lengths).tolist() for token_lengths in lengths
            ]

        boundaries = split_long_words(
            words.to_pylist(), find_token_boundaries, self._window_bytes
        )
        lengths = [np.diff(token_offsets) for token_offsets in boundaries]
        ids, _ = self._look_up(
            to_binary(to_flat(words)[0], lengths_to_offsets(np.concatenate(lengths)))
        )
        return ids, lengths_to_offsets([*map(len, lengths)])


def encode_documents(
    documents: DataFrame,
    ranks_path: str,
    and_decode: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add token ``ids`` (little-endian unsigned 32-bit integers) and their count, ``n_tokens``.

    There are no special tokens. With ``and_decode``, the ids are also decoded in the same pass,
    into the binary column ``decoded``. Null text is treated as empty and produces no ids. Each row
    is encoded in full and independently, so duplicate rows get identical ids and an empty input
    returns no rows.
    """
    ranks = read_ranks(ranks_path)

    def make_encoder() -> BlockFunction:
        codec = BytePairCodec(ranks)

        def encode(texts: pa.Array) -> pa.Array:
            ids, offsets = codec.encode(texts)
            fields = {
                "ids": to_binary(ids, offsets),
                "n_tokens": pa.array(np.diff(offsets)),
            }
            if and_decode:
                fields["decoded"] = codec.decode(ids, offsets)
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return encode

    schema = "ids binary, n_tokens long" + (", decoded binary" if and_decode else "")
    return expand_struct(
        documents,
        map_blocks(to_valid_unicode(text_column), schema, make_encoder, _BLOCK_BYTES),
    )


def decode_documents(
    documents: DataFrame, ranks_path: str, ids_column: str = "ids"
) -> DataFrame:
    """Decode token ids into the binary column ``decoded``. Null ids decode to empty bytes."""
    ranks = read_ranks(ranks_path)

    def make_decoder() -> BlockFunction:
        codec = BytePairCodec(ranks)
        return lambda rows: codec.decode(*to_flat(rows, TOKEN_ID_DTYPE))

    return documents.withColumn(
        "decoded", map_blocks(ids_column, "binary", make_decoder)
    )
