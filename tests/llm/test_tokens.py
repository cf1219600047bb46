"""Test both encoders against their reference libraries, and test token file round trips."""

import heapq
import random
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.llm import tokenizing
from colophon.llm.arrays import TOKEN_ID_DTYPE, lengths_to_offsets
from colophon.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
    read_ranks,
)
from colophon.llm.huffman import HuffmanCode, compute_code_lengths
from colophon.llm.queries import RANKS_FILE, TOKENIZER_FILE
from colophon.llm.token_files import read_token_files, write_token_files
from colophon.llm.tokenizing import (
    ByteLevelTokenizer,
    read_tokenizer,
    tokenize,
    vocabulary_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    library_encoding,
    library_tokenizer,
    generate_prose,
    make_documents_with_ids,
    with_clashing_columns,
)
from tests.support import rows_of, make_df_from_tuples

TEXTS = st.lists(st.text("ab's1 \n\t\r.é数📖\x00\x1c\x85  ", max_size=30), max_size=6)


def split(ids, offsets):
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def unpack_token_ids(packed):
    return np.frombuffer(packed, TOKEN_ID_DTYPE).tolist()


def encode_with_library(text):
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(read_ranks(vocabulary_path(RANKS_FILE)))


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelTokenizer(read_tokenizer(vocabulary_path(TOKENIZER_FILE)))


@given(texts=TEXTS)
@settings(deadline=None, max_examples=150)
def test_pretokenization_preserves_token_ids(codec, tokenizer, texts):
    text_array = pa.array(texts, pa.string())
    assert split(*tokenizer.encode(text_array)) == [
        encode_with_library(text) for text in texts
    ]
    ids, offsets = codec.encode(text_array)
    assert split(ids, offsets) == [
        library_encoding().encode_ordinary(text) for text in texts
    ]
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


def test_encoding_is_correct_after_cache_reset(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 100)
    for text in (generate_prose(random.Random(seed), 50) for seed in range(3)):
        assert split(*tokenizer.encode(pa.array([text]))) == [encode_with_library(text)]


@pytest.mark.parametrize("ranks", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_long_word_merges_match_library(ranks):
    long_word = "".join(filter(str.isalpha, generate_prose(random.Random(1), 400)))
    runs = [
        unit * count
        for unit, count in product(
            ["a", "ab", "-", "=", "0", " ", "\n", "数"], [65, 66, 131]
        )
    ]
    texts = [long_word, *runs, "a" * 20_001]
    encoded = BytePairCodec(read_ranks(vocabulary_path(ranks))).encode(pa.array(texts))
    assert split(*encoded) == [
        library_encoding(ranks).encode_ordinary(text) for text in texts
    ]


def assert_merges_match_library(merged_tokens, texts, **options):
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, merged_tokens)]
    ranks = pa.table(
        {"token": pa.array(range(len(tokens)), pa.int32()), "bytes": tokens}
    )
    reference_encoding = tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={token: rank for rank, token in enumerate(tokens)},
        special_tokens={},
    )
    encoded = BytePairCodec(ranks, **options).encode(pa.array(texts))
    assert split(*encoded) == [
        reference_encoding.encode_ordinary(text) for text in texts
    ]


def test_merge_can_create_lower_rank_pair():
    assert_merges_match_library(
        ["aba", "ab"], ["ab" * count for count in (32, 33, 500)]
    )


@given(
    merged=st.lists(st.text("abc", min_size=2, max_size=4), max_size=30, unique=True),
    runs=st.lists(
        st.tuples(st.text("abc", min_size=1), st.integers(1, 12)), min_size=1
    ),
    window_bytes=st.sampled_from([4, 9, 64]),
)
@settings(deadline=None, max_examples=60)
def test_merges_match_library_for_arbitrary_ranks_and_word_lengths(
    merged, runs, window_bytes
):
    word = "".join(unit * count for unit, count in runs)
    texts = [word, word[1:] * 2, "".join(merged) * 3]
    assert_merges_match_library(merged, texts, window_bytes=window_bytes)


def test_last_character_can_affect_merges_at_word_start():
    letters = "abcdefghijklmnopqrstuvwxyz"
    right_to_left_pairs = [letters[i : i + 2] for i in reversed(range(25))]
    assert_merges_match_library(
        right_to_left_pairs, [letters, letters[:-1]], window_bytes=5
    )


def test_query_count_is_bounded_for_long_words(codec, monkeypatch):
    calls, original_contract = [], codec._contract
    monkeypatch.setattr(
        codec, "_contract", lambda words: calls.append(1) or original_contract(words)
    )
    letters = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    texts = [letters, "x" + "a" * 50_000 + letters + "abc" * 20_000, "!" + "-" * 20_000]
    expected = [library_encoding().encode_ordinary(text) for text in texts]
    assert split(*codec.encode(pa.array(texts))) == expected and len(calls) < 25


def test_document_encoding_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(random.Random(2), 120_000)]
    docs_df = with_clashing_columns(
        make_documents_with_ids(spark, [*enumerate(texts), (None, "a"), (4, "a")])
    )
    path = vocabulary_path(RANKS_FILE)
    result = decode_documents(encode_documents(docs_df, path), path)
    for text, ids, n_tokens, decoded in rows_of(
        result, "text", "ids", "n_tokens", "decoded"
    ):
        expected = library_encoding().encode_ordinary(text or "")
        assert (unpack_token_ids(ids), n_tokens, decoded) == (
            expected,
            len(expected),
            (text or "").encode(),
        )
    assert_columns_preserved(result, "ids", "n_tokens", "decoded")
    assert encode_documents(documents(spark, []), path, and_decode=True).collect() == []


def test_decode_rejects_unknown_token_id(codec):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(np.array([1, 10**6], TOKEN_ID_DTYPE), np.array([0, 2]))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(vocabulary_path("word_bpe_49k.json"))


@given(counts=st.lists(st.integers(1, 10**6), min_size=2, max_size=20))
def test_unconstrained_code_matches_huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged_weight = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged_weight)
        cost += merged_weight
    assert compute_code_lengths(np.array(counts), 20) @ counts == cost


def test_length_limited_code_is_optimal():
    counts = np.array([1, 1, 2, 4, 8, 16, 32])
    lengths = compute_code_lengths(counts, 4)
    candidates = (
        np.array(candidate) for candidate in product(range(1, 5), repeat=len(counts))
    )
    assert lengths.max() == 4 and (0.5**lengths).sum() == 1
    assert lengths @ counts == min(
        candidate @ counts for candidate in candidates if (0.5**candidate).sum() <= 1
    )
    with pytest.raises(ValueError, match="at most 2 bits"):
        compute_code_lengths(counts, 2)


@given(
    rows=st.lists(st.lists(st.integers(0, 29), max_size=40), max_size=8),
    block=st.integers(1, 9),
)
def test_huffman_round_trip_with_max_length_codes(rows, block):
    code = HuffmanCode(
        np.arange(30), compute_code_lengths(2 ** np.arange(30), 12), block
    )
    ids = np.array([token for row in rows for token in row], TOKEN_ID_DTYPE)
    assert (
        split(
            *code.decode(
                code.encode(ids, lengths_to_offsets([len(row) for row in rows]))
            )
        )
        == rows
    )


def test_block_decodes_independently_of_preceding_blocks():
    code = HuffmanCode(np.arange(4), np.array([1, 2, 3, 3]), 4)
    ids = np.arange(12) % 4
    encoded = code.encode(ids, np.array([0, 12]))
    assert encoded.data[0] == 0b0_10_110_11 and encoded.checkpoints.tolist() == [
        0,
        9,
        18,
    ]
    encoded.data[0] = 0
    assert code.decode(encoded)[0][4:].tolist() == ids[4:].tolist()


@pytest.mark.usefixtures("as_if_large")
def test_token_files_store_documents_in_order(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, count) for count in (60_000, *range(40))),
    ]
    rows = [
        *((7 * i - 20, text) for i, text in enumerate(texts)),
        (10**15, "x"),
        (10**15, "x"),
        (None, "y"),
    ]
    encoded_df = tokenize(
        with_clashing_columns(make_documents_with_ids(spark, rows)),
        vocabulary_path(TOKENIZER_FILE),
        2,
    )
    write_token_files(encoded_df, str(tmp_path / "tokens"))

    ids = [[*encode_with_library(text), 2] for _, text in rows]
    expected = zip(
        accumulate(map(len, ids), initial=0),
        (doc_id for doc_id, _ in rows),
        map(len, ids),
        ids,
    )
    stored_rows = rows_of(
        read_token_files(spark, str(tmp_path / "tokens")),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    )
    assert [(*row, unpack_token_ids(packed)) for *row, packed in stored_rows] == list(
        expected
    )
    files = sorted((tmp_path / "tokens" / "documents").glob("*.parquet"))
    written_doc_ids = [
        row.doc_id for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert len(files) > 1 and written_doc_ids == [doc_id for doc_id, _ in rows]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, b""), (2, bytes(8))]], ids=["none", "null", "one id"]
)
def test_token_files_handle_empty_and_minimal_input(spark, tmp_path, rows):
    write_token_files(
        make_df_from_tuples(spark, rows, "doc_id long, ids binary"),
        str(tmp_path / "tokens"),
    )
    stored_rows = rows_of(
        read_token_files(spark, str(tmp_path / "tokens")), "doc_id", "ids"
    )
    assert stored_rows == [(doc_id, ids or b"") for doc_id, ids in rows]
