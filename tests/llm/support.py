"""Small synthetic corpora and reference implementations of the operators."""

import base64
import random
import re
from collections.abc import Iterable
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from colophon.llm.byte_pairs import SPLIT_PATTERN
from colophon.llm.queries import RANKS_FILE, TOKENIZER_FILE
from colophon.llm.tokenizing import vocabulary_path
from tests.support import make_df_from_tuples

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "score predicted spans kept ids n_tokens decoded secrets fingerprint class_id n_links doc "
    "variant digest id row contaminated _doc _variant _digest _fields _row _id "
    "_contaminated _key _salt _salts meta.url count"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "a  b \n c\r\n\r\nd   ",
    "It's Zoë's  café   1999, naïve 数据 📖!\x00\x1c\x85 ok ",
    " <|endoftext|> 'll 'S",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at zero."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df_from_tuples(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with colliding names, plus a map column, which Spark cannot hash or sort."""
    column_exprs = (f"'own {name}' AS `{name}`" for name in CLASHING_COLUMNS)
    return df.selectExpr("*", *column_exprs, "map('own', 1) AS tags")


def assert_columns_preserved(result: DataFrame, *output_columns: str) -> None:
    """Assert that each colliding column occurs once and is unchanged unless it is an output."""
    assert len(set(result.columns)) == len(result.columns)
    preserved_columns = [
        name for name in CLASHING_COLUMNS if name not in output_columns
    ]
    actual = result.select(
        *(f"`{name}`" for name in preserved_columns), "tags.own"
    ).collect()
    assert set(map(tuple, actual)) == {
        (*(f"own {name}" for name in preserved_columns), 1)
    }


def generate_prose(rng: random.Random, word_count: int) -> str:
    """Generate random sentences with few repeated words."""
    syllables = "th er on an re he in ed nd ha at en es of or nt ea ti to it é".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def words_of(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_span_removal(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list[tuple], bytes]]:
    """Return each text's spans that duplicate an earlier window, and its remaining bytes."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
                ),
            )
        )
    return results


def reference_jaccard_clusters(
    texts: list[str | None], threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    """Return each text's index, the smallest index in its connected component, and its degree."""
    ngrams = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for words in map(words_of, texts)
    ]
    labels, degrees = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        shared_count = len(ngrams[i] & ngrams[j])
        is_similar = (
            shared_count
            and shared_count / (len(ngrams[i]) + len(ngrams[j]) - shared_count)
            >= threshold
        )
        if is_similar or (texts[i] or "") == (texts[j] or ""):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted((labels[i], labels[j]))
            labels = (
                [low if label == high else label for label in labels]
                if low < high
                else labels
            )
    return list(zip(range(len(texts)), labels, degrees))


def overlap(
    text: str | None, benchmark_items: dict, ngram_size: int = 13, slop: int = 0
) -> tuple[int, int, list]:
    """Return the word count, the number of words in n-gram matches, and the matching item IDs."""
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    word_positions: dict[str, list[int]] = {}
    for position, word in enumerate(words):
        word_positions.setdefault(word, []).append(position)
    for item_id, item_words in benchmark_items.items():
        for offset in range(
            max(len(item_words) - ngram_size + 1, 1) if item_words else 0
        ):
            ngram = item_words[offset : offset + ngram_size]
            for start in word_positions.get(ngram[0], []):
                remaining = iter(
                    enumerate(words[start : start + len(ngram) + slop], start + 1)
                )
                ends = [
                    next((end for end, word in remaining if word == expected), 0)
                    for expected in ngram
                ]
                if all(ends):
                    matched_positions.update(range(start, ends[-1]))
                    matched_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


def base_secrets(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    """Find secret spans by regex, scanning the full text once per secret type."""
    keyword = "(?ai:password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", keyword + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", r"(AKIA[A-Z0-9]+)", 20),
        ("hex", r"([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_match else 1))
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@cache
def library_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def library_encoding(name: str = RANKS_FILE) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in lines if token != b"="
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
