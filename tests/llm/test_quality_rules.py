"""Test the compiled quality rules against a pure-Python reference. All texts are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from colophon.llm.quality_rules import (
    Threshold,
    apply_quality_rules,
    count_rejections_per_rule,
)
from tests.llm.by_hand import reference_text_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import get_physical_plan, rows_of, make_df_from_tuples

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def generate_english_words(seed, count=120):
    words = generate_prose(random.Random(seed), count).split()
    return [word if i % 4 else "the" for i, word in enumerate(words)]


def run_quality_rules(spark, texts, **options):
    return apply_quality_rules(
        documents(spark, texts).withColumn("lang", F.lit("en")), **options
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "ab",
        "é📖",
        "#<",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x85",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in range(1, 6)),
        "a bc d ab c d",
        *("".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(300)),
        generate_prose(rng, 300_000),
        "ho " * 200_000,
    ]
    expected = [
        (doc_id, *reference_text_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        rows_of(run_quality_rules(spark, texts), "doc_id", *COUNT_COLUMNS) == expected
    )


def test_each_rule_rejects_only_its_target_text(spark):
    words = generate_english_words(2)
    lines = [" ".join(words[i : i + 12]) for i in range(0, 120, 12)]

    def corrupt_words(transform):
        return " ".join(word if word == "the" else transform(word) for word in words)

    junk_by_rule = {
        "too_short": " ".join(words[:49]),
        "repeated_words": " ".join(words[:40] * 3),
        "odd_word_length": corrupt_words(lambda word: word * 5),
        "symbols": corrupt_words(lambda word: f"{word}#"),
        "capitals": corrupt_words(str.upper),
        "digits": corrupt_words(lambda word: f"{word}2024"),
        "few_stop_words": " ".join(f"{word}x" for word in words),
        "repeated_lines": "\n".join(f"{line}\nmore\nback" for line in lines),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}… \r" for line in lines),
        "short_lines": "\n".join(" ".join(words[i : i + 2]) for i in range(0, 120, 2)),
    }
    result = run_quality_rules(
        spark, [*junk_by_rule.values(), "\n".join(lines), " ".join(words[:50])]
    )
    outcomes = [outcome for _, *outcome in rows_of(result, "doc_id", "failed", "kept")]
    assert outcomes == [
        *([[rule], False] for rule in junk_by_rule),
        [[], True],
        [[], True],
    ]
    assert rows_of(count_rejections_per_rule(result)) == sorted(
        (rule, 1, 1) for rule in junk_by_rule
    )


def test_applies_custom_thresholds(spark):
    thresholds = [
        Threshold("long", "words", high=2),
        Threshold("bare", "stop_word_share", low=0.5, high=1, langs=["x"]),
    ]
    rows = [
        (1, "ka b", "x"),
        (2, "a b", "x"),
        (3, "a b c", "y"),
        (4, "a", None),
        (5, None, "x"),
    ]
    docs_df = make_df_from_tuples(spark, rows, "id long, body string, tongue string")
    result = apply_quality_rules(docs_df, thresholds, ["ka"], "body", "tongue")
    assert [failed for _, failed in rows_of(result, "id", "failed")] == [
        [],
        ["bare"],
        ["long"],
        [],
        [],
    ]
    assert "n_repeat_words" not in result.columns
    assert (
        rows_of(apply_quality_rules(docs_df, [], [], "body", None), "kept")
        == [(True,)] * 5
    )


def test_rejects_invalid_thresholds():
    with pytest.raises(ValueError, match="unknown measure"):
        Threshold("rule", "beauty", low=1)
    with pytest.raises(ValueError, match="no bound"):
        Threshold("rule", "words")


def test_plan_splits_text_once_without_shuffle_or_python_udf(spark):
    docs_df = spark.range(3).selectExpr("repeat('a ', int(id)) AS text", "'en' AS lang")
    plan = get_physical_plan(apply_quality_rules(docs_df))
    assert plan.count("sort_array(transform(slice(") == 1
    assert not re.search("Exchange|Python|Arrow|Generate", plan)


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark):
    valid_text = " ".join(generate_english_words(3))
    rows = [(None, None, None), (1, valid_text, None), (1, valid_text, None)]
    docs_df = with_clashing_columns(
        make_df_from_tuples(spark, rows, "doc_id long, text string, lang string")
    )
    result = apply_quality_rules(docs_df)
    assert rows_of(result, "doc_id", "kept") == [(None, False), (1, True), (1, True)]
    assert_columns_preserved(result, "kept")
    assert apply_quality_rules(docs_df.limit(0)).collect() == []
