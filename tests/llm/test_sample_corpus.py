"""Test the reports and pipeline against reference implementations on a sample corpus."""

import html
import re
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from colophon.llm import queries
from colophon.llm.arrays import TOKEN_ID_DTYPE
from tests.llm import support
from tests.llm.by_hand import reference_collocations, reference_text_counts
from tests.support import rows_of


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def read_column_by_key(folder, table_name, key_col, value_col):
    table = pq.read_table(f"{folder}/{table_name}.parquet").sort_by(key_col)
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_by_key(folder, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def items(folder):
    return {
        item_id: support.words_of(text)
        for item_id, text in read_column_by_key(
            folder, "benchmark", "item_id", "text"
        ).items()
    }


def digest(data):
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def packed(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def test_quality_scores(spark, folder):
    labels = read_column_by_key(folder, "labels", "doc_id", "quality")
    scores = rows_of(queries.quality_scores(spark, folder))
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_held_out, *_ in scores
    )
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, is_held_out, _, predicted in scores
                if is_held_out and doc_id in labels
            ]
        )
        >= 0.97
    )


def test_repeated_bytes(spark, folder, texts):
    assert rows_of(queries.repeated_bytes(spark, folder)) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            digest(deduped),
        )
        for (doc_id, text), (spans, deduped) in zip(
            texts.items(), support.reference_span_removal([*texts.values()], 100)
        )
    ]


def test_stored_tokens(spark, folder, texts):
    ids = [
        [*encoding.ids, 2]
        for encoding in support.library_tokenizer().encode_batch(
            [*texts.values()], add_special_tokens=False
        )
    ]
    expected = zip(
        texts,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, map(packed, ids)),
    )
    assert rows_of(queries.stored_tokens(spark, folder)) == list(expected)


def test_page_texts(spark, folder):
    def extract_article_text(page_html):
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        paragraphs = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, paragraphs))

    expected = [
        (page_id, extract_article_text(page_html))
        for page_id, page_html in read_column_by_key(
            folder, "pages", "page_id", "html"
        ).items()
    ]
    assert rows_of(queries.page_texts(spark, folder), "page_id", "text") == expected


def test_byte_pair_round_trip(spark, folder, texts):
    ids = support.library_encoding().encode_ordinary_batch([*texts.values()])
    expected = zip(
        texts, map(len, ids), map(digest, map(packed, ids)), map(digest, texts.values())
    )
    assert rows_of(queries.byte_pair_round_trip(spark, folder)) == list(expected)


def test_near_duplicate_classes(spark, folder, texts):
    doc_ids = list(texts)
    expected = [
        (doc_ids[i], doc_ids[cluster_id], links)
        for i, cluster_id, links in support.reference_jaccard_clusters(
            [*texts.values()]
        )
    ]
    assert rows_of(queries.near_duplicate_classes(spark, folder)) == expected


def test_secret_spans(spark, folder, texts):
    for doc_id, *counts, base_digest, reported_spans in rows_of(
        queries.secret_spans(spark, folder)
    ):
        spans = support.base_secrets(texts[doc_id], whole_match=True)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(kind == span[0] for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert base_digest == digest(",".join(formatted_spans)) and set(
            formatted_spans
        ) <= set(reported_spans.split(","))


def test_benchmark_hits(spark, folder, texts, items):
    overlaps = (
        (doc_id, *support.overlap(text, items)) for doc_id, text in texts.items()
    )
    assert rows_of(queries.benchmark_hits(spark, folder)) == [
        (
            doc_id,
            n_words,
            n_hits,
            len(matches),
            digest(",".join(matches)),
            0 < n_hits and 20 * n_hits >= n_words,
        )
        for doc_id, n_words, n_hits, matches in overlaps
    ]


def test_top_collocations(spark, folder, texts):
    langs = read_column_by_key(folder, "documents", "doc_id", "lang")
    expected = reference_collocations([*zip(langs.values(), texts.values())])
    assert rows_of(queries.top_collocations(spark, folder)) == expected


def test_rule_verdicts(spark, folder, texts):
    labels = read_column_by_key(folder, "labels", "doc_id", "quality")
    label_matches = []
    for doc_id, *counts, base_failed, is_kept, _ in rows_of(
        queries.rule_verdicts(spark, folder)
    ):
        assert tuple(counts) == reference_text_counts(texts[doc_id])
        assert base_failed == (counts[0] < 50 or 100 * counts[-1] > 50 * counts[0])
        assert not (base_failed and is_kept)
        if doc_id in labels and not base_failed:
            label_matches.append(is_kept == labels[doc_id])
    assert np.mean(label_matches) >= 0.99


def run_pipeline_stages(spark, docs_df, folder, output_dir):
    """Run each stage in order and return the outputs after a Parquet round trip."""
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(str(output_dir / name))
        outputs.append(docs_df := spark.read.parquet(str(output_dir / name)))
    return outputs


def test_pipeline_stages_produce_expected_output(spark, folder, texts, items, tmp_path):
    docs_df = queries.read_table(spark, folder, "documents")
    outputs = run_pipeline_stages(spark, docs_df, folder, tmp_path)
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    filtered, deduped, decontaminated, redacted = (
        dict(rows_of(output, "doc_id", "text")) for output in outputs[:-1]
    )

    labels = read_column_by_key(folder, "labels", "doc_id", "quality")
    assert (
        np.mean([(doc_id in filtered) == label for doc_id, label in labels.items()])
        >= 0.99
    )
    assert list(deduped) == [
        doc_id
        for doc_id, (i, cluster_id, _) in zip(
            filtered, support.reference_jaccard_clusters([*filtered.values()])
        )
        if i == cluster_id
    ]
    overlaps = {
        doc_id: support.overlap(text, items) for doc_id, text in deduped.items()
    }
    assert list(decontaminated) == [
        doc_id
        for doc_id, (n_words, n_hits, _) in overlaps.items()
        if not n_hits or 20 * n_hits < n_words
    ]
    assert (
        len(texts) > len(filtered) > len(deduped) > len(decontaminated) == len(redacted)
    )
    assert not any(map(support.base_secrets, redacted.values()))
    assert all(
        (redacted[doc_id] != text) == bool(support.base_secrets(text))
        for doc_id, text in decontaminated.items()
    )

    expected = [
        (doc_id, packed(support.library_encoding().encode_ordinary(text)))
        for doc_id, text in redacted.items()
    ]
    assert rows_of(outputs[-1], "doc_id", "ids") == expected
    assert rows_of(corpus_pipeline.run(spark, folder), "doc_id", "ids") == expected


def test_pipeline_stages_handle_edge_cases_and_empty_input(
    spark, folder, tmp_path, request
):
    rows = [
        *enumerate(support.EDGE_CASE_TEXTS, -20),
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    docs_df = support.with_clashing_columns(
        support.make_documents_with_ids(spark, rows)
    ).withColumn("n_chars", F.lit(None).cast("long"))
    *filtered_dfs, encoded_df = run_pipeline_stages(
        spark, docs_df, folder, tmp_path / "odd"
    )
    assert all(output.columns == docs_df.columns for output in filtered_dfs)
    assert [output.count() for output in (*filtered_dfs, encoded_df)] == [len(rows)] + [
        len(rows) - 2
    ] * 4
    support.assert_columns_preserved(encoded_df, "ids", "n_tokens", "decoded")
    assert (
        run_pipeline_stages(spark, docs_df.limit(0), folder, tmp_path / "none")[
            -1
        ].collect()
        == []
    )

    request.getfixturevalue("as_if_large")
    salted_dfs = run_pipeline_stages(spark, docs_df, folder, tmp_path / "salted")
    assert [*map(rows_of, salted_dfs)] == [*map(rows_of, (*filtered_dfs, encoded_df))]


def test_redaction_preserves_columns_and_updates_n_chars_only_for_changed_texts(
    spark, folder
):
    # The password is a fake test value.
    docs_df = support.documents(spark, ["password=made-up-for-this-test", "clean"])
    assert (
        corpus_pipeline.blank_secrets(spark, docs_df, folder).columns == docs_df.columns
    )
    redacted_df = corpus_pipeline.blank_secrets(
        spark, docs_df.withColumn("n_chars", F.lit(-1)), folder
    )
    (_, text, n_chars), clean_row = rows_of(redacted_df)
    assert n_chars == len(text) and clean_row == (1, "clean", -1)
