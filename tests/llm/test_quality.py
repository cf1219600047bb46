"""Tests for the byte-level quality classifier, using synthetic prose and junk text."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from colophon.llm.quality import (
    CHUNK_BYTES,
    ByteNetwork,
    TrainingConfig,
    split_into_chunks,
    score_quality,
    train_classifier,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_prose,
    make_documents_with_ids,
    with_clashing_columns,
)
from tests.support import rows_of, make_df_from_tuples

JUNK_GENERATORS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join([words[0]] * len(words)),
]


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    texts = [generate_prose(rng, rng.randint(40, 300)) for _ in range(count)]
    return [
        (JUNK_GENERATORS[i % 3](text.split()), 0) if i % 4 == 0 else (text, 1)
        for i, text in enumerate(texts)
    ]


def labels(spark, rows):
    return make_df_from_tuples(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def network(spark):
    texts, targets = zip(*generate_labelled_texts(1, 400))
    edge_case_labels = [(None, 1), (3, None), (5, 7), (1, 1), (9999, 0)]
    return train_classifier(
        documents(spark, texts), labels(spark, [*enumerate(targets), *edge_case_labels])
    )


def test_classifies_held_out_texts_accurately(spark, network):
    texts, targets = zip(*generate_labelled_texts(2, 200))
    predictions = rows_of(
        score_quality(documents(spark, texts), network), "doc_id", "predicted"
    )
    assert (
        np.mean([predicted == targets[doc_id] for doc_id, predicted in predictions])
        >= 0.98
    )


def test_end_of_long_text_affects_prediction(spark, network):
    prose = generate_prose(random.Random(3), 40_000)
    texts = [prose, prose[:20_000] + JUNK_GENERATORS[0](prose.split())]
    assert rows_of(
        score_quality(documents(spark, texts), network), "doc_id", "predicted"
    ) == [(0, 1), (1, 0)]


def reference_score(network, data):
    num_chunks = max(math.ceil((len(data) - 32) / 224), 1)
    chunk_logits = []
    for chunk_index in range(num_chunks):
        start = chunk_index * max(len(data) - 256, 0) // max(num_chunks - 1, 1)
        chunk = data[start : start + 256]
        symbols = [*chunk, *[257] * (256 - len(chunk))]
        for i in range(len(chunk) - 7):
            if chunk[i : i + 8] in chunk[max(i - 24, 0) : i + 7]:
                symbols[i + 7] = 256
        conv_outputs = [
            sum(network.filters[offset, symbols[i + offset]] for offset in range(4))
            for i in range(253)
        ]
        activations = np.tanh(
            np.max(conv_outputs, axis=0) @ network.hidden + network.hidden_bias
        )
        chunk_logits.append(activations @ network.output)
    return 1 / (1 + math.exp(-np.mean(chunk_logits) - network.output_bias[0]))


def test_scores_match_reference_forward_pass(spark, network):
    prose = generate_prose(random.Random(5), 300)
    junk = JUNK_GENERATORS[1](generate_prose(random.Random(6), 300).split())
    texts = [
        *EDGE_CASE_TEXTS,
        "ho " * 200,
        *(prose[:offset] + junk[offset:] for offset in range(0, 1800, 150)),
    ]
    scores = rows_of(score_quality(documents(spark, texts), network), "doc_id", "score")
    expected = [reference_score(network, (text or "").encode()) for text in texts]
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-6)


def test_training_in_blocks_covers_every_byte(spark, monkeypatch):
    batches = []
    original_gradient = ByteNetwork.gradient

    def gradient_spy(network, chunks, offsets, targets):
        batches.append([bytes(chunk[chunk < 256].tolist()) for chunk in chunks])
        return original_gradient(network, chunks, offsets, targets)

    monkeypatch.setattr(ByteNetwork, "gradient", gradient_spy)
    texts = [
        random.Random(size).randbytes(size).hex() for size in (30_000, *range(900, 940))
    ]
    labels_df = labels(spark, [(i, i % 2) for i in range(len(texts))])
    train_classifier(
        documents(spark, texts), labels_df, TrainingConfig(steps=1, block_bytes=20_000)
    )

    def extract_ngrams(sequences):
        return {seq[i : i + 16] for seq in sequences for i in range(len(seq) - 15)}

    assert extract_ngrams(
        chunk for batch in batches for chunk in batch
    ) == extract_ngrams(map(str.encode, texts))
    assert sorted(map(len, batches))[-2] * 200 < 20_000


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 481, 5000])
def test_chunks_cover_every_byte_window(length):
    text = random.Random(length).randbytes(length)
    chunks, offsets = split_into_chunks(pa.array([b"before", text, b"after"]))
    text_chunks = [
        bytes(chunk[chunk < 256].tolist()) for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[i : i + 32] in chunk for chunk in text_chunks) for i in range(length)
    )


def test_marks_only_nearby_repeats_within_same_text():
    chunks, _ = split_into_chunks(
        pa.array(["so long so long so", "so long so", f"abcdefgh{'.,' * 9}abcdefgh"])
    )
    assert [np.flatnonzero(chunk == 256).tolist() for chunk in chunks] == [
        [15, 16, 17],
        [],
        [*range(17, 26)],
    ]


def test_gradient_matches_finite_differences(spark):
    texts, targets = zip(*generate_labelled_texts(4, 8))
    config = TrainingConfig(steps=3, filters=4, hidden_units=3)
    network = train_classifier(
        documents(spark, texts), labels(spark, enumerate(targets)), config
    )
    network.filters = network.filters.astype(np.float64)
    gradient = network.gradient(*split_into_chunks(pa.array(texts)), np.array(targets))

    def compute_loss():
        scores = network.score(pa.array(texts))
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for weights, grads in zip(network.weights(), gradient.weights()):
        max_index = np.abs(grads).argmax()
        base_loss = compute_loss()
        weights.flat[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            grads.flat[max_index], rel=1e-3
        )


def test_scores_all_edge_case_rows(spark, network):
    docs_df = make_documents_with_ids(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (4, "a")]
    )
    scored_df = score_quality(with_clashing_columns(docs_df), network)
    scores_by_text = {}
    for text, score in rows_of(scored_df, "text", "score"):
        assert 0 <= score <= 1 and scores_by_text.setdefault(text or "", score) == score
    assert scored_df.count() == docs_df.count()
    assert_columns_preserved(scored_df, "score", "predicted")


def test_accepts_all_documents_when_trained_without_labels(spark):
    network = train_classifier(documents(spark, []), labels(spark, []))
    assert (
        rows_of(
            score_quality(documents(spark, ["a", None]), network), "score", "predicted"
        )
        == [(0.5, 1)] * 2
    )
    assert score_quality(documents(spark, []), network).collect() == []
