"""Text quality scoring with a small byte-level convolutional network.

Each text is split into overlapping chunks that cover all of it. Each chunk passes through a
convolution, max pooling and a hidden layer to produce a logit. The mean logit is converted to a
single probability, so all parts of a long text carry equal weight.

A convolution filter cannot detect repetition of arbitrary bytes, so a byte that ends a repeat of a
nearby sequence is replaced with a dedicated *repeat token* before the convolution.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.llm.arrays import blocks, lengths_to_offsets, concat_ranges, to_flat
from colophon.llm.columns import to_utf8_bytes, map_blocks
from colophon.sources.workspace import ScratchSpace

CHUNK_BYTES = 256
OVERLAP_BYTES = 32
FILTER_BYTES = 4

# An 8-byte sequence counts as a repeat if it also occurs at most this many positions earlier.
REPEAT_LOOKBACK = 24

# Repeat and padding token ids, outside the byte range. Padding fills a short text's only chunk.
_ECHO, _PADDING = 256, 257

# Number of chunks convolved at a time, sized so that their activations fit in the CPU cache.
_CHUNKS_PER_BLOCK = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on a sample of at most ``max_documents`` labelled documents.

    Training uses every byte of each document and runs as many full epochs as needed to reach
    ``steps`` steps. The sample is stored in a work table. The driver loads up to ``block_bytes`` of
    it at a time, or a single text if that text is larger.
    """

    max_documents: int = 8000
    block_bytes: int = 16 << 20
    filters: int = 32
    hidden_units: int = 24
    steps: int = 500
    batch_documents: int = 32
    learning_rate: float = 0.02
    weight_decay: float = 0.05
    seed: int = 0


class Examples(NamedTuple):
    """Training examples: document chunks, per-document chunk offsets and labels."""

    chunks: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray

    def take(self, indices: np.ndarray) -> "Examples":
        counts = np.diff(self.bounds)[indices]
        rows = concat_ranges(self.bounds[indices], counts)
        return Examples(
            self.chunks[rows], lengths_to_offsets(counts), self.labels[indices]
        )


@dataclass
class ByteNetwork:
    """Network weights. ``filters[offset, byte]`` is that byte's contribution to each activation."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text."""
        chunks, offsets = split_into_chunks(texts)
        starts = range(0, len(chunks), _CHUNKS_PER_BLOCK)
        pooled = [
            self._responses(chunks[i : i + _CHUNKS_PER_BLOCK]).max(axis=0)
            for i in starts
        ]
        return self._combine(np.concatenate(pooled), offsets)[0]

    def gradient(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss for a batch of chunked documents."""
        starts = range(0, len(chunks), _CHUNKS_PER_BLOCK)
        pooled_blocks = (self._peaks(chunks[i : i + _CHUNKS_PER_BLOCK]) for i in starts)
        pooled, max_positions = map(np.concatenate, zip(*pooled_blocks))
        scores, hidden_activations = self._combine(pooled, offsets)

        logit_grads = (scores - labels) / len(labels)
        counts = np.diff(offsets)
        chunk_grads = np.repeat(logit_grads / counts, counts)
        hidden_grads = chunk_grads[:, None] * self.output * (1 - hidden_activations**2)
        # Max pooling passes the gradient only to the bytes at each filter's maximum activation.
        filter_grads = np.zeros(self.filters.shape)
        pooled_grads = hidden_grads @ self.hidden.T
        for offset, grad in enumerate(filter_grads):
            tokens = np.take_along_axis(chunks, max_positions + offset, axis=1).astype(
                np.intp
            )
            flat_indices = tokens * grad.shape[1] + np.arange(grad.shape[1])
            grad.flat = np.bincount(
                flat_indices.ravel(), pooled_grads.ravel(), grad.size
            )
        return ByteNetwork(
            filters=filter_grads,
            hidden=pooled.T @ hidden_grads,
            hidden_bias=hidden_grads.sum(axis=0),
            output=chunk_grads @ hidden_activations,
            output_bias=logit_grads.sum(keepdims=True),
        )

    def weights(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution activations, with shape (position, chunk, filter)."""
        tokens = chunks.T.astype(np.intp, order="C")
        n_positions = CHUNK_BYTES - FILTER_BYTES + 1
        activations = self.filters[0].take(tokens[:n_positions], axis=0)
        for offset in range(1, FILTER_BYTES):
            activations += self.filters[offset].take(
                tokens[offset : offset + n_positions], axis=0
            )
        return activations

    def _peaks(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation per chunk and the last position it occurs at."""
        activations = self._responses(chunks)
        pooled = activations.max(axis=0)
        positions = np.arange(len(activations), dtype=np.uint8)
        return pooled, ((activations == pooled) * positions[:, None, None]).max(axis=0)

    def _combine(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hidden_activations = np.tanh(
            pooled.astype(np.float64) @ self.hidden + self.hidden_bias
        )
        logits = np.add.reduceat(
            hidden_activations @ self.output, offsets[:-1]
        ) / np.diff(offsets)
        return 0.5 + 0.5 * np.tanh((logits + self.output_bias) / 2), hidden_activations


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return chunks as rows of token ids, and per-text offsets. An empty text has one chunk."""
    flat, text_offsets = to_flat(texts)
    lengths = np.diff(text_offsets)
    counts = np.maximum(
        -((OVERLAP_BYTES - lengths) // (CHUNK_BYTES - OVERLAP_BYTES)), 1
    )
    last_starts = np.repeat(np.maximum(lengths - CHUNK_BYTES, 0), counts)
    starts = (
        concat_ranges(0, counts)
        * last_starts
        // np.repeat(np.maximum(counts - 1, 1), counts)
    )
    windows = sliding_window_view(np.pad(flat, (0, CHUNK_BYTES)), CHUNK_BYTES)
    chunks = _add_repeat_features(
        windows[np.repeat(text_offsets[:-1], counts) + starts]
    )
    chunks[np.arange(CHUNK_BYTES) >= np.repeat(lengths, counts)[:, None]] = _PADDING
    return chunks, lengths_to_offsets(counts)


def _add_repeat_features(chunks: np.ndarray) -> np.ndarray:
    tokens = chunks.astype(np.uint16)
    for start in range(0, len(chunks), 8 * _CHUNKS_PER_BLOCK):
        block = chunks[start : start + 8 * _CHUNKS_PER_BLOCK]
        ngrams = np.ndarray(
            (CHUNK_BYTES - 7, len(block)), "u8", block, strides=(1, CHUNK_BYTES)
        ).copy()
        is_repeat = np.zeros(ngrams.shape, bool)
        for distance in range(1, REPEAT_LOOKBACK + 1):
            is_repeat[distance:] |= ngrams[distance:] == ngrams[:-distance]
        tokens[start : start + len(block), 7:][is_repeat.T] = _ECHO
    return tokens


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> ByteNetwork:
    """Train the network on a deterministic sample of labelled documents, using only their text.

    Labels other than 0 and 1 and rows with a null id are ignored. A document with multiple labels
    is used once, with the mean label. Texts that share an id are deduplicated to the first in byte
    order. With no labels, as with an empty table, the network scores every text 0.5.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    sample_key = F.xxhash64("id", F.lit(config.seed))
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts, "id", "left_semi")
        .orderBy(sample_key, "id")
        .limit(config.max_documents)
    )
    sample = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .select(
            sample_key.alias("draw"), "label", "text", F.length("text").alias("size")
        )
    )
    with ScratchSpace(documents.sparkSession, "sample") as scratch:
        sample = scratch.table(sample)
        keys, sizes = sample.select("draw", "size").toArrow().sort_by("draw").columns

        @lru_cache(maxsize=1)
        def load_block(start: int, stop: int) -> Examples:
            in_block = F.col("draw").between(
                keys[start].as_py(), keys[stop - 1].as_py()
            )
            rows = sample.filter(in_block).toArrow().sort_by("draw")
            return Examples(
                *split_into_chunks(rows["text"].combine_chunks()),
                rows["label"].to_numpy()
            )

        ranges = [
            (block.start, block.stop)
            for block in blocks(sizes.to_numpy(), config.block_bytes)
        ]
        return _fit(*_build_training_batches(ranges, load_block, config), config)


def _build_training_batches(
    ranges: list[tuple[int, int]],
    load_block: Callable[[int, int], Examples],
    config: TrainingConfig,
) -> tuple[Iterator[Examples], int]:
    """Return mini-batches for full epochs over the sample's blocks, and the total batch count."""
    rng = np.random.default_rng(config.seed)
    batch_counts = [
        math.ceil((stop - start) / config.batch_documents) for start, stop in ranges
    ]
    epochs = math.ceil(config.steps / sum(batch_counts)) if ranges else 0

    def iter_shuffled_batches() -> Iterator[Examples]:
        for (start, stop), n_batches in [*zip(ranges, batch_counts)] * epochs:
            block = load_block(start, stop)
            yield from map(
                block.take, np.array_split(rng.permutation(stop - start), n_batches)
            )

    return iter_shuffled_batches(), epochs * sum(batch_counts)


def _fit(
    batches: Iterable[Examples], steps: int, config: TrainingConfig
) -> ByteNetwork:
    """Train with AdamW (decoupled weight decay), decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork(
        filters=rng.normal(0, 0.1, (FILTER_BYTES, _PADDING + 1, config.filters)).astype(
            "f4"
        ),
        hidden=rng.normal(
            0, config.filters**-0.5, (config.filters, config.hidden_units)
        ),
        hidden_bias=np.zeros(config.hidden_units),
        output=np.zeros(config.hidden_units),
        output_bias=np.zeros(1),
    )
    moments = [np.zeros((2, *weights.shape)) for weights in network.weights()]
    for step, batch in enumerate(batches, 1):
        gradient = network.gradient(*batch)
        learning_rate = config.learning_rate * (1 - (step - 1) / steps)
        for weights, grad, (mean, mean_sq) in zip(
            network.weights(), gradient.weights(), moments
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            update = (
                mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + config.weight_decay * weights)
    return network


def score_quality(
    documents: DataFrame,
    network: ByteNetwork,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Texts are scored without truncation. A null text is treated as empty, and identical texts get
    identical scores. An empty input returns no rows.
    """

    def score_block(block: pa.Array) -> pa.Array:
        # Round away floating-point differences that depend on how the texts were batched.
        return pa.array(network.score(block).round(9))

    scored = documents.withColumn(
        "score", map_blocks(to_utf8_bytes(text_column), "double", lambda: score_block)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
