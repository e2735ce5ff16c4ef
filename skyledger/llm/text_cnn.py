"""A small convolutional text classifier (Kim, 2014) in NumPy.

Each word vector is the sum of hashed embeddings, one for the word and one for each stem. Filters of several widths
are convolved over the full text, max-pooled, and fed to a logistic output unit. Max pooling
lets a few words determine the prediction regardless of text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import sigmoid, iter_text_slices
from skyledger.llm.words import Words

POSITIONS_AT_ONCE = 8192


@dataclass(frozen=True)
class TextCnnConfig:
    """Network architecture and training hyperparameters."""

    buckets: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    stem_bytes: tuple[int, ...] = (5, 7)
    steps: int = 800
    batch_texts: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.003
    weight_decay: float = 0.003
    seed: int = 0


@dataclass
class TextCnn:
    """Model parameters. The padding embedding (index 0) and the unused weights of narrower filters stay zero."""

    settings: TextCnnConfig
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        labels: np.ndarray,
        settings: TextCnnConfig = TextCnnConfig(),
    ) -> "TextCnn":
        """Train by minimising log loss. If either class is missing, the model predicts the smoothed positive rate."""
        sequences = [
            tokens[start:end]
            for tokens, offsets in _iter_token_slices(texts, settings)
            for start, end in zip(offsets[:-1], offsets[1:])
        ]
        rng = np.random.default_rng(settings.seed)
        model = cls._untrained(settings, (labels.sum() + 0.25) / (len(labels) + 1), rng)
        if len(np.unique(labels)) < 2:
            model.weights[:] = 0
        else:
            model.embeddings[:, 0] = _compute_wilson_scores(
                sequences, labels, settings.buckets
            )
            model._train(sequences, labels, rng)
        return model

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Text without words is scored on its padding alone."""
        pooled = [
            self._pooled(tokens, offsets)
            for tokens, offsets in _iter_token_slices(texts, self.settings)
        ]
        hidden = np.maximum(
            np.vstack([np.zeros((0, len(self.weights))), *pooled]) + self.filter_biases,
            0,
        )
        return sigmoid((hidden * self.weights).sum(axis=1) + self.bias)

    @classmethod
    def _untrained(
        cls, settings: TextCnnConfig, prior: float, rng: np.random.Generator
    ) -> "TextCnn":
        widths = np.repeat(settings.widths, settings.filters_per_width)
        embeddings = 0.01 * rng.standard_normal(
            (settings.buckets, settings.dimensions), np.float32
        )
        embeddings[0] = 0
        filters = 0.3 * rng.standard_normal(
            (len(widths), widths.max() * settings.dimensions), np.float32
        )
        filters[:, 0] = 1
        filters *= np.arange(filters.shape[1]) < widths[:, None] * settings.dimensions
        weights = np.full(len(widths), 0.1, np.float32)
        return cls(
            settings,
            embeddings,
            filters,
            np.zeros_like(weights),
            weights,
            np.log([prior / (1 - prior)]),
        )

    def _windows(self, tokens: np.ndarray) -> np.ndarray:
        """Concatenate the word vectors in each sliding window, sized to the widest filter."""
        vectors = self.embeddings.take(tokens.T, axis=0).sum(axis=0)
        width = max(self.settings.widths)
        return np.hstack(
            [
                vectors[shift : len(vectors) - width + 1 + shift]
                for shift in range(width)
            ]
        )

    def _pooled(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Max-pool each filter's responses per text, processing positions in bounded chunks."""
        overlap = max(self.settings.widths) - 1
        pooled = np.full((len(offsets) - 1, len(self.weights)), -np.inf, np.float32)
        crosses_boundary = np.zeros(len(tokens), bool)
        crosses_boundary[offsets[1:, None] - np.arange(1, overlap + 1)] = True
        for start in range(0, len(tokens) - overlap, POSITIONS_AT_ONCE):
            responses = (
                self.filters
                @ self._windows(tokens[start : start + POSITIONS_AT_ONCE + overlap]).T
            )
            end = start + responses.shape[1]
            responses[:, crosses_boundary[start:end]] = -np.inf
            texts = slice(
                np.searchsorted(offsets, start, side="right") - 1,
                np.searchsorted(offsets, end),
            )
            chunk_max = np.maximum.reduceat(
                responses, np.maximum(offsets[texts] - start, 0), axis=1
            )
            pooled[texts] = np.maximum(pooled[texts], chunk_max.T)
        return pooled

    def _train(
        self, sequences: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train the filters and output layer with Adam. Embeddings use plain SGD to keep rare-word updates small."""
        settings = self.settings
        parameters = (self.filters, self.filter_biases, self.weights, self.bias)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        for step in range(1, settings.steps + 1):
            batch = rng.integers(len(sequences), size=settings.batch_texts)
            gradients = zip(
                *(self._learn_from(sequences[index], labels[index]) for index in batch)
            )
            learning_rate = settings.learning_rate * (1 - step / (settings.steps + 1))
            for param, m, v, sample_gradients in zip(
                parameters, first_moments, second_moments, gradients
            ):
                gradient = (
                    np.mean(sample_gradients, axis=0) + settings.weight_decay * param
                )
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                param -= (
                    learning_rate
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                )

    def _learn_from(self, tokens: np.ndarray, label: int) -> tuple[np.ndarray, ...]:
        """Update the embeddings in each filter's max-pooled window and return the other parameters' gradients."""
        windows = self._windows(tokens)
        peaks = (self.filters @ windows.T).argmax(axis=1)
        hidden = np.maximum(
            (self.filters * windows[peaks]).sum(axis=1) + self.filter_biases, 0
        )
        error = (sigmoid(hidden @ self.weights + self.bias) - label).astype(np.float32)
        hidden_errors = error * self.weights * (hidden > 0)

        peak_tokens = tokens[peaks[:, None] + np.arange(max(self.settings.widths))]
        embedding_gradients = (hidden_errors[:, None] * self.filters).reshape(
            *peak_tokens.shape[:2], 1, -1
        )
        np.subtract.at(
            self.embeddings,
            peak_tokens,
            self.settings.embedding_rate * embedding_gradients,
        )
        self.embeddings[0] = 0
        return (
            hidden_errors[:, None] * windows[peaks] * (self.filters != 0),
            hidden_errors,
            error * hidden,
            error,
        )


def _iter_token_slices(
    texts: pa.Array | pa.ChunkedArray, settings: TextCnnConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-word hash bucket ids and text offsets for each slice of texts, with padding after each text."""
    padding = max(settings.widths)
    for batch in iter_text_slices(pa.table({"text": texts}).to_batches()):
        words = Words.of(batch["text"])
        shifts = padding * np.arange(len(words.offsets))
        positions = np.arange(len(words.starts)) + np.repeat(shifts[:-1], words.counts)
        tokens = np.zeros(
            (len(positions) + shifts[-1], 1 + len(settings.stem_bytes)), np.int32
        )
        for column, hashes in enumerate(
            [words.hashes(), *map(words.stem_hashes, settings.stem_bytes)]
        ):
            tokens[positions, column] = 1 + hashes % np.uint64(settings.buckets - 1)
        yield tokens, words.offsets + shifts


def _compute_wilson_scores(
    sequences: list[np.ndarray], labels: np.ndarray, buckets: int, z_score: float = 3.0
) -> np.ndarray:
    """Return the Wilson lower bound on each bucket's positive rate, minus the base rate and clipped at 0.

    Max pooling only backpropagates through the largest response, so a randomly initialised network would be slow
    to find the predictive words in a long text. These scores initialise one embedding dimension instead.
    """
    counts = np.zeros((2, buckets), np.float32)
    for tokens, label in zip(sequences, labels):
        counts[label, tokens[tokens > 0]] += 1
    doc_freq = counts.sum(axis=0)
    margin = z_score * np.sqrt(
        counts[0] * counts[1] / np.maximum(doc_freq, 1) + z_score**2 / 4
    )
    return np.maximum(
        (counts[1] + z_score**2 / 2 - margin) / (doc_freq + z_score**2) - labels.mean(),
        0,
    )
