"""Joint latent semantic analysis (LSA) of a corpus and a benchmark.

Texts are split into passages, each represented as a unit TF-IDF vector over hashed words with binary term
frequency. A distributed randomised SVD of all passages gives the latent components. The benchmark and the corpus
get equal total weight so that the corpus does not dominate the components. Only benchmark terms get feature
columns, since no other term can add similarity to the benchmark; other terms still contribute to the norms.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.arrays import counts_to_offsets, iter_text_slices
from skyledger.llm.linear_algebra import (
    gather_segment_sums,
    randomised_svd,
    sum_over_partitions,
)
from skyledger.llm.words import Words

TERM_BUCKETS = 1 << 19
MAX_COLUMNS = (1 << 16) - 1
MAX_RANK = 1024
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Passages:
    """Texts split into fixed-length passages. `terms` has one row per passage, with 0 as padding."""

    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, counts: np.ndarray, width: int, spare: int = 0
    ) -> "Passages":
        """Split texts of `counts` words into passages of `width` words, zeroing duplicate terms in each passage.

        `spare` empty passages are appended to each text.
        """
        offsets = counts_to_offsets(-(-counts // width) + spare)
        terms = np.zeros((offsets[-1], width), np.int32)
        positions = np.arange(len(hashes)) + np.repeat(
            offsets[:-1] * width - counts_to_offsets(counts)[:-1], counts
        )
        terms.ravel()[positions] = np.maximum(hashes & np.uint64(TERM_BUCKETS - 1), 1)
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = 0
        return cls(terms, offsets)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for each term's IDF and feature column (0 if it has none), and for each column's IDF."""

    idf: np.ndarray
    columns: np.ndarray
    column_idf: np.ndarray

    @classmethod
    def of(
        cls, corpus_counts: np.ndarray, benchmark_counts: np.ndarray
    ) -> "Vocabulary":
        """Build a vocabulary from per-term passage frequencies, with the total passage count at index 0.

        Above `MAX_COLUMNS` terms, those with similar IDF share a column, as in a feature hashing collision.
        """
        counts = corpus_counts + benchmark_counts
        idf = (1 + np.log((1 + counts[0]) / (1 + counts))).astype(np.float32)
        idf[0] = 0
        terms = 1 + np.flatnonzero(benchmark_counts[1:])
        terms = terms[np.argsort(idf[terms], kind="stable")]
        num_columns = min(len(terms), MAX_COLUMNS)
        columns = np.zeros(TERM_BUCKETS, np.uint16)
        column_idf = np.zeros(num_columns + 1, np.float32)
        columns[terms] = 1 + np.arange(len(terms)) * num_columns // max(len(terms), 1)
        column_idf[columns[terms]] = idf[terms]
        return cls(idf, columns, column_idf)

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        """Return the IDF of each hashed word."""
        return self.idf[np.maximum(hashes & np.uint64(TERM_BUCKETS - 1), 1)]

    def squared_lengths(self, terms: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each passage's TF-IDF vector."""
        weights = self.idf.take(terms)
        return np.einsum("ij,ij->i", weights, weights)

    def entries(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices of all nonzero entries in passage order, and the entry count per passage."""
        columns = self.columns.take(terms)
        return columns[columns > 0], np.count_nonzero(columns, axis=1)


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: the `vocabulary` and the `loadings` that project its columns into the latent space.

    Each component is scaled down by the factor by which its singular value exceeds that of a single benchmark
    passage. Otherwise the leading components, which only capture language, would make all passages in the same
    language look similar.
    """

    passage_words: int
    vocabulary: Vocabulary
    loadings: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        benchmark: DataFrame,
        rank: int = 128,
        passage_words: int = 32,
        passes: int = 1,
        seed: int = 0,
    ) -> "LatentSpace":
        """Fit the model on all `text` passages of both tables, using `passes` + 1 scans of the corpus.

        The random test matrix is first refined on the benchmark alone, which is cheap. The size of collected and
        broadcast data is bounded by `TERM_BUCKETS` and by `MAX_COLUMNS` times the rank.
        """
        if not 0 < rank <= MAX_RANK or passes < 1 or passage_words % 2:
            raise ValueError(
                f"the rank must be from 1 to {MAX_RANK}, passes positive and passage_words even"
            )
        datasets = [docs.select("text"), benchmark.select("text")]
        counts = [
            _compute_passage_frequencies(dataset, passage_words) for dataset in datasets
        ]
        vocabulary = Vocabulary.of(*counts)

        def multiply_gram(index: int, matrix: np.ndarray) -> np.ndarray:
            return _multiply_gram_matrix(
                datasets[index], vocabulary, passage_words, matrix
            ) / max(counts[index][0], 1)

        test_matrix = np.random.default_rng(seed).standard_normal(
            (len(vocabulary.column_idf), rank + rank // 8)
        )
        singular_values, components = randomised_svd(
            lambda matrix: multiply_gram(0, matrix) + multiply_gram(1, matrix),
            multiply_gram(1, test_matrix),
            rank,
            passes,
        )
        damping = np.maximum(singular_values * np.sqrt(counts[1][0]), 1)
        loadings = components / damping * vocabulary.column_idf[:, None]
        return cls(passage_words, vocabulary, loadings.astype(np.float32))

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project each passage into the latent space without normalising by its TF-IDF norm."""
        return gather_segment_sums(self.loadings, *self.vocabulary.entries(terms))


def _iter_passage_terms(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    for batch in iter_text_slices(batches, SLICE_BYTES):
        words = Words.of(batch["text"])
        yield Passages.of(words.hashes(), words.counts, width).terms


def _compute_passage_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Count the passages containing each term. Index 0 holds the total passage count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(TERM_BUCKETS, np.int64)
        for terms in _iter_passage_terms(batches, width):
            counts[1:] += np.bincount(terms.ravel(), minlength=TERM_BUCKETS)[1:]
            counts[0] += len(terms)
        return counts

    return sum_over_partitions(texts, count_partition, (TERM_BUCKETS,))


def _multiply_gram_matrix(
    texts: DataFrame, vocabulary: Vocabulary, width: int, matrix: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ matrix`, where each row of A is the unit TF-IDF vector of a passage in `texts`."""
    scale = vocabulary.column_idf[:, None]
    broadcast_inputs = texts.sparkSession.sparkContext.broadcast(
        (vocabulary, (matrix * scale).astype(np.float32))
    )

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        vocab, scaled = broadcast_inputs.value
        total = np.zeros(scaled.shape)
        for terms in _iter_passage_terms(batches, width):
            columns, counts = vocab.entries(terms)
            projections = (
                gather_segment_sums(scaled, columns, counts)
                / np.maximum(vocab.squared_lengths(terms), 1)[:, None]
            )
            rows_by_column = np.repeat(np.arange(len(counts)), counts)[
                np.argsort(columns, kind="stable")
            ]
            total += gather_segment_sums(
                projections, rows_by_column, np.bincount(columns, minlength=len(scaled))
            )
        return total

    product = sum_over_partitions(texts, multiply_partition, matrix.shape) * scale
    broadcast_inputs.destroy()
    return product
