"""Rank documents by quality with a Bradley-Terry model.

A document's strength is a weighted sum of features of its full text, and the probability that one document is
preferred to another is the logistic function of their difference in strength. Preferences determine only the
relative order of documents, so the filtering threshold is a quantile of all strengths in the corpus.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    concat_utf8_bytes,
    matrix_to_list_array,
    list_array_to_matrix,
    splitmix64_mix,
    sigmoid,
    iter_text_slices,
)
from skyledger.llm.corpus import text_or_empty
from skyledger.llm.training import bounded_sample, resolve_majority_labels
from skyledger.llm.words import Words
from skyledger.sources.scratch import materialize

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
WORD_FEATURES = (
    "log of the number of words",
    "shortness",
    "log of the mean word length",
    "words that repeat the one before",
    "repeated words",
    "repeated word pairs",
    "repeated runs of four words",
)
FEATURES = len(CHARACTER_CLASSES) + len(WORD_FEATURES)

MAX_STRENGTH = 30
BINS_PER_UNIT = 128

_CHAR_CLASS_LOOKUP = bytes(
    next(
        (
            class_index
            for class_index, chars in enumerate(CHARACTER_CLASSES)
            if chr(code) in chars
        ),
        len(CHARACTER_CLASSES),
    )
    for code in range(256)
)
_MIN_FEATURE_SCALE = 0.05
_NEWTON_ITERATIONS = 50


@dataclass(frozen=True)
class Ranker:
    """A linear model over `extract_text_features`, centred on the training feature means (`centre`)."""

    weights: np.ndarray
    centre: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        max_pairs: int = 80_000,
        penalty: float = 1e-3,
    ) -> "Ranker":
        """Minimise the logistic loss, with a ridge `penalty`, on at most `max_pairs` pairs of `winner` and `loser` ids.

        Features are computed on the executors; no text is collected. Pairs with an unknown id are skipped. If
        several texts share an id, one is chosen deterministically. With no valid pairs, all strengths are 0.
        """
        pairs = bounded_sample(
            preferences.select("winner", "loser").dropna(), max_pairs, "winner", "loser"
        )
        pairs = materialize(pairs)
        referenced_ids = pairs.select(
            F.explode(F.array("winner", "loser")).alias("doc_id")
        ).distinct()
        doc_features = (
            docs.join(F.broadcast(referenced_ids), "doc_id", "semi")
            .select("doc_id", _features_column(text_or_empty()).alias("features"))
            .groupBy("doc_id")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        ids = doc_features["doc_id"].to_numpy()
        features = list_array_to_matrix(doc_features["features"], FEATURES)
        pair_ids = pairs.toArrow().sort_by(
            [("winner", "ascending"), ("loser", "ascending")]
        )
        pair_ids = np.stack(
            [pair_ids["winner"].to_numpy(), pair_ids["loser"].to_numpy()]
        )
        winners, losers = np.searchsorted(
            ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)]
        )
        if not len(winners):
            return cls(np.zeros(FEATURES), np.zeros(FEATURES))
        scale = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
        scaled = features / scale
        return cls(
            fit_bradley_terry(scaled[winners] - scaled[losers], penalty) / scale,
            features.mean(axis=0),
        )

    def strength(self, text: Column) -> Column:
        """Return the strength of non-null `text`, clipped to `[-MAX_STRENGTH, MAX_STRENGTH]`."""

        @F.arrow_udf("double")
        def strength_udf(texts: pa.Array) -> pa.Array:
            raw_strengths = (
                (extract_text_features(texts) - self.centre) * self.weights
            ).sum(axis=1)
            return pa.array(np.clip(raw_strengths, -MAX_STRENGTH, MAX_STRENGTH))

        return strength_udf(text)


@dataclass(frozen=True)
class Ranking:
    """The materialized `strengths` of a corpus, and the threshold (`cut`) that rejects the bottom `reject_share`."""

    ranker: Ranker
    strengths: DataFrame
    reject_share: float
    cut: float

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        ranker: Ranker,
        reject_share: float | None = None,
        labels: DataFrame | None = None,
    ) -> "Ranking":
        """Rank `docs` and set the threshold at the `reject_share` quantile, or at the one that best fits `labels`.

        Quantiles come from a histogram of all strengths, with `BINS_PER_UNIT` bins per unit. Bins are kept or
        rejected whole, so ties are never split and at most `reject_share` of the rows are rejected. When using
        `labels`, nothing is rejected unless the labelled documents include both classes.

        Null text is treated as empty, and long text is never truncated. Rows are scored independently, so null
        ids and duplicate rows are preserved, and empty input yields an empty ranking. Other columns
        are ignored.
        """
        if (reject_share is None) == (labels is None):
            raise ValueError("give either reject_share or labels")
        strengths = materialize(
            docs.select("doc_id", ranker.strength(text_or_empty()).alias("strength"))
        )
        cumulative_counts = _cumulative_histogram(strengths)
        cdf = cumulative_counts / max(cumulative_counts[-1], 1)
        if reject_share is None:
            labelled = strengths.join(resolve_majority_labels(labels), "doc_id")
            negatives_below, positives_below = (
                _cumulative_histogram(labelled.where(F.col("label") == label))
                for label in (0, 1)
            )
            errors = positives_below + negatives_below[-1] - negatives_below
            reject_share = (
                cdf[_median_index(errors == errors.min())]
                if negatives_below[-1] and positives_below[-1]
                else 0.0
            )
        edge_index = _median_index(cdf == cdf[cdf <= reject_share].max())
        return cls(
            ranker,
            strengths,
            float(cdf[edge_index]),
            edge_index / BINS_PER_UNIT - MAX_STRENGTH,
        )

    def scores(self, threshold_score: float = 0.5) -> DataFrame:
        """Return `doc_id`, `strength` and a logistic `score` in [0, 1] that is `threshold_score` at the threshold."""
        odds_against = F.exp(self.cut - F.col("strength")) * (1 - threshold_score)
        return self.strengths.withColumn(
            "score", threshold_score / (threshold_score + odds_against)
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter `docs` to rows at or above the threshold. Strengths are recomputed to avoid shuffling text."""
        return docs.where(self.ranker.strength(text_or_empty()) >= self.cut)


def build_preference_pairs(
    labels: DataFrame, max_rows: int = 20_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build pairs of a `winner` with label 1 and a `loser` with label 0 from at most `max_rows` labelled ids.

    Each id is paired with `pairs_per_doc` pseudorandom ids of the other class, so the pair count grows linearly.
    """
    sample = (
        bounded_sample(resolve_majority_labels(labels), max_rows, "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    ids = sample["doc_id"].to_numpy()
    rng = np.random.default_rng(0)
    negative_ids, positive_ids = (
        np.repeat(ids[sample["label"].to_numpy() == label], pairs_per_doc)
        for label in (0, 1)
    )
    if not len(negative_ids) or not len(positive_ids):
        negative_ids = positive_ids = ids[:0]
    winners = np.concatenate(
        [positive_ids, rng.choice(positive_ids, len(negative_ids))]
    )
    losers = np.concatenate([rng.choice(negative_ids, len(positive_ids)), negative_ids])
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_bradley_terry(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-regularised logistic weights to winner-minus-loser feature `differences` using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).mean()
            + penalty * (weights @ weights) / 2
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_ITERATIONS):
        error_probs = sigmoid(-(differences @ weights))
        gradient = penalty * weights - error_probs @ differences / len(differences)
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-14:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: square roots of the `CHARACTER_CLASSES` proportions, then the `WORD_FEATURES`."""
    feature_batches = [
        np.hstack(
            [
                _extract_character_features(batch["text"]),
                _extract_word_features(Words.of(batch["text"])),
            ]
        )
        for batch in iter_text_slices([pa.record_batch({"text": texts})])
    ]
    return np.vstack([np.zeros((0, FEATURES)), *feature_batches])


def _features_column(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(extract_text_features(texts))

    return features_udf(text)


def _extract_character_features(texts: pa.Array) -> np.ndarray:
    data, offsets = concat_utf8_bytes(texts)
    num_classes = len(CHARACTER_CLASSES) + 1
    lengths = np.diff(offsets)
    classes = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_LOOKUP), np.uint8)
    flat_indices = (
        np.repeat(np.arange(len(texts), dtype=np.int32) * num_classes, lengths)
        + classes
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    counts[:, CHARACTER_CLASSES.index("\n")] -= 1
    return np.sqrt(counts[:, :-1] / lengths[:, None])


def _extract_word_features(words: Words) -> np.ndarray:
    counts, hashes = words.counts, words.hashes()
    row_indices = np.repeat(np.arange(len(counts)), counts)

    def average_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(counts)) / np.maximum(counts, 1)

    def duplicate_ngram_rate(ngram_hashes: np.ndarray, n: int) -> np.ndarray:
        """Return duplicate n-grams per word, found by sorting keys that pack the row index above a 44-bit hash."""
        in_same_text = row_indices[n - 1 :] == row_indices[: len(ngram_hashes)]
        keys = np.sort(
            (
                (row_indices[: len(ngram_hashes)] << 44)
                | (ngram_hashes >> np.uint64(20)).astype(np.int64)
            )[in_same_text]
        )
        return average_per_word(keys[1:][keys[1:] == keys[:-1]] >> 44)

    bigram_hashes = splitmix64_mix(hashes[:-1]) + hashes[1:]
    return np.column_stack(
        [
            np.log1p(counts),
            1 / np.sqrt(counts + 1),
            np.log1p(average_per_word(row_indices, words.ends - words.starts)),
            average_per_word(
                row_indices[1:][
                    (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
                ]
            ),
            duplicate_ngram_rate(hashes, 1),
            duplicate_ngram_rate(bigram_hashes, 2),
            duplicate_ngram_rate(
                splitmix64_mix(bigram_hashes[:-2]) + bigram_hashes[2:], 4
            ),
        ]
    )


def _cumulative_histogram(strengths: DataFrame) -> np.ndarray:
    """Count the strengths below each edge of a fixed-width histogram starting at `-MAX_STRENGTH`."""
    counts = np.zeros(2 * MAX_STRENGTH * BINS_PER_UNIT + 2, np.int64)
    for bin_index, count in (
        strengths.groupBy(F.floor(F.col("strength") * BINS_PER_UNIT)).count().collect()
    ):
        counts[bin_index + MAX_STRENGTH * BINS_PER_UNIT + 1] = count
    return np.cumsum(counts)


def _median_index(mask: np.ndarray) -> int:
    indices = np.flatnonzero(mask)
    return int(indices[(len(indices) - 1) // 2])
