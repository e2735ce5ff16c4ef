"""Detect documents that contain verbatim or paraphrased benchmark items.

1. Fit a `LatentSpace` to the TF-IDF passage vectors of the corpus and the benchmark.
2. Slide a window over each text with 50% overlap and select candidates by latent cosine similarity to each
   benchmark passage. A vectorised prefilter drops those missing too many of the passage's words to match.
3. Verify each candidate with an IDF-weighted longest common subsequence (LCS) of words, so that common words
   alone do not produce a match. A lower overlap is accepted if the item's answer appears nearby, and a
   shorter match is accepted if it is contiguous.

The corpus is scanned without a shuffle. The benchmark is broadcast to the executors in blocks of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import doubling_steps, enumerate_groups, iter_text_slices
from skyledger.llm.corpus import wrap_with_row_key, row_key
from skyledger.llm.latent_space import LatentSpace, Passages
from skyledger.llm.words import Words
from skyledger.sources.scratch import materialize

BLOCK_BYTES = 8 << 20
WINDOW_BATCH_SIZE = 1024
PASSAGE_BATCH_SIZE = 4096
CANDIDATE_BATCH_SIZE = 4096
PREFILTER_BUCKETS = 4096

_ROUNDING_TOLERANCE = 1e-4
_MATCH_SCHEMA = "row_key struct<doc_id: long, text_hash: long>, item_id long, cosine double, overlap double, has_answer boolean"


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for flagging a document as contaminated.

    A window is a candidate if its cosine similarity is at least `min_cosine` times that of a verbatim copy of
    the benchmark passage. A candidate matches if the LCS covers `min_overlap` of the passage's weight
    (`min_overlap_with_answer` if the answer is nearby), or if it shares `min_run_words` consecutive words with
    the item. If an item has no `answer`, its last `closing_words` words are used instead. Items shorter than
    `min_item_words` words are skipped because they would match by chance.
    """

    min_cosine: float = 0.3
    min_overlap: float = 0.55
    min_overlap_with_answer: float = 0.35
    min_run_words: int = 12
    closing_words: int = 4
    min_item_words: int = 8


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    rank: int = 128,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `row_key`, `item_id`, `cosine`, `overlap` and `has_answer` for each document-item match.

    `benchmark` has `item_id`, `text` and optionally `answer`. Case, punctuation and whitespace are ignored.
    The corpus is scanned once per `block_bytes` of benchmark text. Larger benchmarks need a higher `rank`.
    """
    answer = (
        F.col("answer").cast("string")
        if "answer" in benchmark.columns
        else F.lit(None).cast("string")
    )
    items = materialize(
        benchmark.select(
            F.col("item_id").cast("long"), "text", answer.alias("answer")
        ).distinct()
    )
    item_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws("", "text", "answer")))).first()[0]
        or 0
    )
    num_blocks = max(1, math.ceil(item_bytes / block_bytes))
    space = LatentSpace.fit(docs, items, rank)
    texts = docs.select(F.col("doc_id").cast("long"), "text").select(row_key(), "text")

    def match_block(block_id: int) -> DataFrame:
        block_items = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
        ).toArrow()
        broadcast_targets = docs.sparkSession.sparkContext.broadcast(
            Targets.of(block_items, space, thresholds)
        )

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(broadcast_targets.value.matches, iter_text_slices(batches))

        matches = materialize(texts.mapInArrow(match_partition, _MATCH_SCHEMA))
        broadcast_targets.destroy()
        return matches

    return reduce(DataFrame.union, map(match_block, range(num_blocks)))


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    rank: int = 128,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the matched `item_ids` and the maximum `overlap` (or 0) per input row.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Each row is searched
    independently and in full, so null ids and duplicate rows are preserved. Empty input gives an empty result.
    Benchmark items are deduplicated. An item with a null id still flags a document but is omitted from
    `item_ids`. Other columns are ignored.
    """
    matches_by_row = materialize(
        find_matches(docs, benchmark, thresholds, rank)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("overlap").alias("overlap"),
        )
    )
    return (
        docs.select(row_key())
        .join(matches_by_row, "row_key", "left")
        .select(
            "row_key.doc_id",
            F.col("overlap").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    rank: int = 128,
) -> DataFrame:
    """Return `docs` without the rows that `detect_contamination` flags."""
    matches = find_matches(docs, benchmark, thresholds, rank)
    return (
        wrap_with_row_key(docs)
        .join(materialize(matches.select("row_key").distinct()), "row_key", "anti")
        .select("row.*")
    )


@dataclass(frozen=True)
class Screen:
    """A vectorised candidate prefilter that checks only word presence, so it has no false negatives.

    Column `p` covers passage `p` plus the words on either side that a contiguous match could extend into.
    `buckets` holds their hash buckets (0 for padding) and `shares` their fractions of the passage's weight.
    """

    evidence: ContaminationThresholds
    buckets: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls,
        thresholds: ContaminationThresholds,
        hashes: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> "Screen":
        """Build a prefilter for the passages spanning [`starts`, `ends`) from per-word hashes and weights."""
        margin = thresholds.min_run_words - 1
        positions = (
            starts
            + np.arange(-margin, (ends - starts).max(initial=0) + margin)[:, None]
        )
        in_bounds = (0 <= positions) & (
            positions < np.minimum(ends + margin, len(hashes))
        )
        buckets = _to_prefilter_buckets(hashes).take(positions, mode="clip") * in_bounds
        passage_weights = weights.take(positions, mode="clip") * (
            (starts <= positions) & (positions < ends)
        )
        return cls(thresholds, buckets, passage_weights / passage_weights.sum(axis=0))

    def passes(
        self, context_hashes: np.ndarray, windows: np.ndarray, passages: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that could match. `context_hashes` has one row per window."""
        seen = np.zeros((len(context_hashes), PREFILTER_BUCKETS + 1), bool)
        np.put_along_axis(seen, _to_prefilter_buckets(context_hashes), True, axis=1)
        present = seen.take(
            windows * seen.shape[1] + self.buckets.take(passages, axis=1)
        )
        min_overlap = min(
            self.evidence.min_overlap, self.evidence.min_overlap_with_answer
        )
        meets_overlap = (present * self.shares.take(passages, axis=1)).sum(
            axis=0
        ) >= min_overlap - _ROUNDING_TOLERANCE
        for step in doubling_steps(self.evidence.min_run_words):
            present = present[:-step] & present[step:]
        return meets_overlap | present.any(axis=0)


@dataclass(frozen=True)
class Targets:
    """A search index for one benchmark block, split into roughly window-sized passages.

    Passage `p` is `hashes[firsts[p]:ends[p]]` and belongs to item `owners[p]`. `directions[p]` is its unit latent
    vector, and `least_cosines[p]` is the minimum cosine similarity for a candidate window. `usual_length` is the
    median ratio of latent norm to TF-IDF norm across passages.
    """

    space: LatentSpace
    evidence: ContaminationThresholds
    item_ids: pa.Array
    item_offsets: np.ndarray
    answers: list[np.ndarray]
    hashes: np.ndarray
    owners: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    directions: np.ndarray
    least_cosines: np.ndarray
    usual_length: float
    screen: Screen

    @classmethod
    def of(
        cls, items: pa.Table, space: LatentSpace, thresholds: ContaminationThresholds
    ) -> "Targets":
        """Build the index from a table with `item_id`, `text` and `answer` columns."""
        words, answer_words = (
            Words.of(items[name].combine_chunks()) for name in ("text", "answer")
        )
        hashes = words.hashes()
        counts = words.counts
        width = space.passage_words
        answers = [
            (
                answer
                if len(answer)
                else hashes[max(start, end - thresholds.closing_words) : end]
            )
            for answer, start, end in zip(
                np.split(answer_words.hashes(), answer_words.offsets[1:]),
                words.offsets,
                words.offsets[1:],
            )
        ]
        num_passages = np.maximum((counts + width // 2) // width, 1) * (
            counts >= max(thresholds.min_item_words, 1)
        )
        item_indices, positions = enumerate_groups(num_passages)
        starts, ends = (
            words.offsets[item_indices]
            + counts[item_indices] * (positions + shift) // num_passages[item_indices]
            for shift in (0, 1)
        )

        terms = Passages.of(
            hashes[np.repeat(num_passages > 0, counts)], ends - starts, 2 * width
        ).terms
        latent = (
            space.project(terms)
            / np.sqrt(space.vocabulary.squared_lengths(terms))[:, None]
        )
        norms = np.maximum(np.linalg.norm(latent, axis=1), 1e-6)
        median_norm = float(np.median(norms)) if len(norms) else 1.0
        length_ratios = np.minimum(ends - starts, width) / np.maximum(
            ends - starts, width
        )
        verbatim_cosines = np.sqrt(length_ratios) * np.minimum(norms / median_norm, 1)
        return cls(
            space,
            thresholds,
            items["item_id"].combine_chunks(),
            words.offsets,
            answers,
            hashes,
            item_indices,
            starts,
            ends,
            latent / norms[:, None],
            (thresholds.min_cosine * verbatim_cosines).astype(np.float32),
            median_norm,
            Screen.of(
                thresholds, hashes, space.vocabulary.weights(hashes), starts, ends
            ),
        )

    def matches(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best verified match per document-item pair, given a batch of `row_key` and `text`."""
        words = Words.of(docs["text"])
        width = self.space.passage_words
        hashes = words.hashes()
        stride = width // 2
        best_matches = {}
        half_windows = Passages.of(hashes, words.counts, stride, spare=1)
        for windows, passages, cosines in self._candidates(half_windows.terms):
            windows, inverse = np.unique(windows, return_inverse=True)
            rows = np.searchsorted(half_windows.offsets, windows, side="right") - 1
            starts = (windows - half_windows.offsets[rows]) * stride
            context_positions = (words.offsets[rows] + starts)[:, None] + np.arange(
                -width, 2 * width
            )
            mask = self.screen.passes(
                hashes.take(context_positions, mode="clip"), inverse, passages
            )
            inverse = inverse[mask]
            for row, start, passage, cosine in zip(
                rows[inverse], starts[inverse], passages[mask], cosines[mask]
            ):
                if result := self._confirm(
                    hashes[words.offsets[row] : words.offsets[row + 1]], start, passage
                ):
                    key = (row, self.owners[passage])
                    best_matches[key] = max(
                        best_matches.get(key, ()), (*result, float(cosine))
                    )
        rows, item_indices = np.array(list(best_matches), np.int64).reshape(-1, 2).T
        overlaps, has_answer, cosines = (
            np.array(list(best_matches.values()), float).reshape(-1, 3).T
        )
        return pa.record_batch(
            {
                "row_key": docs["row_key"].take(rows),
                "item_id": self.item_ids.take(item_indices),
                "cosine": cosines,
                "overlap": overlaps,
                "has_answer": has_answer > 0,
            }
        )

    def _candidates(
        self, half_windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidates as (window indices, passage indices, cosine similarities).

        A window is two consecutive half windows. Its latent norm is floored at the typical value for its TF-IDF
        norm; otherwise a window with a single benchmark word would score highly against that word's passage.
        """
        latent = self.space.project(half_windows)
        sq_norms = self.space.vocabulary.squared_lengths(half_windows)
        min_norms = np.where(
            sq_norms[:-1] > 0,
            self.usual_length * np.sqrt(sq_norms[:-1] + sq_norms[1:]),
            np.inf,
        )
        for window_start in range(0, len(min_norms), WINDOW_BATCH_SIZE):
            batch_slice = slice(window_start, window_start + WINDOW_BATCH_SIZE)
            windows = latent[:-1][batch_slice] + latent[1:][batch_slice]
            windows /= np.maximum(
                np.sqrt(np.einsum("ij,ij->i", windows, windows)), min_norms[batch_slice]
            )[:, None]
            for passage_start in range(0, len(self.directions), PASSAGE_BATCH_SIZE):
                cosines = (
                    windows
                    @ self.directions[
                        passage_start : passage_start + PASSAGE_BATCH_SIZE
                    ].T
                )
                candidates = np.flatnonzero(
                    cosines
                    >= self.least_cosines[
                        passage_start : passage_start + PASSAGE_BATCH_SIZE
                    ]
                )
                for offset in range(0, len(candidates), CANDIDATE_BATCH_SIZE):
                    rows, columns = np.divmod(
                        candidates[offset : offset + CANDIDATE_BATCH_SIZE],
                        cosines.shape[1],
                    )
                    yield window_start + rows, passage_start + columns, cosines[
                        rows, columns
                    ]

    def _confirm(
        self, doc_hashes: np.ndarray, start: int, passage: int
    ) -> tuple[float, bool] | None:
        """Verify a passage against a window's context. Return (overlap, has_answer), or None if it does not match."""
        width = self.space.passage_words
        thresholds = self.evidence
        item = self.owners[passage]
        context_hashes = doc_hashes[max(start - width, 0) : start + 2 * width]
        passage_hashes = self.hashes[self.firsts[passage] : self.ends[passage]]
        match_matrix = passage_hashes[:, None] == context_hashes
        weights = self.space.vocabulary.weights(passage_hashes).astype(float)
        weights /= weights.sum()
        present = match_matrix.any(axis=1)
        has_ngram_match = self._shares_run(context_hashes, passage)
        if (
            weights @ present < thresholds.min_overlap_with_answer
            and not has_ngram_match
        ):
            return None

        overlap = round(weighted_lcs_score(match_matrix[present], weights[present]), 6)
        radius = (
            self.item_offsets[item + 1]
            - self.item_offsets[item]
            + len(self.answers[item])
            + 2 * width
        )
        has_answer = (
            self.answers[item].tobytes()
            in doc_hashes[max(start - radius, 0) : start + radius].tobytes()
        )
        min_overlap = (
            thresholds.min_overlap_with_answer if has_answer else thresholds.min_overlap
        )
        return (
            (overlap, has_answer) if overlap >= min_overlap or has_ngram_match else None
        )

    def _shares_run(self, context_hashes: np.ndarray, passage: int) -> bool:
        """Check whether the context and item share an n-gram of `min_run_words` words that overlaps the passage."""
        margin = self.evidence.min_run_words - 1
        item = self.owners[passage]
        start = max(self.firsts[passage] - margin, self.item_offsets[item])
        matches = (
            self.hashes[
                start : min(self.ends[passage] + margin, self.item_offsets[item + 1]),
                None,
            ]
            == context_hashes
        )
        for step in doubling_steps(self.evidence.min_run_words):
            matches = matches[:-step, :-step] & matches[step:, step:]
        return bool(matches.any())


def weighted_lcs_score(match_matrix: np.ndarray, weights: np.ndarray) -> float:
    """Return the maximum weight of a common subsequence, given the pairwise word equality of two sequences.

    `weights` apply to the first sequence. With unit weights, this is the length of the longest common subsequence.
    """
    scores = np.zeros(match_matrix.shape[1] + 1)
    for matches, weight in zip(match_matrix, weights):
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weight * matches)
        )
    return float(scores[-1])


def _to_prefilter_buckets(hashes: np.ndarray) -> np.ndarray:
    return (1 + hashes % np.uint64(PREFILTER_BUCKETS)).astype(np.uint16)
