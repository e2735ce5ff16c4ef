"""Extract the text units that `substring_dedup` compares: paragraphs and segments of sliding windows.

A window is `passage_words` consecutive words, and its anchor is the minimum hash of its `anchor_words`-word n-grams
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Adjacent windows usually share an anchor and then form a segment.
Identical windows always belong to segments with the same anchor, so a segment can represent all of its windows.

Each unit is a row with its `row_key`, a hash of its words as `unit`, and its `start` and `length` in code points.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    doubling_steps,
    enumerate_groups,
    matrix_to_list_array,
    counts_to_offsets,
    splitmix64_mix,
    iter_text_slices,
)
from skyledger.llm.words import Words, hash_ranges

UNIT_COLUMNS = ["row_key", "unit", "start", "length"]

_UNIT_SCHEMA = (
    "row_key struct<doc_id: long, text_hash: long>, unit long, start int, length int"
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for exact and near-duplicate detection.

    Paragraphs are lines of at least `min_words` words. Two are near-duplicates if their sets of `shingle_words`-word
    shingles have a Jaccard similarity of at least `threshold`; a pair exactly at the threshold is detected with
    probability `recall`. Exact duplicates, within or across paragraphs, are detected if and only if they have at least
    `passage_words` words; `anchor_words` affects only performance. Case, punctuation and whitespace are ignored.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    max_hashes: int = 72
    min_words: int = 32
    passage_words: int = 50
    anchor_words: int = 20

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.anchor_words <= self.passage_words
        ):
            raise ValueError(
                "shingle_words must be from 1 to min_words, and anchor_words from 1 to passage_words"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and rows per band, using the most rows that meet `recall` to minimise false positives."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows_per_band
            num_bands = (
                math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
                if collision_prob < 1
                else 1
            )
            if num_bands * rows_per_band <= self.max_hashes:
                return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def extract_text_units(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Extract paragraphs with their LSH `bands` and segments with their `anchor` from `row_key` and `text` rows."""

    def extract_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = Words.of(batch["text"])
            hashes = words.hashes()

            starts, ends = _find_paragraph_bounds(words, config.min_words)
            bands = _compute_minhash_bands(hashes, starts, ends, config)
            keys = {
                "bands": matrix_to_list_array(bands),
                "anchor": pa.nulls(len(ends), pa.int64()),
            }
            yield pa.record_batch(
                _build_unit_columns(batch, words, hashes, starts, ends) | keys
            )

            starts, ends, anchors = _find_anchored_segments(words, hashes, config)
            keys = {
                "bands": pa.nulls(len(ends), pa.list_(pa.int64())),
                "anchor": anchors.view(np.int64),
            }
            yield pa.record_batch(
                _build_unit_columns(batch, words, hashes, starts, ends) | keys
            )

    return texts.mapInArrow(
        extract_units, f"{_UNIT_SCHEMA}, bands array<long>, anchor long"
    )


def with_excerpts(units: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate `units` and add each one's substring as `text`. Slicing in Python avoids scanning long texts."""
    unit_columns = [name for name in units.columns if name != "row_key"]

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            full_texts, unit_batch = batch[
                "text"
            ].to_pylist(), pa.RecordBatch.from_struct_array(batch["places"].flatten())
            row_indices, _ = enumerate_groups(
                pc.list_value_length(batch["places"]).to_numpy()
            )
            spans = zip(
                row_indices,
                unit_batch["start"].to_pylist(),
                unit_batch["length"].to_pylist(),
            )
            excerpts = pa.array(
                [
                    full_texts[row][start : start + length]
                    for row, start, length in spans
                ],
                pa.string(),
            )
            yield unit_batch.append_column(
                "row_key", batch["row_key"].take(row_indices)
            ).append_column("text", excerpts)

    units_by_doc = units.groupBy("row_key").agg(
        F.collect_set(F.struct(*unit_columns)).alias("places")
    )
    schema = units.select(
        *unit_columns, "row_key", F.lit("").alias("text")
    ).schema.toNullable()
    return (
        texts.join(units_by_doc, "row_key")
        .mapInArrow(extract_excerpts, schema)
        .distinct()
    )


def build_shingle_sets(paragraphs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct `shingles` of each paragraph's `text`, with `unit` renamed to `node`."""

    @F.arrow_udf("array<long>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        shingle_arrays = []
        for batch in iter_text_slices([pa.record_batch({"text": texts})]):
            words = Words.of(batch["text"])
            values, offsets = _hash_shingles(
                words.hashes(), words.offsets[:-1], words.offsets[1:], shingle_words
            )
            shingle_arrays.append(
                pa.ListArray.from_arrays(
                    offsets.astype(np.int32), values.view(np.int64)
                )
            )
        return pa.concat_arrays(shingle_arrays)

    return paragraphs.select(
        F.col("unit").alias("node"),
        F.array_distinct(shingles_udf("text")).alias("shingles"),
    )


def extract_window_units(segments: DataFrame, window_words: int) -> DataFrame:
    """Return every window of `window_words` words in each segment's `text`, with document-relative offsets."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = Words.of(batch["text"])
            row_indices, starts = _enumerate_windows(
                words.offsets[:-1], words.offsets[1:], window_words
            )
            windows = _build_unit_columns(
                batch, words, words.hashes(), starts, starts + window_words
            )
            yield pa.record_batch(
                windows
                | {"start": windows["start"] + batch["start"].to_numpy()[row_indices]}
            )

    return segments.select("row_key", "start", "text").mapInArrow(
        extract_windows, _UNIT_SCHEMA
    )


def _build_unit_columns(
    batch: pa.RecordBatch,
    words: Words,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict:
    """Build the `UNIT_COLUMNS` for the word ranges `[starts, ends)`."""
    row_indices, char_starts, char_lengths = words.character_spans(starts, ends)
    return {
        "row_key": batch["row_key"].take(row_indices),
        "unit": hash_ranges(hashes, starts, ends).view(np.int64),
        "start": char_starts.astype(np.int32),
        "length": char_lengths.astype(np.int32),
    }


def _find_paragraph_bounds(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word indices of each line with at least `min_words` words."""
    boundaries = np.concatenate(
        [[0], np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))]
    )
    is_paragraph = np.diff(boundaries) >= min_words
    return boundaries[:-1][is_paragraph], boundaries[1:][is_paragraph]


def _enumerate_windows(
    starts: np.ndarray, ends: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and start word index of every sliding window within the ranges `[starts, ends)`."""
    range_indices, positions = enumerate_groups(
        np.maximum(ends - starts - window_words + 1, 0)
    )
    return range_indices, starts[range_indices] + positions


def _hash_shingles(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes for all word ranges, and the offsets that delimit each range."""
    _, shingle_starts = _enumerate_windows(starts, ends, shingle_words)
    return hash_ranges(
        hashes, shingle_starts, shingle_starts + shingle_words
    ), counts_to_offsets(ends - starts - shingle_words + 1)


def _compute_minhash_bands(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, config: MatchConfig
) -> np.ndarray:
    """Return one row per paragraph, with a hash of each band of its MinHash signature."""
    num_bands, rows_per_band = config.banding
    shingles, offsets = _hash_shingles(hashes, starts, ends, config.shingle_words)
    shingles = shingles.astype(np.uint32)
    multipliers = splitmix64_mix(
        np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    band_hashes = np.zeros((num_bands, len(starts)), np.uint64)
    for i, multiplier in enumerate(multipliers):
        band_hashes[i // rows_per_band] = splitmix64_mix(
            band_hashes[i // rows_per_band]
            + np.minimum.reduceat(shingles * multiplier, offsets[:-1])
        )
    return band_hashes.T.view(np.int64)


def _find_anchored_segments(
    words: Words, hashes: np.ndarray, config: MatchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start word index, exclusive end word index and anchor hash.

    Consecutive repetitions of a short phrase share an anchor, so they form one segment regardless of length.
    """
    ngram_starts = np.arange(max(len(hashes) - config.anchor_words + 1, 0))
    anchors = hash_ranges(hashes, ngram_starts, ngram_starts + config.anchor_words)
    for step in doubling_steps(config.passage_words - config.anchor_words + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    row_indices, window_starts = _enumerate_windows(
        words.offsets[:-1], words.offsets[1:], config.passage_words
    )
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(row_indices) != 0) | (
        np.diff(anchors[window_starts]) != 0
    )
    starts = window_starts[is_boundary[:-1]]
    last_window_starts = window_starts[is_boundary[1:]]
    return starts, last_window_starts + config.passage_words, anchors[starts]
