"""Vectorised word tokenization and 64-bit hashing for batches of texts.

A word is a case-insensitive sequence of ASCII letters, digits and non-ASCII characters other than common
punctuation. In scripts written without spaces, a whole clause therefore counts as one word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    enumerate_groups,
    concat_utf8_bytes,
    counts_to_offsets,
    splitmix64_mix,
)

# UTF-8 prefixes of Latin-1 symbols, general punctuation and CJK punctuation. Each is followed by one more byte.
PUNCTUATION_PREFIXES = (b"\xc2", b"\xe2\x80", b"\xe3\x80")

_WORD_BYTE_LOOKUP = bytes(code > 127 or chr(code).isalnum() for code in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of concatenated texts.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte `text_starts[t]`, and its word indices
    run from `offsets[t]` to `offsets[t + 1]` (exclusive). A null text has no words.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase `texts`, which preserves their character counts, and find the word boundaries."""
        data, text_starts = concat_utf8_bytes(pc.utf8_lower(texts))
        padded = data.tobytes() + bytes(8)
        data = np.frombuffer(padded, np.uint8)
        in_word = np.frombuffer(padded.translate(_WORD_BYTE_LOOKUP), bool).copy()
        for prefix in PUNCTUATION_PREFIXES:
            positions = np.flatnonzero(data == prefix[0])
            positions = positions[data[positions + len(prefix) - 1] == prefix[-1]]
            in_word[positions[:, None] + np.arange(len(prefix) + 1)] = False
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each full word."""
        lengths = self.ends - self.starts
        sums = self._bytes_at(self.starts, np.minimum(lengths, 8))
        if len(long_words := np.flatnonzero(lengths > 8)):
            extra_chunk_counts = (lengths[long_words] - 1) // 8
            word_idx, chunk_idx = enumerate_groups(extra_chunk_counts)
            starts = self.starts[long_words[word_idx]] + 8 * (chunk_idx + 1)
            chunks = self._bytes_at(
                starts, np.minimum(self.ends[long_words[word_idx]] - starts, 8)
            )
            sums[long_words] += np.add.reduceat(
                splitmix64_mix(chunks + chunk_idx.astype(np.uint64) * _HASH_MULTIPLIER),
                counts_to_offsets(extra_chunk_counts)[:-1],
            )
        return splitmix64_mix(sums)

    def stem_hashes(self, stem_bytes: int) -> np.ndarray:
        """Hash the first `stem_bytes` bytes (at most 8) of each word, so that inflected forms share a hash."""
        return splitmix64_mix(
            self._bytes_at(self.starts, np.minimum(self.ends - self.starts, stem_bytes))
            + _HASH_MULTIPLIER
        )

    def character_spans(
        self, start_idx: np.ndarray, end_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, and the start and length in code points, of each word range `[start_idx, end_idx)`.

        Each span includes punctuation attached to either end, and trailing whitespace.
        """
        text_idx = np.searchsorted(self.offsets, start_idx, side="right") - 1
        is_visible = self.data > 0x20
        after_space = np.concatenate(
            [
                [0],
                np.flatnonzero(is_visible[1:] & ~is_visible[:-1]) + 1,
                [len(self.data)],
            ]
        )
        starts = after_space[
            np.searchsorted(after_space, self.starts[start_idx], side="right") - 1
        ]
        starts = np.maximum(starts, np.concatenate([[0], self.ends])[start_idx])
        stops = after_space[np.searchsorted(after_space, self.ends[end_idx - 1])]
        stops = np.min(
            [
                stops,
                np.append(self.starts, len(self.data))[end_idx],
                self.text_starts[text_idx + 1] - 1,
            ],
            axis=0,
        )

        positions = np.stack([self.text_starts[text_idx], starts, stops])
        text_starts, starts, stops = positions - np.searchsorted(
            np.flatnonzero((self.data & 0xC0) == 0x80), positions
        )
        return text_idx, starts - text_starts, stops - starts

    def _bytes_at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_windows[starts] & _LOW_BYTE_MASKS[lengths]


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a rolling hash of each range `hashes[start:end]`. Equal sequences hash equally at any position."""
    powers = np.cumprod(np.full(len(hashes) + 1, _HASH_MULTIPLIER))
    inverse_powers = np.cumprod(
        np.full(len(hashes), np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64)))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(hashes * inverse_powers)]
    )
    return splitmix64_mix((prefix_sums[ends] - prefix_sums[starts]) * powers[ends])
