"""Count tokens in full texts using a public tokenizer.

Texts are split at boundaries that no token crosses, so a text's token count is the sum over its segments. This
bounds memory usage for very long texts. Most segments are recurring words, so segments are deduplicated within
each slice of texts and encoded only once. The Python worker returns only the counts.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import counts_to_offsets, slice_by_budget
from skyledger.llm.corpus import text_or_empty

MAX_TOKENIZER_BYTES = 128 << 20
SLICE_BYTES = 16 << 20
BATCH_BYTES = 64 << 10

# UTF-8 lead bytes of the blocks containing non-ASCII whitespace and the SentencePiece whitespace marker.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)

_PROBE_TEXTS = (
    "The cat of the house isn't in New York, by the way.",
    " a  b   c \t d\te ",
    "one.\n\ntwo:\nthree \n four\r\n\n",
    "1 22 333 4444 , . ! ? ' s 's é ü ñ 日本 語 <s> </s> <|endoftext|> x",
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each input row.

    `tokenizer_file` is a `.json` file from the tokenizers library or a SentencePiece `.model`. Relative paths
    are resolved against `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable. The file
    is only needed on the driver. No special tokens are added, truncation and padding are disabled, and special
    token strings within a text get the library's default handling.

    Null texts are treated as empty. Rows are counted independently, so null ids and duplicate rows pass
    through, and empty input gives an empty result. A span with no safe split point is encoded as one segment.
    Other columns are ignored.
    """
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", "."), tokenizer_file)
    if path.suffix not in _LOADERS:
        raise ValueError(f"{path} is none of: {', '.join(_LOADERS)}")
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    suffix = path.suffix
    broadcast_content = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(load_counter(suffix, broadcast_content.value).count(texts))

    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        token_count(text_or_empty()).alias("n_tokens"),
    )


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer and the `separators` before which its input can be safely split.

    If `adds_space` is set, the tokenizer prepends a space to each input, which replaces the space at a split point.
    """

    lengths: Callable[[list[str]], list[int]]
    separators: bytes = b""
    adds_space: bool = False

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = np.zeros(len(texts), np.int64)
        for row_slice in slice_by_budget(
            pc.binary_length(texts).to_numpy(), SLICE_BYTES
        ):
            segments, segment_offsets = self._pieces(texts[row_slice].cast(pa.string()))
            segments = segments.dictionary_encode()
            token_offsets = counts_to_offsets(
                self._piece_lengths(segments.dictionary)[segments.indices.to_numpy()]
            )
            counts[row_slice] = np.diff(token_offsets[segment_offsets])
        return counts

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before each separator that follows a visible character; return the segments and per-text offsets."""
        texts = pc.binary_join_element_wise(" " * self.adds_space, texts, "")
        offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
        data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        for separator in self.separators:
            is_boundary[1:-1] |= (
                (data[1:] == separator) & (data[:-1] > 0x20) & (data[:-1] != 0x7F)
            )
        is_boundary[2:] &= data[:-1] != _TWO_BYTE_SPACE_LEAD
        for lead_byte in _THREE_BYTE_SPACE_LEADS:
            is_boundary[3:] &= data[:-2] != lead_byte
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), texts.buffers()[2]
        )
        return segments, np.searchsorted(boundaries, offsets)

    def _piece_lengths(self, segments: pa.Array) -> np.ndarray:
        if self.adds_space:
            segments = pc.utf8_slice_codeunits(segments, 1)
        lengths = np.zeros(len(segments), np.int32)
        for batch in slice_by_budget(
            pc.binary_length(segments).to_numpy(), BATCH_BYTES
        ):
            lengths[batch] = self.lengths(segments[batch].to_pylist())
        return lengths


@lru_cache(maxsize=2)
def load_counter(suffix: str, content: bytes) -> TokenCounter:
    """Build a counter for a tokenizer file, using the finest split that preserves the probe texts' token counts.

    A tokenizer whose tokens span spaces fails this check and falls back to unsplit texts.
    """
    base_counter = TokenCounter(_LOADERS[suffix](content))
    expected = base_counter.lengths(list(_PROBE_TEXTS))
    for separators, adds_space in ((b" \n", False), (b" ", False), (b" ", True)):
        candidate = replace(base_counter, separators=separators, adds_space=adds_space)
        if candidate.count(pa.array(_PROBE_TEXTS)).tolist() == expected:
            return candidate
    return base_counter


def _load_json(content: bytes) -> Callable[[list[str]], list[int]]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: list(
        map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    )


def _load_sentencepiece(content: bytes) -> Callable[[list[str]], list[int]]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))


_LOADERS = {".json": _load_json, ".model": _load_sentencepiece}
