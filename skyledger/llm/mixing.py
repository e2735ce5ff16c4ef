"""Mix data sources to target weights and output shards of fixed-length blocks.

Each source's documents are shuffled, concatenated and split into blocks. For each output shard, the number
of slots per source is sampled from a multinomial distribution. A source's n-th slot is mapped to a block through
a pseudorandom permutation that is computed on the fly, and the blocks are joined to the slots by index.
Tokens are words delimited by ASCII whitespace.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import floor_divide
from skyledger.llm.arrays import enumerate_groups, splitmix64_mix
from skyledger.llm.corpus import WORD_PATTERN, row_key, text_or_empty
from skyledger.llm.expressions import let
from skyledger.operators.joins import null_safe_join
from skyledger.operators.sequences import Sequences
from skyledger.sources.scratch import materialize

MAX_SOURCES = 100_000
SHARDS_PER_TASK = 64

_WORD_AND_SPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"
_FEISTEL_ROUNDS = 4

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class Mixture:
    """A mixing plan: each document's offset within its source (`placed`) and each slot's block (`slots`)."""

    docs: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `source`, `size`, `source_size`, source `target` and words `taken`."""
        chunks = self.placed.where(F.col("size") > 0).withColumn(
            "block", F.explode(self._blocks_touched())
        )
        words_taken = (
            self._in_slots(chunks)
            .groupBy("row_number")
            .agg(F.sum("n_words").alias("taken"))
        )
        return self.placed.join(words_taken, "row_number", "left").select(
            "row_key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Return one block per `shard` and `slot`, with its `source`, `epoch`, `n_words`, `doc_ids` and `text`.

        Whitespace within a document is preserved, and documents are separated by a blank line.
        """

        def split_into_chunks(words: Column) -> Column:
            def build_chunk(block: Column) -> Column:
                start = F.greatest(block * self.block_words - F.col("offset"), F.lit(0))
                length = (block + 1) * self.block_words - F.col("offset") - start
                text = F.array_join(
                    F.slice(words, start.cast("int") + 1, length.cast("int")), ""
                )
                return F.struct(block.alias("block"), text.alias("text"))

            return F.transform(self._blocks_touched(), build_chunk)

        chunks = (
            self.placed.where(F.col("size") > 0)
            .join(self._texts(), "row_key")
            .select(
                "row_key.doc_id",
                "source",
                "source_number",
                "offset",
                "size",
                F.inline(let(_extract_words(), split_into_chunks)),
            )
        )
        truncated_text = F.array_join(
            F.slice(_extract_words(), 1, F.col("n_words").cast("int")), ""
        )
        text = F.when(F.col("length") < self.block_words, truncated_text).otherwise(
            F.col("text")
        )
        return (
            self._in_slots(chunks)
            .groupBy(
                "source_number", "block", "shard", "slot", "source", "epoch", "length"
            )
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("offset", "doc_id", text.alias("text")))
                ).alias("pieces")
            )
            .select(
                "shard",
                "slot",
                "source",
                "epoch",
                F.col("length").alias("n_words"),
                F.col("pieces.doc_id").alias("doc_ids"),
                F.array_join("pieces.text", "\n\n").alias("text"),
            )
        )

    def write(self, path: str) -> None:
        """Write the blocks to a new Parquet directory, partitioned by shard and sorted by slot."""
        sorted_blocks = (
            self.blocks().repartition("shard").sortWithinPartitions("shard", "slot")
        )
        sorted_blocks.write.partitionBy("shard").parquet(path)

    def _texts(self) -> DataFrame:
        """Return one text per `row_key`, materialized if there were duplicates so a join can split a skewed key."""
        texts = self.docs.select(row_key(), "text")
        duplicate_keys = (
            self.placed.groupBy("row_key").count().where(F.col("count") > 1)
        )
        return (
            texts
            if duplicate_keys.isEmpty()
            else materialize(texts.dropDuplicates(["row_key"]))
        )

    def _blocks_touched(self) -> Column:
        first_word = F.col("offset")
        last_word = F.col("offset") + F.col("size") - 1
        return F.sequence(
            floor_divide(first_word, self.block_words),
            floor_divide(last_word, self.block_words),
        )

    def _in_slots(self, chunks: DataFrame) -> DataFrame:
        """Join document chunks to the slots that use them, adding the number of words used as `n_words`."""
        block_start = F.col("block") * self.block_words
        end = F.least(F.col("offset") + F.col("size"), block_start + F.col("length"))
        return (
            chunks.join(self.slots, ["source_number", "block"])
            .withColumn("n_words", end - F.greatest("offset", block_start))
            .where(F.col("n_words") > 0)
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    corpus_fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> Mixture:
    """Sample from each `source` by weight to build a mixture with `corpus_fraction` of the corpus's word count.

    `weights` maps sources to weights, or is a function that builds that mapping from the sources sorted by code
    point, null last. Sources without a weight are excluded. Each source is capped at `max_epochs` epochs, and any
    shortfall is redistributed to the others by weight. Each source contributes exactly its target, rounded to a
    whole word, so its final block and the last block sampled from it may be partial. The result depends on
    the rows and the `seed`, but not on row order or partitioning.

    A null source is treated as a regular source. Null or empty texts have size 0 and appear in no block; long
    texts span multiple blocks. Rows with null ids and duplicate rows each count as a separate document. Empty input
    yields an empty mixture. Other columns are ignored. Raises `ValueError` for more than `MAX_SOURCES` sources.
    """
    doc_sizes = docs.select(
        row_key(),
        "source",
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    shuffled = Sequences.of(
        doc_sizes.withColumns(
            {
                "draw": F.xxhash64(F.lit(seed), "row_key"),
                "row_number": F.monotonically_increasing_id(),
            }
        ),
        ["source"],
        ["draw", "row_number"],
        hot_key_rows=0,
    )
    sizes = _collect_source_sizes(shuffled.rows)
    targets = compute_capped_targets(
        sizes,
        weights(list(sizes)) if callable(weights) else weights,
        corpus_fraction,
        max_epochs,
    )
    spark = docs.sparkSession
    sources = spark.createDataFrame(
        [
            (source, index, size, float(targets[source]))
            for index, (source, size) in enumerate(sizes.items())
        ],
        "source string, source_number long, source_size long, target double",
    )
    offsets = shuffled.with_total_before("offset", F.col("size")).rows.drop("draw")
    schedule = BlockSchedule(
        np.array(list(sizes.values()), np.int64),
        np.array([round(targets[source]) for source in sizes], np.int64),
        block_words,
        shard_blocks,
        seed,
    )
    doc_positions = materialize(
        null_safe_join(offsets, F.broadcast(sources), ["source"])
    )
    return Mixture(docs, doc_positions, materialize(schedule.slots(spark)), block_words)


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Weights,
    corpus_fraction: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate `corpus_fraction` of all words by weight, capping each source at `max_epochs` times its size."""
    if corpus_fraction < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the share and the weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(corpus_fraction) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            remaining_words * active_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


@dataclass(frozen=True)
class BlockSchedule:
    """Assignment of source blocks to output slots, given each source's size and target in words.

    Each task plans up to `SHARDS_PER_TASK` shards from its own proportional range of every source's draws,
    so tasks are independent and retries are deterministic.
    """

    sizes: np.ndarray
    targets: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def epoch_draws(self) -> np.ndarray:
        """The number of blocks in one epoch of each source."""
        return -(-self.sizes // self.block_words)

    @property
    def draws(self) -> np.ndarray:
        """The number of slots that each source fills."""
        epochs, remainder = np.divmod(self.targets, np.maximum(self.sizes, 1))
        return epochs * self.epoch_draws + -(-remainder // self.block_words)

    @property
    def shards(self) -> int:
        """The number of shards, each with up to roughly `shard_blocks` slots."""
        return math.ceil(self.draws.sum() / self.shard_blocks)

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return the `source_number`, `epoch`, `block` and `length` to read for each `shard` and `slot`."""

        def plan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start_shard in batch["id"].to_pylist():
                    yield from self.plan_shards(
                        start_shard, min(start_shard + SHARDS_PER_TASK, self.shards)
                    )

        num_tasks = max(1, math.ceil(self.shards / SHARDS_PER_TASK))
        return spark.range(0, self.shards, SHARDS_PER_TASK, num_tasks).mapInArrow(
            plan_partition,
            "shard long, slot long, source_number long, epoch long, block long, length long",
        )

    def plan_shards(self, start_shard: int, end_shard: int) -> Iterator[pa.RecordBatch]:
        """Yield the slot assignments for each shard in `[start_shard, end_shard)`."""
        draw_offsets, draw_ends = (
            self.draws * shard // self.shards for shard in (start_shard, end_shard)
        )
        for shard in range(start_shard, end_shard):
            rng = np.random.default_rng([self.seed, shard])
            remaining_draws = draw_ends - draw_offsets
            counts = _sample_capped_multinomial(
                rng, -(-remaining_draws.sum() // (end_shard - shard)), remaining_draws
            )
            sources, positions = enumerate_groups(counts)
            order = rng.permutation(len(sources))
            yield self._shard(
                shard, sources[order], (draw_offsets[sources] + positions)[order]
            )
            draw_offsets = draw_offsets + counts

    def _shard(
        self, shard: int, sources: np.ndarray, draws: np.ndarray
    ) -> pa.RecordBatch:
        """Map a shard's draws to blocks. Each epoch reshuffles the full blocks and reads any partial block last."""
        epochs, positions = np.divmod(draws, self.epoch_draws[sources])
        sizes = self.sizes[sources]
        full_blocks = self.sizes[sources] // self.block_words
        keys = splitmix64_mix(
            splitmix64_mix((sources * (1 << 32) + epochs).astype(np.uint64))
            + np.uint64(self.seed)
        )
        blocks = positions.copy()
        is_full = positions < full_blocks
        blocks[is_full] = permute(
            positions[is_full], full_blocks[is_full], keys[is_full]
        )
        remaining_words = (
            np.minimum(self.targets[sources] - epochs * sizes, sizes)
            - positions * self.block_words
        )
        return pa.record_batch(
            {
                "shard": np.full(len(sources), shard),
                "slot": np.arange(len(sources)),
                "source_number": sources,
                "epoch": epochs,
                "block": blocks,
                "length": np.minimum(remaining_words, self.block_words),
            }
        )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `[0, size)` determined by its key.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        high = permuted[pending] >> bits
        low = permuted[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            high, low = low, high ^ (
                splitmix64_mix(
                    low + splitmix64_mix(keys[pending] + np.uint64(round_index))
                )
                & mask
            )
        permuted[pending] = (high << bits) | low
        pending = pending[permuted[pending].astype(np.int64) >= sizes[pending]]
    return permuted.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, capacities: np.ndarray
) -> np.ndarray:
    """Sample `num_slots` slots in proportion to `capacities`, resampling any that exceed a source's capacity."""
    counts = np.zeros_like(capacities)
    while unassigned_slots := num_slots - counts.sum():
        remaining = capacities - counts
        counts += np.minimum(
            rng.multinomial(unassigned_slots, remaining / remaining.sum()), remaining
        )
    return counts


def _collect_source_sizes(rows: DataFrame) -> dict[Source, int]:
    sizes = (
        rows.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(sizes)


def _extract_words() -> Column:
    return F.regexp_extract_all("text", F.lit(_WORD_AND_SPACE_PATTERN), 0)
