"""Near-duplicate detection using SimHash fingerprints and exact Hamming distance.

Fingerprints are deduplicated first, so identical ones are processed only once. The distinct fingerprints are
bucketed into tiles by the popcounts of their four 16-bit quarters. The L1 distance between these popcounts is a
lower bound on the Hamming distance, so only tiles whose popcounts are within the radius are compared. This prunes
every tile pair that a single 64-bit popcount would, and about 96% of all pairs instead of 53%.

The remaining comparisons are still quadratic in corpus size. A large corpus is therefore first split into overlapping
slices, such that any two near fingerprints share one, and tiles are compared within slices. Results are unaffected.
"""

import math
from collections.abc import Iterator
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import build_spanning_forest
from skyledger.llm.corpus import wrap_with_row_key, row_key, text_or_empty
from skyledger.llm.salting import salted_join
from skyledger.operators.components import label_components
from skyledger.sources.scratch import materialize, release

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 50_000
LINKS_AT_ONCE = 500_000
SLICE_FINGERPRINTS = 500_000

_QUARTERS = range(4)
_COUNT_BASE = 64


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of non-null text as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of `shingle_words` consecutive words is
    joined by spaces and hashed with XXH64; shorter text forms a single shingle. A bit is set if it is set in
    more than half of the hashes, so a tie gives 0, and text without words has the fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(text.cast("binary"))


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, `component_id` and `row_key`, plus its component's `first_row`.

    Fingerprints within Hamming distance `radius` share an edge, and `component_id` is the minimum `doc_id` in the
    connected component. No match is missed; `tile_size` only controls how many fingerprints are compared at once.

    Null text is treated as empty. Rows with a null id are clustered normally, and `component_id` is null only if
    every id in the component is null. Rows that share an id are matched on text alone, and duplicate rows are
    preserved in the result. Text is never truncated, and empty input gives an empty result.
    Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            row_key(), fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    null_ids_last = F.struct(F.col("row_key.doc_id").isNull(), "row_key")
    first = F.min(null_ids_last).alias("first")
    count = F.count("*").alias("count")
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(first, count)
    )
    tiles = materialize(_build_tiles(_explode_slices(nodes, radius), tile_size))
    components = materialize(label_components(nodes, _build_edges(tiles, radius)))
    first_rows = materialize(
        components.groupBy("component").agg(
            F.min("first")["row_key"].alias("first_row"), count
        )
    )
    members = components.select(
        F.col("node").alias("fingerprint"), "count", "component"
    )
    groups = materialize(
        salted_join(members, first_rows, ["component"]).drop("component")
    )
    release(nodes, tiles, components, first_rows)
    return salted_join(fingerprints, groups, ["fingerprint"]).select(
        "row_key.doc_id",
        "fingerprint",
        F.col("first_row.doc_id").alias("component_id"),
        "row_key",
        "first_row",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row per `simhash_groups` component: the one with the minimum `doc_id`.

    Ties are broken by the text hash and then the row hash. All columns are preserved.
    """
    groups = simhash_groups(docs, shingle_words, radius)
    keys_to_drop = materialize(
        groups.where(F.col("row_key") != F.col("first_row"))
        .select("row_key")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("tie_break"))
    return (
        wrap_with_row_key(docs)
        .withColumn(
            "tie_break", F.xxhash64(F.col("row").dropFields("text").cast("string"))
        )
        .withColumn("copy", row_number)
        .where(F.col("copy") == 1)
        .join(keys_to_drop, "row_key", "anti")
        .select("row.*")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(
        2 * bit_counts > len(words) - width + 1, bitorder="little"
    ).tobytes()


def _explode_slices(nodes: DataFrame, radius: int) -> DataFrame:
    """Return one row per fingerprint and `slice` it belongs to.

    Near fingerprints match on at least one of `radius` + 1 disjoint bit bands, so each band is hashed to
    its own set of slices. A single slice is used unless slicing saves more comparisons than it duplicates.
    """
    num_slices = math.ceil(nodes.count() / SLICE_FINGERPRINTS)
    num_bands = radius + 1
    if num_slices <= num_bands:
        return nodes.select("node", F.lit(0).alias("slice"))
    masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    band_bits = [
        F.col("node").bitwiseAND(int(np.uint64(mask).astype(np.int64)))
        for mask in masks
    ]
    slice_ids = [
        band * num_slices + F.pmod(F.xxhash64(bits), F.lit(num_slices))
        for band, bits in enumerate(band_bits)
    ]
    return nodes.select("node", F.explode(F.array(*slice_ids)).alias("slice"))


def _build_tiles(sliced: DataFrame, tile_size: int) -> DataFrame:
    """Group fingerprints into arrays of up to about `tile_size`. `counts` packs their four popcounts as digits.

    The slice id is packed above those digits, so tiles in different slices never match at any radius.
    """
    popcount_key = F.col("slice").cast("long") * _COUNT_BASE ** (
        len(_QUARTERS) + 1
    ) + sum(
        F.bit_count(F.shiftrightunsigned("node", 16 * quarter).bitwiseAND(0xFFFF))
        * _COUNT_BASE**quarter
        for quarter in _QUARTERS
    )
    keyed_nodes = sliced.select("node", popcount_key.alias("counts"))
    tile_counts = materialize(
        keyed_nodes.groupBy("counts").agg(
            F.ceil(F.count("*") / tile_size).alias("tiles")
        )
    )
    return (
        keyed_nodes.join(tile_counts, "counts")
        .groupBy(
            F.struct(
                "counts", F.pmod(F.xxhash64("node"), F.col("tiles")).alias("number")
            ).alias("tile")
        )
        .agg(F.collect_list("node").alias("fingerprints"))
    )


def _find_candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return each unordered (`left`, `right`) tile pair whose popcounts are within L1 distance `radius`."""
    delta_range = range(-min(radius, 16), min(radius, 16) + 1)
    steps = [
        sum(delta * _COUNT_BASE**quarter for quarter, delta in enumerate(deltas))
        for deltas in product(delta_range, repeat=len(_QUARTERS))
        if sum(map(abs, deltas)) <= radius
    ]
    return (
        tiles.select(
            F.col("tile").alias("left"),
            F.explode(F.lit([step for step in steps if step >= 0])).alias("step"),
        )
        .join(
            tiles.select(F.col("tile").alias("right")),
            F.col("left.counts") + F.col("step") == F.col("right.counts"),
        )
        .where(F.col("left") <= F.col("right"))
        .select("left", "right")
    )


def _build_edges(tiles: DataFrame, radius: int) -> DataFrame:
    """Build (`src`, `dst`) edges that give the same connected components as all pairs within `radius`."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer, num_buffered = [], 0
        for batch in batches:
            for left, right in zip(
                _to_numpy_arrays(batch["lefts"]), _to_numpy_arrays(batch["rights"])
            ):
                within_radius = np.bitwise_count(left[:, None] ^ right) <= radius
                if within_radius.any():
                    rows, columns = np.nonzero(within_radius)
                    edge_buffer.append(np.stack([left[rows], right[columns]]))
                    num_buffered += len(rows)
                if num_buffered >= LINKS_AT_ONCE:
                    yield build_spanning_forest(*np.hstack(edge_buffer).view(np.int64))
                    edge_buffer, num_buffered = [], 0
        if edge_buffer:
            yield build_spanning_forest(*np.hstack(edge_buffer).view(np.int64))

    return (
        _find_candidate_tile_pairs(tiles, radius)
        .join(tiles.toDF("left", "lefts"), "left")
        .join(tiles.toDF("right", "rights"), "right")
        .select("lefts", "rights")
        .mapInArrow(compare_tiles, "src long, dst long")
    )


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    offsets = lists.offsets.to_numpy()
    return np.split(
        lists.flatten().to_numpy().view(np.uint64), offsets[1:-1] - offsets[0]
    )
