"""Verify hash bucket members by exact Jaccard similarity without enumerating all pairs.

Each member is first compared with its bucket's leader, the smallest node id. Matching members are connected
through the leader, so a large cluster of near-duplicates costs one comparison per member. Only unmatched members
are then compared with the rest of their bucket, in tiles of bounded size. Connectivity is preserved and bucket
sizes are not capped.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import build_spanning_forest
from skyledger.llm.expressions import indices
from skyledger.llm.salting import salted_join
from skyledger.sources.scratch import materialize, release

SHINGLE_BATCH_SIZE = 4096


def build_verified_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: float, tile_size: int = 512
) -> DataFrame:
    """Return (`src`, `dst`) edges with the same connected components as all similar pairs within each bucket.

    `members` has one row per `bucket` and `node`. `shingle_sets` holds each node's distinct `shingles`.
    """
    leaders = materialize(
        members.groupBy("bucket").agg(
            F.min("node").alias("leader"), F.count("*").alias("count")
        )
    )
    non_leaders = materialize(
        salted_join(members, leaders, ["bucket"]).where(
            F.col("node") != F.col("leader")
        )
    )
    pairs = non_leaders.select("leader", "node").distinct().join(shingle_sets, "node")
    max_bucket_sizes = leaders.groupBy("leader").agg(F.max("count").alias("count"))
    intersection_size = F.size(F.array_intersect("shingles", "leader_shingles"))
    leader_matches = materialize(
        salted_join(
            pairs,
            shingle_sets.toDF("leader", "leader_shingles"),
            ["leader"],
            counts=max_bucket_sizes,
        )
        .where(
            intersection_size
            / (F.size("shingles") + F.size("leader_shingles") - intersection_size)
            >= threshold
        )
        .select("leader", "node", F.lit(True).alias("matches"))
    )
    flagged_members = materialize(
        non_leaders.join(leader_matches, ["leader", "node"], "left").select(
            "bucket", "node", F.isnull("matches").alias("stray")
        )
    )
    unmatched_edges = _build_unmatched_edges(
        flagged_members, shingle_sets, threshold, tile_size
    )
    edges = materialize(
        leader_matches.selectExpr("leader AS src", "node AS dst")
        .union(unmatched_edges)
        .distinct()
    )
    release(leaders, non_leaders, leader_matches, flagged_members)
    return edges


def _build_unmatched_edges(
    flagged_members: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Compare each bucket's unmatched members (rows) with all its non-leader members (columns), tile by tile."""
    tile_grids = materialize(
        flagged_members.groupBy("bucket")
        .agg(F.count_if("stray").alias("strays"), F.count("*").alias("count"))
        .where((F.col("strays") > 0) & (F.col("count") > 1))
        .select(
            "bucket",
            "count",
            F.ceil(F.col("strays") / tile_size).cast("int").alias("rows"),
            F.ceil(F.col("count") / tile_size).cast("int").alias("columns"),
        )
    )
    tile_row, tile_column = (
        F.pmod(F.hash("node"), F.col(name)) for name in ("rows", "columns")
    )
    left_tiles = F.transform(
        indices(F.col("columns")),
        lambda column: F.struct(tile_row, column, F.lit(True)),
    )
    right_tiles = F.transform(
        indices(F.col("rows")), lambda row: F.struct(row, tile_column, F.lit(False))
    )
    tiles_type = "array<struct<row: int, column: int, as_stray: boolean>>"

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _build_tile_edges(
            tile.filter(tile["as_stray"]),
            tile.filter(pc.invert(tile["as_stray"])),
            threshold,
        )

    return (
        salted_join(flagged_members, tile_grids, ["bucket"])
        .join(shingle_sets, "node")
        .select(
            "bucket",
            "node",
            "shingles",
            F.inline(
                F.concat(
                    F.filter(left_tiles.cast(tiles_type), lambda _: F.col("stray")),
                    right_tiles.cast(tiles_type),
                )
            ),
        )
        .groupBy("bucket", "row", "column")
        .applyInArrow(compare_tile, "src long, dst long")
    )


def _build_tile_edges(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    """Connect similar pairs with at most one edge per node, using incidence matrix products for intersections."""
    sides = (left, right)
    sizes = [pc.list_value_length(side["shingles"]).to_numpy() for side in sides]
    shingles = [pc.list_flatten(side["shingles"]) for side in sides]
    shared_shingles = pc.unique(
        shingles[0].filter(pc.is_in(shingles[0], shingles[1].combine_chunks()))
    )
    row_ids_by_side = [np.repeat(np.arange(len(size)), size) for size in sizes]
    shingle_ids_by_side = [
        pc.index_in(side, shared_shingles).fill_null(-1).to_numpy() for side in shingles
    ]

    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_shingles), SHINGLE_BATCH_SIZE):
        width = min(SHINGLE_BATCH_SIZE, len(shared_shingles) - start)
        incidence = [np.zeros((len(side), width), np.float32) for side in sides]
        for matrix, row_ids, shingle_ids in zip(
            incidence, row_ids_by_side, shingle_ids_by_side
        ):
            in_batch = (start <= shingle_ids) & (shingle_ids < start + width)
            matrix[row_ids[in_batch], shingle_ids[in_batch] - start] = 1
        intersection_sizes += incidence[0] @ incidence[1].T

    rows, columns = np.nonzero(
        intersection_sizes / (sizes[0][:, None] + sizes[1] - intersection_sizes)
        >= threshold
    )
    return pa.table(
        build_spanning_forest(
            left["node"].to_numpy()[rows], right["node"].to_numpy()[columns]
        )
    )
