"""All-pairs shortest paths in a weighted directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize, release


def find_shortest_paths(edges: DataFrame, change_cost: int = 0) -> DataFrame:
    """Find the minimum `cost` from each `src` to every other reachable `dst`, and the fewest `legs` at that cost.

    `edges` must have one row per (`src`, `dst`) pair, a positive `cost` and no self-loops. It is scanned
    once per iteration. Each transfer between edges adds `change_cost`. Each iteration extends only the
    paths improved in the previous one, by one edge, until none improves. Path length is unbounded.
    """
    next_edges = edges.selectExpr("src AS via", "dst", "cost AS edge_cost")
    paths = materialize(
        edges.selectExpr("src", "dst", "cost", "1 AS legs", "true AS improved")
    )
    while not paths.where("improved").isEmpty():
        previous_paths = paths
        candidate_paths = (
            paths.where("improved")
            .withColumnRenamed("dst", "via")
            .join(next_edges, "via")
            .where(F.col("src") != F.col("dst"))
            .withColumns(
                {
                    "cost": F.col("cost") + change_cost + F.col("edge_cost"),
                    "legs": F.col("legs") + 1,
                }
            )
            .select(*paths.columns)
        )
        # Existing paths sort before equally good candidates, so ties do not count as improvements.
        paths = materialize(
            paths.withColumn("improved", F.lit(False))
            .unionByName(candidate_paths)
            .groupBy("src", "dst")
            .agg(F.min(F.struct("cost", "legs", "improved")).alias("best"))
            .select("src", "dst", "best.*")
        )
        release(previous_paths)
    return paths.drop("improved")
