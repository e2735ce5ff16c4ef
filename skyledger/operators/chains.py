"""Resolution of parent-link chains to their root nodes by pointer jumping."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize

REGION_LINKS = 2_000_000


def trace_to_roots(links: DataFrame) -> DataFrame:
    """Return the `root` and the number of `steps` to it for each `node` with a `parent`.

    Each node must have at most one parent, and there must be no cycles. Each iteration points a node
    at its ancestor's ancestor, so a chain of n links needs about log2(n) iterations. Resolved nodes
    are only used for lookups afterwards and are not materialized again.
    """
    pending = materialize(_init_pointers(links))
    return _jump_to_roots(pending, pending.limit(0))


def trace_by_region(links: DataFrame) -> DataFrame:
    """Resolve roots like `trace_to_roots`, given each node's `region` and whether its parent is `outside` it.

    Chains within a region are resolved in one task. Only cross-region chains and regions with more than
    `REGION_LINKS` links need distributed pointer jumping. `links` is read more than once.
    """

    def resolve_region(region: pa.Table) -> pa.Table:
        parent_idx = (
            pc.index_in(region["parent"], value_set=region["node"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        ancestor_idx = np.where(parent_idx < 0, np.arange(len(region)), parent_idx)
        steps = (parent_idx >= 0).astype(np.int64)
        while (ancestor_idx != ancestor_idx[ancestor_idx]).any():
            ancestor_idx, steps = (
                ancestor_idx[ancestor_idx],
                steps + steps[ancestor_idx],
            )
        root = region["parent"].take(ancestor_idx)
        done = pc.invert(region["outside"].take(ancestor_idx))
        return pa.table(
            {"node": region["node"], "root": root, "steps": steps + 1, "done": done}
        )

    links = links.select("region", "node", "parent", "outside")
    hot_regions = materialize(
        links.groupBy("region").count().where(F.col("count") > REGION_LINKS)
    )
    hot_pointers = _init_pointers(links.join(hot_regions, "region", "semi"))
    small_region_links = links.join(hot_regions, "region", "anti")
    local_pointers = small_region_links.groupBy("region").applyInArrow(
        resolve_region, hot_pointers.schema.toNullable()
    )
    pointers = materialize(local_pointers.unionByName(hot_pointers))
    pending = pointers.where(~F.col("done"))
    resolved = pointers.where("done")
    resolved_ancestors = materialize(
        resolved.join(
            materialize(pending.selectExpr("root AS node").distinct()), "node", "semi"
        )
    )
    return resolved.drop("done").unionByName(
        _jump_to_roots(pending, resolved_ancestors)
    )


def _init_pointers(links: DataFrame) -> DataFrame:
    return links.selectExpr("node", "parent AS root", "1L AS steps", "false AS done")


def _jump_to_roots(pending: DataFrame, resolved_ancestors: DataFrame) -> DataFrame:
    """Resolve `pending` nodes to their roots. `resolved_ancestors` holds the already resolved nodes they point to."""
    points_to_root = F.col("root_of_root").isNull()
    resolved = pending.limit(0)
    while not pending.isEmpty():
        pointers = pending.unionByName(resolved).unionByName(resolved_ancestors)
        ancestors = pointers.toDF(
            "root", "root_of_root", "further_steps", "ancestor_done"
        )
        updated = materialize(
            pending.join(ancestors, "root", "left").select(
                "node",
                F.coalesce("root_of_root", "root").alias("root"),
                (F.col("steps") + F.coalesce("further_steps", F.lit(0))).alias("steps"),
                (points_to_root | F.col("ancestor_done")).alias("done"),
            )
        )
        pending = updated.where(~F.col("done"))
        resolved = resolved.unionByName(updated.where("done"))
    return resolved.drop("done")
