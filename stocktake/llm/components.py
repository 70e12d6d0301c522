"""Connected components of integer nodes using large-star/small-star (Kiveris et al., 2014).

Neither step increases the edge count, and both only aggregate a node's neighbours to their
minimum, so components of any size remain distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.frames import reduce_partitions, materialize_compacted
from stocktake.operators.common import salted_join


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's children to its minimum root."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_roots, ["root"], spread_by=["node"], how="left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and all its other roots, to its minimum root."""
    joined = salted_join(edges, _get_min_roots(edges), ["node"], spread_by=["root"])
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots, or both a root and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, has_root)"
    )
    is_violation = F.bool_or("has_root") & (F.count("*") > 1)
    members = endpoints.groupBy("member").agg(is_violation.alias("tangled"))
    return not reduce_partitions(members.filter("tangled")).count()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges from `node` to a smaller `root`.

    The minimum node of each component has no output row of its own.
    """
    step, next_step = _large_star, _small_star
    while not _is_star_forest(
        edges := materialize_compacted(edges.distinct(), "stars")
    ):
        edges, step, next_step = step(edges), next_step, step
    return edges
