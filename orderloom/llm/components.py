"""Connected components via the large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from orderloom.operators.skew import lookup
from orderloom.scratch import cut_lineage


def connected_components(
    edges: DataFrame, materialise: Callable[[DataFrame], DataFrame] = cut_lineage
) -> DataFrame:
    """Given (``node``, ``root``) edges, return each ``node`` with its component's minimum as ``root``.

    The minimum node itself gets no row. The number of iterations is logarithmic in component size,
    and ``materialise`` stores each result. Neighbours are aggregated, never collected into a list.
    """
    oriented_edges = edges.select(greatest("node", "root"), least("node", "root")).toDF(
        "node", "root"
    )
    edges = materialise(oriented_edges.filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no ``node`` has multiple roots or is itself a root."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter("side = 0 AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = lookup(edges, min_roots, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other roots, to its minimum root."""
    joined = lookup(edges, _get_min_roots(edges), ["node"])
    new_edges = joined.select(explode(array("node", "root")), "least").toDF(
        "node", "root"
    )
    return new_edges.filter("node > root").distinct()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))
