"""Distributed connected components using alternating large-star and small-star steps.

Each step reconnects some of a node's neighbours to the minimum node in its neighbourhood (Kiveris
et al., 2014). The number of iterations is roughly logarithmic in component size. A node's edges
never have to fit in a single task, so node degree is unbounded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from ratecraft.llm.frames import with_group_totals
from ratecraft.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, return each ``node`` with the minimum node of its
    component as ``other``. The minimum nodes themselves have no output row.
    """
    node = col("node")
    other = col("other")
    min_neighbour = col("least")
    oriented = edges.select(greatest(node, other), least(node, other)).toDF(
        "node", "other"
    )
    edges = materialize(oriented.filter(node != other).distinct())
    while not _is_star_forest(edges):
        neighbours = with_group_totals(
            _symmetrize_edges(edges), "node", "other", least=(F.min, other)
        )
        reconnected = neighbours.filter(other > node).select(
            other, least(min_neighbour, node)
        )
        large_star = materialize(reconnected.toDF("node", "other"))
        with_min = with_group_totals(large_star, "node", "other", least=(F.min, other))
        src = when(other == min_neighbour, node).otherwise(other)
        small_star = materialize(
            with_min.select(src.alias("node"), min_neighbour.alias("other")).distinct()
        )
        release(edges, large_star)
        edges = small_star
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reverse_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    is_unconverged = (F.min("other") < col("node")) & (count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.filter("unsettled").count() == 0
