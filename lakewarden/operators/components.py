"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows and path lengths shrink geometrically, so the algorithm converges in few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from lakewarden.operators.joins import is_small, salted_join
from lakewarden.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component.

    ``edges`` must have two non-null columns of the same type. Root nodes have no output row.
    """
    high = greatest(*edges.columns)
    low = least(*edges.columns)
    edges = edges.filter(high != low).select(high.alias("high"), low.alias("low"))
    edges = materialize(edges.distinct())
    # There are never more parents than edges, so one size check covers all iterations.
    use_broadcast = is_small(edges)
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges, use_broadcast)), use_broadcast)
        )
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    joined = _with_parent(edges, "low", "high", use_broadcast)
    return joined.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    joined = _with_parent(edges, "high", "low", use_broadcast)
    return joined.select(child.alias("high"), col("parent").alias("low")).distinct()


def _with_parent(
    edges: DataFrame, join_key: str, salt_col: str, use_broadcast: bool
) -> DataFrame:
    """Add ``parent``, the smallest lower neighbour of the ``join_key`` endpoint.

    When not broadcasting, the join is salted to avoid skew from high-degree nodes.
    """
    parents = edges.groupBy("high").agg(F.min("low")).toDF(join_key, "parent")
    if use_broadcast:
        return edges.join(broadcast(parents), join_key, "left")
    return salted_join(edges, parents, join_key, salt_col, how="left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    not_converged = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
