"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

The iteration count grows with the logarithm of the component size rather than its diameter, and the edge
list never grows. Neighbors are aggregated with ``min`` instead of collected, so high-degree nodes are safe.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postlake.operators.joins import skew_join
from postlake.storage.workspace import stage


def connected_components(edges_df: DataFrame, scope_cols: list[str]) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(src, dst)`` with ``component``, its component's minimum node.

    Nodes are namespaced by ``scope_cols``, so the same node ID in different scopes refers to unrelated nodes.
    """
    links_df = stage(
        edges_df.where("src <> dst")
        .selectExpr(*scope_cols, "greatest(src, dst) AS high", "least(src, dst) AS low")
        .distinct()
    )
    converged = False
    while not converged:
        observation = Observation()
        rewired_df = _small_star(_large_star(links_df, scope_cols), scope_cols)
        links_df = stage(
            rewired_df.observe(observation, F.count_if("moved").alias("moved")).drop(
                "moved"
            )
        )
        converged = observation.get["moved"] == 0
    roots_df = links_df.selectExpr(
        *scope_cols, "low AS node", "low AS component"
    ).distinct()
    return links_df.selectExpr(
        *scope_cols, "high AS node", "low AS component"
    ).unionByName(roots_df)


def _with_parent(
    links_df: DataFrame, scope_cols: list[str], endpoint_col: str
) -> DataFrame:
    """Add ``parent``: the minimum smaller neighbor of the node in ``endpoint_col``, or null if there is none."""
    parents_df = links_df.groupBy(*scope_cols, F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("parent")
    )
    return skew_join(links_df, parents_df, [*scope_cols, endpoint_col], "left")


def _large_star(links_df: DataFrame, scope_cols: list[str]) -> DataFrame:
    """Reconnect each node's larger neighbors to its parent."""
    return _with_parent(links_df, scope_cols, "low").selectExpr(
        *scope_cols,
        "high",
        "coalesce(parent, low) AS low",
        "parent IS NOT NULL AS moved"
    )


def _small_star(links_df: DataFrame, scope_cols: list[str]) -> DataFrame:
    """Reconnect each node's smaller neighbors to its parent, keeping the node's own edge to the parent."""
    rewired_df = _with_parent(links_df, scope_cols, "high").selectExpr(
        *scope_cols,
        "if(low = parent, high, low) AS high",
        "parent AS low",
        "moved OR low <> parent AS moved"
    )
    return rewired_df.groupBy(*scope_cols, "high", "low").agg(
        F.bool_or("moved").alias("moved")
    )
