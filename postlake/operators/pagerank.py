"""PageRank over an edge list, with the rank of dangling nodes redistributed evenly across all nodes."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postlake.operators.joins import skew_join
from postlake.storage.workspace import checkpoint, stage

EDGES_PER_SALT = 100_000


def page_rank(
    edges_df: DataFrame,
    scope_cols: list[str],
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Compute ``in_degree``, ``out_degree`` and ``rank`` for each ``node``, given distinct edges ``(src, dst)``.

    Nodes are namespaced by ``scope_cols``, and ranks sum to 1 across all scopes. The edges are mapped
    to numeric node IDs, partitioned and cached once, so each iteration shuffles only per-node values.
    Outgoing edges are salted and incoming contributions are pre-aggregated before the shuffle, so
    neither a high out-degree nor a high in-degree overloads a single task.
    """
    edges_df = stage(edges_df)
    nodes_df = stage(_assign_node_ids(edges_df, scope_cols, edges_per_salt))
    num_nodes = max(nodes_df.count(), 1)
    salted_edges_df = _build_salted_edges(edges_df, nodes_df, scope_cols).persist()

    # A node's rank is base_rank + damping * inflow. Only nodes with incoming edges have an inflow.
    base_rank = 1 / num_nodes
    inflows_df = nodes_df.selectExpr("id", "salts", "0d AS inflow").limit(0)
    for _ in range(iterations):
        sources_df = inflows_df.selectExpr(
            "id AS src", "explode(sequence(0, salts - 1)) AS salt", "inflow"
        )
        contribution = (base_rank + damping * F.zeroifnull("inflow")) / F.col(
            "out_degree"
        )
        messages_df = salted_edges_df.join(sources_df, ["src", "salt"], "left")
        new_inflows_df = messages_df.groupBy("id", "salts").agg(
            F.sum(contribution).alias("inflow")
        )
        observation = Observation()
        inflows_df = checkpoint(
            new_inflows_df.observe(observation, F.sum("inflow").alias("total"))
        )
        dangling_mass = 1 - (observation.get.get("total") or 0)
        base_rank = (1 - damping + damping * dangling_mass) / num_nodes
    salted_edges_df.unpersist()

    rank = base_rank + damping * F.zeroifnull("inflow")
    return nodes_df.join(inflows_df, "id", "left").select(
        *scope_cols, "node", "in_degree", "out_degree", rank.alias("rank")
    )


def _assign_node_ids(
    edges_df: DataFrame, scope_cols: list[str], edges_per_salt: int
) -> DataFrame:
    endpoints_df = edges_df.selectExpr(
        *scope_cols, "stack(2, src, true, dst, false) AS (node, outgoing)"
    )
    degrees_df = endpoints_df.groupBy(*scope_cols, "node").agg(
        F.expr("count_if(NOT outgoing) AS in_degree"),
        F.expr("count_if(outgoing) AS out_degree"),
    )
    return degrees_df.selectExpr(
        "*",
        "monotonically_increasing_id() AS id",
        f"int(out_degree DIV {edges_per_salt}) + 1 AS salts",
    )


def _build_salted_edges(
    edges_df: DataFrame, nodes_df: DataFrame, scope_cols: list[str]
) -> DataFrame:
    """Return each edge as its source's ID, salt and out-degree, and its destination's ID and salt count."""
    src_df = nodes_df.selectExpr(
        *scope_cols,
        "node AS src",
        "id AS sender",
        "salts AS sender_salts",
        "out_degree",
    )
    dst_df = nodes_df.selectExpr(*scope_cols, "node AS dst", "id", "salts")
    indexed_df = skew_join(
        skew_join(edges_df, src_df, [*scope_cols, "src"]), dst_df, [*scope_cols, "dst"]
    )
    return (
        indexed_df.selectExpr(
            "sender AS src",
            "pmod(hash(id), sender_salts) AS salt",
            "out_degree",
            "id",
            "salts",
        )
        .repartition("src", "salt")
        .sortWithinPartitions("src", "salt")
    )
