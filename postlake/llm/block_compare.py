"""Exact Jaccard comparison of the candidates' shingle sets within each block.

Each block is partitioned into chunks of bounded size, and a task compares one pair of chunks (a *tile*) at a
time using matrix multiplication. It emits one row per member rather than per pair, so a large cluster of
near-duplicates neither ends up in a single task nor produces quadratic output.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import Ragged
from postlake.operators.groups import first_per_key
from postlake.operators.joins import skew_join
from postlake.storage.workspace import stage

MAX_CHUNK_MEMBERS = 512
_MAX_CHUNK_SHINGLES = 1 << 18
_COLUMNS_PER_PRODUCT = 2048
_MEMBER_COLUMNS = ["block", "node", "digest", "size", "copies", "passive"]
_RESULT_SCHEMA = (
    "block bigint, node bigint, root bigint, settled boolean, n_links bigint"
)


def place_members(members_df: DataFrame, members_per_chunk: int) -> DataFrame:
    """Partition each ``block`` into chunks. A member is a ``node`` with its set's ``digest``, ``size`` and ``copies``.

    Blocks that contain only ``passive`` members are dropped.
    """
    return stage(
        _assign_chunks(
            members_df.withColumn("settled", F.lit(False)), members_per_chunk
        )
    )


def find_spanning_edges(
    chunked_df: DataFrame,
    shingles_df: DataFrame,
    threshold: Fraction,
    members_per_chunk: int,
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as the similar pairs of all blocks.

    ``shingles_df`` holds the ``shingles`` for each ``node`` and ``digest``. The first pass compares every member
    with the first chunk of its block. This connects most of a large cluster to its hub node, so those members need
    not be compared with each other. The second pass compares the remaining members with the whole block.
    """
    first_pass_df = stage(
        _compare_chunks(
            chunked_df.withColumn("open_chunks", F.lit(1)), shingles_df, threshold
        )
    )
    large_blocks_df = chunked_df.where("chunks > 2 AND open_chunks > 1").select(
        *_MEMBER_COLUMNS
    )
    if large_blocks_df.isEmpty():
        return first_pass_df.select("node", "root")
    settled_df = first_pass_df.groupBy("block", "node").agg(
        F.bool_or("settled").alias("settled")
    )
    second_pass_df = _compare_chunks(
        _assign_chunks(
            large_blocks_df.join(settled_df, ["block", "node"]), members_per_chunk
        ),
        shingles_df,
        threshold,
    )
    return first_pass_df.unionByName(second_pass_df).select("node", "root")


def find_edges_with_counts(
    chunked_df: DataFrame, shingles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Like ``find_spanning_edges``, plus ``n_links``, which sums per node to the ``copies`` of all similar sets."""
    return stage(
        _compare_chunks(chunked_df, shingles_df, threshold).select(
            "node", "root", "n_links"
        )
    )


def _assign_chunks(members_df: DataFrame, members_per_chunk: int) -> DataFrame:
    """Hash-partition each block into ``chunks`` so that every pair left to compare has a member in an open chunk.

    The first ``open_chunks`` chunks hold either the unsettled or the non-passive members, whichever group is smaller.
    """
    load_expr = (
        f"greatest(1d / {members_per_chunk}, least(1d, size / {_MAX_CHUNK_SHINGLES}d))"
    )
    block_loads_df = members_df.groupBy("block").agg(
        F.expr(f"sum({load_expr}) AS total"),
        F.expr(f"sum(if(settled, 0, {load_expr})) AS unsettled"),
        F.expr(f"sum(if(passive, 0, {load_expr})) AS active"),
    )
    chunk_counts_df = block_loads_df.where("least(unsettled, active) > 0").selectExpr(
        "block",
        "active < unsettled AS by_activity",
        "ceil(least(unsettled, active)) AS open_chunks",
        "if(total <= 1, 0, ceil(total - least(unsettled, active))) AS closed_chunks",
    )
    is_closed = "closed_chunks > 0 AND if(by_activity, passive, settled)"
    return skew_join(members_df, chunk_counts_df, ["block"]).selectExpr(
        *_MEMBER_COLUMNS,
        f"if({is_closed}, open_chunks + pmod(xxhash64(node), closed_chunks), pmod(xxhash64(node), open_chunks)) chunk",
        "open_chunks",
        "open_chunks + closed_chunks AS chunks",
    )


def _compare_chunks(
    chunked_df: DataFrame, shingles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare every open chunk with every chunk of its block."""
    assignment = F.struct(
        "block",
        "chunk",
        F.expr("if(chunk < open_chunks, chunks, open_chunks) AS partners"),
    )
    join_keys = ["node", "digest"]
    assignments_df = chunked_df.groupBy(*join_keys).agg(
        F.max("copies").alias("copies"), F.collect_set(assignment).alias("places")
    )
    tiles_df = (
        first_per_key(shingles_df, join_keys, join_keys)
        .join(assignments_df, join_keys)
        .selectExpr(
            "node", "copies", "shingles", "places.block AS blocks", "inline(places)"
        )
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS partner")
        .selectExpr(
            "* EXCEPT (partner, partners)",
            "least(chunk, partner) AS low",
            "greatest(chunk, partner) AS high",
        )
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(
            tile.sort_by([("chunk", "ascending"), ("node", "ascending")]), threshold
        )

    return tiles_df.groupBy("block", "low", "high").applyInArrow(
        compare, _RESULT_SCHEMA
    )


def _compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    nodes = tile["node"].to_numpy()
    chunks = tile["chunk"].to_numpy()
    block = tile["block"][0].as_py()
    shingle_sets = Ragged.from_binary(tile["shingles"].combine_chunks(), np.uint64)
    sizes = shingle_sets.lengths()
    intersection_sizes = _compute_intersection_sizes(shingle_sets)
    is_similar = (
        intersection_sizes * threshold.denominator
        >= (sizes[:, None] + sizes - intersection_sizes) * threshold.numerator
    )
    np.fill_diagonal(is_similar, False)
    roots = _find_component_roots(is_similar)

    # The hub is the highest-degree node within the first chunk, so it is the same in every tile of that chunk.
    first_chunk_size = np.count_nonzero(chunks == 0)
    hub_root = (
        roots[is_similar[:first_chunk_size, :first_chunk_size].sum(axis=1).argmax()]
        if first_chunk_size
        else -1
    )

    # Avoid double counting: count a pair only in the tile of its two chunks, in the lowest block they share.
    blocks = tile["blocks"].combine_chunks()
    blocks = Ragged(blocks.values.to_numpy(), blocks.offsets.to_numpy())
    should_count = is_similar & (
        _compute_intersection_sizes(blocks.where(blocks.values < block)) == 0
    )
    if tile["low"][0] != tile["high"][0]:
        should_count &= chunks[:, None] != chunks
    result_columns = {
        "root": nodes[roots],
        "settled": roots == hub_root,
        "n_links": should_count @ tile["copies"].to_numpy(),
    }
    return pa.table({"block": tile["block"], "node": nodes} | result_columns)


def _compute_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    row_count = len(sets.offsets) - 1
    order = np.argsort(sets.values)
    values = sets.values[order]
    rows = np.repeat(np.arange(row_count), sets.lengths())[order]
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    rows = rows[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersection_sizes = np.zeros((row_count, row_count), np.int64)
    column_count = columns[-1] + 1 if len(columns) else 0
    for start in range(0, column_count, _COLUMNS_PER_PRODUCT):
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT])
        )
        incidence = np.zeros(
            (row_count, min(_COLUMNS_PER_PRODUCT, column_count - start)), np.float32
        )
        incidence[rows[batch_slice], columns[batch_slice] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each row of an adjacency matrix, the lowest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
