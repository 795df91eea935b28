"""Size-aware overlap join for finding sets that share ``overlap`` elements (Deng, Tao and Li, SIGMOD 2018).

Small sets enumerate their subsets of that size and are joined on equal subsets. Large sets would have too
many subsets, so they scan each element's posting list and count their co-occurrences with every other set.
The size boundary between small and large is chosen to minimize the total estimated cost.

Only light (short) posting lists are expanded into pairs. The members of a heavy list are emitted as a *block*,
identified by its smallest node id, so the many lists of a near-duplicate cluster collapse into a few blocks.
A set that appears in only a few heavy lists is excluded from them, because its light lists must find its matches.

Positional filtering uses an element's position to bound the remaining overlap (Xiao, Wang, Lin and Yu, WWW 2008).
A member with too few remaining elements to match a set of its own size is *passive*: it can only be the larger set
of a pair, so passive members are never compared with each other. This prunes pairs of pages that only share a template.
"""

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.operators.joins import skew_join
from postlake.storage.workspace import stage

LIGHT_LIST = 16

# Costs are measured in posting list scan steps. A scanned entry is shuffled once, and a subset twice.
_SHUFFLE_COST = 8
_COMPARISON_COST = 1 / 8
_SIZE_CLASSES_PER_DOUBLING = 4


def build_candidate_blocks(
    sets: DataFrame, overlap: int, threshold: Fraction, boundary: int | None = None
) -> DataFrame:
    """Return ``block``, ``node`` and ``passive`` rows where every similar pair shares a block with at least one side active.

    ``sets`` must have the columns ``node``, ``size``, ``slack``, ``elements`` (the array to compare) and ``positions``
    (each element's position in the set under a global ordering). Two sets that meet the Jaccard ``threshold`` must
    share at least ``overlap`` elements more than the slack of either. Sets of size ``boundary`` or more are treated
    as large; every pair is found regardless of the boundary.
    """
    entry_sql = "inline(arrays_zip(elements, positions)) AS (key, position)"
    postings = stage(
        _with_posting_list_sizes(sets.selectExpr(entry_sql, "node", "size", "slack"))
    )
    if boundary is None:
        boundary = cheapest_boundary(sets, postings, overlap)
    # Large sets must also be matched against small sets that pass the length filter.
    scan_entries = postings.where(F.col("size") >= math.ceil(boundary * threshold))
    scan_entries = scan_entries.withColumns(
        {"shared": F.lit(1), "seeks": F.col("size") >= boundary}
    )
    subset_entries = stage(
        _with_posting_list_sizes(
            _generate_subset_keys(sets.where(F.col("size") < boundary), overlap)
        )
    )
    subset_entries = subset_entries.withColumns(
        {"shared": F.lit(overlap), "seeks": F.lit(True), "slack": F.lit(0)}
    )
    entries = scan_entries.unionByName(subset_entries)
    is_light = F.col("members") <= LIGHT_LIST

    pairs = _pairs(entries.where(is_light), overlap, threshold)
    pair_members = pairs.selectExpr(
        "block", "explode(array(a, b)) AS node", "false AS passive"
    )
    members = _find_heavy_list_blocks(entries, overlap, threshold).unionByName(
        pair_members
    )
    return members.groupBy("block", "node").agg(F.bool_and("passive").alias("passive"))


def cheapest_boundary(sets: DataFrame, postings: DataFrame, overlap: int) -> int:
    """Return the lowest-cost size boundary, comparing subset enumeration with posting list scans per size class.

    A heavy list costs one comparison per member. Subset enumeration avoids those comparisons, unless a set reaches
    the same block through ``overlap`` of its lists, in which case it would also reach that block through a subset.
    """
    size_class = F.floor(F.log2("size") * _SIZE_CLASSES_PER_DOUBLING).alias(
        "size_class"
    )
    subset_count = math.prod((F.size("elements") - i) / (i + 1) for i in range(overlap))
    subset_costs = sets.select(
        size_class, "size", (2 * _SHUFFLE_COST * subset_count).alias("extra_cost")
    )
    scan_savings = postings.select(
        size_class, "size", -(_SHUFFLE_COST + F.least("members", F.lit(LIGHT_LIST)))
    )
    heavy_by_node = postings.where(F.col("members") > LIGHT_LIST).groupBy(
        "node", "size"
    )
    heavy_stats = heavy_by_node.agg(
        F.expr("count(*) - size(collect_set(block)) AS repeats"),
        F.sum("members").alias("met"),
    )
    comparison_savings = heavy_stats.where(F.col("repeats") < overlap - 1).select(
        size_class, "size", -_COMPARISON_COST * F.col("met")
    )
    cost_by_class = (
        subset_costs.union(scan_savings)
        .union(comparison_savings)
        .groupBy("size_class")
        .agg(F.max("size"), F.sum("extra_cost"))
    )
    size_classes = sorted(cost_by_class.drop("size_class").collect())
    cumulative_costs = accumulate(
        (extra_cost for _, extra_cost in size_classes), initial=0
    )
    return min(
        zip(cumulative_costs, [0, *(max_size + 1 for max_size, _ in size_classes)])
    )[1]


def _with_posting_list_sizes(entries: DataFrame) -> DataFrame:
    """Add each entry's posting list length (``members``), ``least_size`` and ``block``, dropping singleton lists."""
    list_stats = entries.groupBy("key").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.min("node").alias("block"),
    )
    return skew_join(entries, list_stats.where("members > 1"), ["key"])


def _find_heavy_list_blocks(
    entries: DataFrame, overlap: int, threshold: Fraction
) -> DataFrame:
    """Return the blocks in which a set may have a match that the light lists miss.

    Such a pair shares fewer than ``overlap`` light elements before its first heavy one, so its overlap is at most
    those plus the remaining elements. Similar sets of sizes n and m need an overlap of at least t / (1 + t) * (n + m).
    """
    lists_by_node = entries.groupBy("node", "size").agg(
        F.expr(
            f"collect_list(struct(block, position, least_size)) FILTER (WHERE members > {LIGHT_LIST}) AS lists"
        ),
        F.expr(f"min(position) FILTER (WHERE members <= {LIGHT_LIST}) AS first_light"),
        F.min("slack").alias("slack"),
    )
    heavy_entries = lists_by_node.where("size(lists) > slack").selectExpr(
        "node", "size", "first_light", "inline(lists)"
    )
    max_overlap = F.expr(
        f"size - position + if(first_light < position, {overlap - 1}, 0)"
    )

    def can_match(other_size_col: str) -> Column:
        return max_overlap * sum(
            threshold.as_integer_ratio()
        ) >= threshold.numerator * (F.col("size") + F.col(other_size_col))

    return heavy_entries.where(can_match("least_size")).select(
        "block", "node", (~can_match("size")).alias("passive")
    )


def _generate_subset_keys(sets: DataFrame, subset_size: int) -> DataFrame:
    """Return one row per subset, with its hash as ``key`` and the ``position`` of its first element."""
    subsets = sets.selectExpr(
        "*", "elements AS rest", "0 AS key", "int(NULL) AS position"
    )
    for _ in range(subset_size):
        subsets = subsets.select("*", F.posexplode("rest")).selectExpr(
            "node",
            "size",
            "positions",
            "slice(rest, pos + 2, size(rest)) AS rest",
            "xxhash64(key, col) AS key",
            "coalesce(position, positions[pos]) AS position",
        )
    return subsets.select("key", "position", "node", "size")


def _pairs(light_entries: DataFrame, overlap: int, threshold: Fraction) -> DataFrame:
    posting_lists = light_entries.groupBy("key", "block", "shared").agg(
        F.sort_array(F.collect_list(F.struct("node", "size", "seeks"))).alias("list")
    )
    length_filter_sql = f"least(x.size, y.size) * {threshold.denominator} >= greatest(x.size, y.size) * {threshold.numerator}"
    cooccurrences = posting_lists.selectExpr(
        "block",
        "shared",
        f"""inline(flatten(transform(list, (x, i) -> transform(
            filter(list, (y, j) -> i < j AND {length_filter_sql} AND (x.seeks OR y.seeks)),
            y -> named_struct('a', x.node, 'b', y.node)))))""",
    )
    pair_overlaps = cooccurrences.groupBy("a", "b").agg(
        F.sum("shared").alias("shared"), F.min("block").alias("block")
    )
    return pair_overlaps.where(F.col("shared") >= overlap)
