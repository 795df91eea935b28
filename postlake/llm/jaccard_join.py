"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Reduce each set to its *prefix*, the rarest shingles. Similar sets must share a minimum number of these.
2. Drop prefix shingles that occur only once using a Bloom filter, and collapse identical sets into one node.
3. Build candidate blocks with a size-aware overlap join on the prefixes (``overlap_join``).
4. Recompute shingles for the candidates only, and compare their full sets (``block_compare``).
5. Compute the connected components of the resulting edges.

No step introduces false negatives, and text is never shuffled. Shingles are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import Ragged, map_slices, iter_slices
from postlake.llm.block_compare import (
    MAX_CHUNK_MEMBERS,
    find_edges_with_counts,
    place_members,
    find_spanning_edges,
)
from postlake.llm.bloom import (
    MAX_FILTER_BYTES,
    BloomFilter,
    build_membership_filter,
    build_duplicate_filter,
)
from postlake.llm.frames import pack_row, sanitize_text
from postlake.llm.overlap_join import build_candidate_blocks
from postlake.llm.shingles import (
    build_frequency_sketch,
    compute_prefixes,
    compute_set_digests,
    compute_shingle_sets,
    prefix_slack_ratio,
)
from postlake.operators.components import connected_components
from postlake.operators.groups import first_per_key
from postlake.operators.joins import skew_join
from postlake.storage.workspace import stage

_SUBSET_SIZE = 2


def find_jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    boundary: int | None = None,
    chunk_members: int = MAX_CHUNK_MEMBERS,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents are linked if their sets of
    ``width``-word shingles have a similarity of at least ``threshold``; a shorter text forms a single shingle. Null
    or blank texts have no shingles and no links. Rows with a null id have no links and a null component. Rows with
    duplicate ids are each assigned by their own text, but a link to any of them counts as a link to that id.

    ``count_links`` adds ``n_links``, the number of rows linked to each row. This requires comparing every candidate
    pair, which finding the components alone does not. ``boundary`` overrides the minimum size of a large set,
    ``chunk_members`` limits the members compared per task, and ``max_filter_bytes`` caps the size of each broadcast
    Bloom filter. These three tuning options do not affect the result.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if width < 1 or not 0 < ratio <= 1:
        raise ValueError(
            "The width must be positive and the threshold above 0 and at most 1."
        )
    # Similar but non-identical sets share at least ratio / (1 - ratio) shingles.
    overlap = (
        _SUBSET_SIZE
        if ratio == 1
        else min(_SUBSET_SIZE, math.ceil(ratio / (1 - ratio)))
    )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    summarize = partial(
        _summarize_shingle_sets,
        width,
        build_frequency_sketch(texts, width),
        ratio,
        overlap,
    )
    summary_col = map_slices(
        F.col("text"),
        lambda: summarize,
        "struct<size:bigint, digest:binary, prefix:binary>",
    )
    summaries = stage(
        texts.select("doc_id", summary_col.alias("set")).select("doc_id", "set.*")
    )

    nodes = stage(
        _build_candidate_nodes(
            summaries.where("doc_id IS NOT NULL AND size > 0"),
            ratio,
            overlap,
            max_filter_bytes,
        )
    )
    blocks = build_candidate_blocks(
        nodes.where(F.size("elements") >= overlap), overlap, ratio, boundary
    )
    if count_links:
        # A pair is counted only in its lowest-id shared block, so it must be compared in every block.
        blocks = blocks.withColumn("passive", F.lit(False))
    members = place_members(
        stage(blocks.join(nodes.drop("elements", "positions"), "node")), chunk_members
    )
    sets = _compute_candidate_shingle_sets(texts, members, width, max_filter_bytes)
    edges = (
        find_edges_with_counts(members, sets, ratio)
        if count_links
        else find_spanning_edges(members, sets, ratio, chunk_members)
    )

    components = connected_components(
        edges.selectExpr("node AS src", "root AS dst"), []
    )
    assignments = nodes.select("node", "digest", "copies").join(
        components, "node", "left"
    )
    assignments = assignments.where("copies > 1 OR component IS NOT NULL")
    columns = [
        "doc_id",
        "size AS n_shingles",
        "nvl2(doc_id, coalesce(component, node, doc_id), NULL) AS component_id",
    ]
    if count_links:
        assignments = assignments.join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        columns.append(
            "nvl2(doc_id, zeroifnull(copies - 1) + zeroifnull(n_links), 0) AS n_links"
        )
    return skew_join(
        summaries.drop("prefix"), assignments, ["digest"], "left"
    ).selectExpr(*columns)


def drop_near_copies(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each ``find_jaccard_components`` component.

    The input columns are preserved. Rows with no words or a null id are all kept. At most one row per id is kept.
    """
    components = find_jaccard_components(
        docs, width, threshold, max_filter_bytes=max_filter_bytes
    ).where("doc_id IS NOT NULL")
    id_stats = components.groupBy("doc_id").agg(
        F.expr("bool_or(component_id = doc_id) AS leads"), F.count("*").alias("rows")
    )
    duplicate_ids = stage(id_stats.where("NOT leads OR rows > 1").drop("rows"))
    doc_id = F.col("doc_id").cast("bigint")
    id_filter = build_membership_filter(
        duplicate_ids.select(F.xxhash64("doc_id")), max_filter_bytes
    )
    is_candidate = id_filter.might_hold(F.xxhash64(doc_id)) & doc_id.isNotNull()
    candidates = skew_join(
        docs.where(is_candidate).select(pack_row(), doc_id),
        duplicate_ids,
        ["doc_id"],
        "left",
    )
    deduplicated = first_per_key(
        candidates.where("leads IS NOT FALSE"), ["doc_id"], ["row.text"]
    )
    return docs.where(~is_candidate).unionByName(deduplicated.select("row.*"))


def _summarize_shingle_sets(
    width: int, sketch: Broadcast, threshold: Fraction, overlap: int, texts: pa.Array
) -> pa.Array:
    sets = compute_shingle_sets(texts, width)
    columns = [
        sets.lengths(),
        compute_set_digests(sets),
        compute_prefixes(sets, sketch.value, threshold, overlap).to_binary(),
    ]
    return pa.StructArray.from_arrays(columns, ["size", "digest", "prefix"])


def _build_candidate_nodes(
    summaries: DataFrame, threshold: Fraction, overlap: int, max_filter_bytes: int
) -> DataFrame:
    """Return one row per distinct set that has duplicates or a possible match, with its repeated prefix ``elements``.

    ``positions`` are counted from the rarest shingle. ``slack`` is based on the smallest possible similar set.
    """
    duplicate_filter = build_duplicate_filter(
        summaries.select("prefix"), _read_prefix_hashes, max_filter_bytes
    )
    schema = "elements array<bigint>, positions array<int>"
    repeated = map_slices(
        F.col("prefix"),
        lambda: partial(_select_repeated_elements, duplicate_filter),
        schema,
    )
    slack_ratio = threshold * prefix_slack_ratio(threshold)
    slack = F.expr(f"size * {slack_ratio.numerator} div {slack_ratio.denominator}")
    is_candidate = F.size("repeated.elements") >= F.least("size", overlap + slack)
    nodes = (
        summaries.withColumn("repeated", repeated)
        .where(is_candidate)
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("repeated").alias("repeated"),
        )
    )
    return nodes.select(
        "digest", "size", "node", "copies", "repeated.*", slack.alias("slack")
    )


def _read_prefix_hashes(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [Ragged.from_binary(batch["prefix"], np.uint64).values]


def _select_repeated_elements(repeats: BloomFilter, packed: pa.Array) -> pa.Array:
    prefix = Ragged.from_binary(packed, np.int64)
    is_repeated = repeats.holds(prefix.values)
    positions = prefix._replace(values=prefix.positions().astype(np.int32))
    columns = [ragged.where(is_repeated).to_lists() for ragged in (prefix, positions)]
    return pa.StructArray.from_arrays(columns, ["elements", "positions"])


def _compute_candidate_shingle_sets(
    texts: DataFrame, members: DataFrame, width: int, max_filter_bytes: int
) -> DataFrame:
    """Recompute shingles for the few candidates, which is cheaper than storing them for every document.

    Filtering and shingling share one UDF, because separate UDFs would each need a Python worker per task.
    """
    candidate_filter = build_membership_filter(
        members.select(F.xxhash64("node")), max_filter_bytes
    )

    def shingle_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = batch.filter(
                candidate_filter.holds(batch["id_hash"].to_numpy())
            )
            for row_slice in iter_slices(candidates["text"]):
                sets = compute_shingle_sets(candidates["text"][row_slice], width)
                columns = [
                    candidates["doc_id"][row_slice],
                    compute_set_digests(sets),
                    sets.to_binary(),
                ]
                yield pa.record_batch(columns, ["node", "digest", "shingles"])

    hashed = texts.withColumn("id_hash", F.xxhash64("doc_id"))
    return stage(
        hashed.mapInArrow(
            shingle_candidates, "node bigint, digest binary, shingles binary"
        )
    )
