"""Compare the generic operators with plain Python reference implementations on random rows with one hot key."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from postlake.operators.bloom import build_filter, probe_filter
from postlake.operators.components import connected_components
from postlake.operators.groups import first_per_key, last_per_key, top_per_key
from postlake.operators.ordered import values_at_ranks, with_running_aggregates
from postlake.operators.pagerank import page_rank
from postlake.operators.phrases import find_phrases
from postlake.operators.set_cover import greedy_set_cover
from postlake.tables import create_small_df
from tests import brute_force
from tests.helpers import assert_same_rows, sql_settings, collect_sorted_tuples

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}
VALUE_FIELDS = {"key": "string", "step": "int", "value": "int"}
EDGE_FIELDS = {"scope": "string", "src": "string", "dst": "string"}


@pytest.fixture
def values():
    choose = random.Random(1).choice
    return [
        (
            choose(["hot"] * 6 + ["a", "b", None, f"k{n}"]),
            n,
            choose([None, *range(-9, 30)]),
        )
        for n in range(400)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


@pytest.mark.parametrize("threshold", ["1000", "1"], ids=["group limit", "salted"])
def test_top_rows_per_key(spark, values, threshold):
    expected = [
        (*row, rank)
        for rows in group_by_key(values).values()
        for rank, row in enumerate(rows[::-1][:3], 1)
    ]
    with sql_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        actual = top_per_key(
            create_small_df(spark, values, VALUE_FIELDS), ["key"], [F.desc("step")], 3
        )
        assert_same_rows(collect_sorted_tuples(actual), expected)


def test_first_and_last_row_per_key(spark, values):
    df = create_small_df(spark, values, VALUE_FIELDS)
    groups = group_by_key(values).values()
    assert_same_rows(
        collect_sorted_tuples(first_per_key(df, ["key"], ["step"])),
        [group[0] for group in groups],
    )
    assert_same_rows(
        collect_sorted_tuples(last_per_key(df, ["key"], ["step"])),
        [group[-1] for group in groups],
    )


@pytest.mark.parametrize(
    "block", [None, "step DIV 7"], ids=["range slices", "given blocks"]
)
def test_running_aggregates_span_slice_boundaries(spark, values, block):
    expected = []
    for rows in group_by_key(values).values():
        for index, row in enumerate(rows):
            preceding = [value for *_, value in rows[:index] if value is not None]
            following = [value for *_, value in rows[index + 1 :] if value is not None]
            previous = rows[index - 1][1] if index else None
            expected.append(
                (
                    *row,
                    sum(preceding) if preceding else None,
                    previous,
                    min(following, default=None),
                )
            )
    with sql_settings(spark, MANY_PARTITIONS_CONF):
        actual = with_running_aggregates(
            create_small_df(spark, values, VALUE_FIELDS),
            ["key"],
            ["step"],
            before={
                "total": (F.sum, F.col("value")),
                "previous": (F.max, F.col("step")),
            },
            after={"least": (F.min, F.col("value"))},
            block=F.expr(block) if block else None,
        )
        assert_same_rows(collect_sorted_tuples(actual), expected)


def test_values_at_ranks_are_exact(spark, values):
    sorted_by_key = {
        key: sorted(row[2] for row in rows if row[2] is not None)
        for key, rows in group_by_key(values).items()
    }
    expected = [
        (key, group[0], group[len(group) // 2], group[-1])
        for key, group in sorted_by_key.items()
        if group
    ]
    ranks = {"least": "1", "middle": "n DIV 2 + 1", "greatest": "n"}
    with sql_settings(spark, MANY_PARTITIONS_CONF):
        actual = values_at_ranks(
            create_small_df(spark, values, VALUE_FIELDS), ["key"], "value", ranks
        )
        assert_same_rows(collect_sorted_tuples(actual), expected)


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample([f"c{n}" for n in range(150)], 150)
    edges = [("a", *pair) for pair in zip(chain, chain[1:])]
    edges += [("a", "hub", f"fan{n}") for n in range(100)] + [
        ("a", "loop", "loop"),
        ("b", "hub", "c1"),
    ]
    edges += [
        ("b", f"r{rng.randrange(120)}", f"r{rng.randrange(120)}") for _ in range(80)
    ]
    actual = connected_components(create_small_df(spark, edges, EDGE_FIELDS), ["scope"])
    assert_same_rows(collect_sorted_tuples(actual), brute_force.components(edges))


def test_page_rank_with_hubs_and_dangling_nodes(spark):
    rng = random.Random(3)
    edges = {("a", "hub", f"n{n}") for n in range(40)} | {
        ("b", f"n{n}", "hub") for n in range(20)
    }
    edges |= {
        ("a", *rng.sample(["hub", *(f"n{n}" for n in range(25))], 2)) for _ in range(40)
    }
    actual = page_rank(
        create_small_df(spark, list(edges), EDGE_FIELDS),
        ["scope"],
        iterations=7,
        edges_per_salt=6,
    )
    assert_same_rows(collect_sorted_tuples(actual), brute_force.page_rank(edges, 7))


def test_graph_operators_handle_empty_input(spark):
    edges = create_small_df(spark, [], EDGE_FIELDS)
    assert connected_components(edges, ["scope"]).isEmpty()
    assert page_rank(edges, ["scope"], iterations=2).isEmpty()


@pytest.mark.parametrize(
    ("candidates", "share"), [(3, Fraction(1)), (16, Fraction(9, 10))]
)
def test_greedy_set_cover_matches_sequential_algorithm(spark, candidates, share):
    rng = random.Random(4)
    labels = ["Z", "a", "é", "\uffff", "🔥", "it's", *map(str, range(14))]
    items = [frozenset(rng.sample(labels, rng.randint(1, 3))) for _ in range(90)]
    groups = [(sorted(item), weight) for item, weight in Counter(items).items()]
    actual = greedy_set_cover(
        create_small_df(spark, groups, {"labels": "array<string>", "weight": "bigint"}),
        share,
        candidates,
    )
    assert collect_sorted_tuples(actual) == brute_force.greedy_cover(items, share)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).selectExpr(
        "string(id % 3) AS source", "string(id) AS name", "id < 20000 AS stored"
    )
    bloom_filter = build_filter(keys.where("stored"), ["source", "name"])
    hit_counts = dict(
        probe_filter(keys, ["source", "name"], bloom_filter, "seen")
        .groupBy("stored")
        .agg(F.count_if("seen"))
        .collect()
    )
    assert hit_counts[True] == 20_000
    assert hit_counts[False] < 200
    assert bloom_filter.count() < 6000


def test_empty_bloom_filter_matches_no_keys(spark):
    keys = spark.range(5).selectExpr("string(id) AS name")
    assert (
        collect_sorted_tuples(
            probe_filter(keys, ["name"], build_filter(keys.limit(0), ["name"]), "seen"),
            "seen",
        )
        == [(False,)] * 5
    )


def test_phrases_match_whole_consecutive_words(spark):
    texts = [
        "Liga  AZUL, liga; azul do sul",
        "desliga azul",
        "liga",
        "ação acao",
        None,
        "",
    ]
    phrases = [
        "liga azul",
        "Liga-Azul do Sul",
        "liga",
        "AÇÃO",
        "***",
        "azul liga azul do sul e norte",
    ]
    matches = find_phrases(
        create_small_df(spark, list(enumerate(texts)), {"id": "int", "text": "string"}),
        "text",
        create_small_df(spark, [(phrase,) for phrase in phrases], {"phrase": "string"}),
        "phrase",
        around=1,
    )
    assert collect_sorted_tuples(matches, "id", "phrase", "around") == [
        (0, "Liga-Azul do Sul", ["azul"]),
        (0, "liga", ["azul"]),
        (0, "liga", ["azul", "azul"]),
        (0, "liga azul", ["azul", "do"]),
        (0, "liga azul", ["liga"]),
        (2, "liga", []),
        (3, "AÇÃO", ["acao"]),
    ]
