"""Tests for URL filter rules and host reputation. All hosts and labels are synthetic."""

import random
from statistics import fmean

from postlake.llm import jobs, sql
from postlake.llm.host_reputation import estimate_host_reputation
from postlake.llm.url_filter import judge_urls
from postlake.tables import create_small_df
from tests.helpers import assert_matches_sql, collect_sorted_tuples
from tests.llm.corpora import preserves_clashing_columns, with_clashing_columns

HOST_FIELDS = {"host": "string", "labelled": "bigint", "bad": "bigint"}


def pages(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], {"url": "string"})


def outcomes(spark, counts):
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_labelled, n_bad) in counts.items()
        for i in range(n_labelled)
    ]
    rows += [(None, True), ("http://unlabelled.test/", None)]
    return create_small_df(spark, rows, {"url": "string", "bad": "boolean"})


def test_sample_rule_verdicts_match_reference_sql(spark, data_dir):
    verdicts_df = jobs.url_filter(spark, data_dir)
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_matches_sql(rule_verdicts_df, data_dir, sql.URL_RULES)
    assert (
        verdicts_df.where(
            "0 <= bad_rate_low AND bad_rate_low < bad_rate AND bad_rate < 1"
        ).count()
        == verdicts_df.count()
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?next=http://a.org/fr/": ("example.net", "", None, "allow"),
        "://net/": ("net", "/", "net/", "block"),
        "http://É.planet/": ("É.planet", "/", None, "allow"),
        "http://ana@a.example.com/de/": (
            "ana@a.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        f"http://{'a.' * 50_000}org/fr/": (
            f"{'a.' * 50_000}org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
    }
    pages_df = with_clashing_columns(
        pages(spark, [*expected] * 2), "host", "rules", "bad"
    )
    verdicts_df = judge_urls(pages_df, outcomes(spark, {}), jobs.URL_RULES)
    rows = collect_sorted_tuples(verdicts_df, "url", "host", "path", "rule", "verdict")
    assert (
        len(rows) == 2 * len(expected) and {row[0]: row[1:] for row in rows} == expected
    )
    assert preserves_clashing_columns(verdicts_df, "rules", "bad")


def test_blocks_host_only_with_sufficient_host_or_domain_evidence(spark):
    counts = {
        f"{subdomain}.good{site}.co.uk": (20, 1 + site % 2)
        for site in range(12)
        for subdomain in "abc"
    }
    counts |= {f"{subdomain}.spam.co.uk": (20, 19) for subdomain in "abcd"}
    counts |= {"unlucky.good1.co.uk": (1, 1), "hacked.good2.co.uk": (400, 390)}
    expected = {
        "a.spam.co.uk": "block",
        "a.spam.co.uk.:8080": "block",
        "new.spam.co.uk": "block",
        "hacked.good2.co.uk": "block",
        "new.good2.co.uk": "allow",
        "unlucky.good1.co.uk": "allow",
        "unknown.test": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = pages(spark, (f"https://{host}/" for host in expected))
    verdicts_df = judge_urls(
        pages_df, outcomes(spark, counts), max_bad_rate=0.3, confidence=0.9
    )
    assert dict(collect_sorted_tuples(verdicts_df, "host", "verdict")) == expected


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng, true_rates, rows = random.Random(6), {}, []
    for domain in range(150):
        domain_rate = rng.betavariate(2, 5)
        for subdomain in "abcdef":
            host, n_labelled = (
                f"{subdomain}.site{domain}.{'com' if domain % 2 else 'org'}",
                rng.randint(1, 12),
            )
            true_rates[host] = rng.betavariate(20 * domain_rate, 20 * (1 - domain_rate))
            rows.append(
                (host, n_labelled, rng.binomialvariate(n_labelled, true_rates[host]))
            )
    estimates = collect_sorted_tuples(
        estimate_host_reputation(create_small_df(spark, rows, HOST_FIELDS))
    )
    raw_mse = fmean(
        (n_bad / n_labelled - true_rates[host]) ** 2 for host, n_labelled, n_bad in rows
    )
    assert (
        fmean((rate - true_rates[host]) ** 2 for host, rate, _ in estimates)
        < raw_mse / 3
    )
    assert (
        0.9
        < fmean(lower_bound <= true_rates[host] for host, _, lower_bound in estimates)
        < 0.99
    )


def test_treats_public_suffix_tenants_as_separate_domains(spark):
    rows = [
        (f"{subdomain}.tenant{site}.pages.example", 20, site % 2)
        for site in range(12)
        for subdomain in "abc"
    ]
    rows += [(f"{subdomain}.spam.pages.example", 20, 19) for subdomain in "abcd"]
    unseen_hosts = ["new.spam.pages.example", "new.tenant1.pages.example"]
    hosts_df = create_small_df(
        spark, rows + [(host, 0, 0) for host in unseen_hosts], HOST_FIELDS
    )
    pooled_rates, per_tenant_rates = (
        dict(
            collect_sorted_tuples(
                estimate_host_reputation(hosts_df, suffixes=suffixes),
                "host",
                "bad_rate",
            )
        )
        for suffixes in ((), ("example", "Pages.example"))
    )
    assert pooled_rates[unseen_hosts[0]] == pooled_rates[unseen_hosts[1]]
    assert (
        per_tenant_rates[unseen_hosts[0]] > 0.8
        and per_tenant_rates[unseen_hosts[1]] < 0.15
    )


def test_empty_input_returns_no_rows(spark):
    assert judge_urls(pages(spark, []), outcomes(spark, {}).limit(0)).isEmpty()


def test_block_rule_wins_length_tie_regardless_of_order(spark):
    rules = [
        ("allow", "a.test/x/"),
        ("block", "test/x/y/"),
        ("block", "a.demo/x/"),
        ("allow", "demo/x/y/"),
    ]
    verdicts_df = judge_urls(
        pages(spark, ["http://a.test/x/y/", "http://a.demo/x/y/"]),
        outcomes(spark, {}),
        rules,
    )
    assert collect_sorted_tuples(verdicts_df, "rule", "verdict") == [
        ("a.demo/x/", "block"),
        ("test/x/y/", "block"),
    ]
