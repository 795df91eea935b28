"""Filter pages by URL, applying explicit rules first and falling back to host reputation."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.frames import pack_row
from postlake.llm.host_reputation import estimate_host_reputation
from postlake.operators.joins import skew_join
from postlake.storage.workspace import stage
from postlake.tables import create_small_df

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_VERDICT_COLUMNS = ["host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"]


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    host = F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit(""))
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Iterable[tuple[str, str]] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = (),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low`` based on each row's ``url``.

    A rule is a pair such as ``("block", "example.com/de/")``. It matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest rule wins, and block wins ties. If no rule matches, a page is
    blocked when its host's rate of bad pages exceeds ``max_bad_rate`` at the given ``confidence``.

    ``outcomes`` contains the labelled pages, with columns ``url`` and boolean ``bad``; null labels are ignored. A null
    or malformed URL has an empty host and path, matches no rule and gets the reputation of an unknown site.
    ``suffixes`` lists public suffixes, such as shared hosting providers, whose tenants count as separate domains.
    """
    host = url_host("url").alias("host")
    parsed_df = pages.drop(*_VERDICT_COLUMNS).select(
        pack_row(), host, url_path("url").alias("path")
    )
    observations_df = outcomes.select(host, "bad").where("host <> ''")
    observations_df = observations_df.unionByName(
        parsed_df.select("host"), allowMissingColumns=True
    )
    hosts_df = stage(
        observations_df.groupBy("host").agg(
            F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
        )
    )
    host_lookup_df = estimate_host_reputation(hosts_df, confidence, suffixes).join(
        _match_rules_to_hosts(hosts_df, rules), "host", "left"
    )

    best_rule = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule.path))
    )
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    enriched_df = skew_join(parsed_df, stage(host_lookup_df), ["host"]).withColumn(
        "best", best_rule
    )
    verdict_columns = {
        "rule": F.col("best.rule"),
        "verdict": F.coalesce("best.verdict", reputation_verdict),
    }
    return enriched_df.withColumns(verdict_columns).select("row.*", *_VERDICT_COLUMNS)


def _match_rules_to_hosts(
    hosts_df: DataFrame, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Collect the rules that apply to each host or one of its parent domains, using an equi-join."""
    parsed_rules = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        if verdict not in ("allow", "block") or not host:
            raise ValueError(
                f"A rule must allow or block a host, unlike {(verdict, rule)!r}."
            )
        parsed_rules.append((host.lower(), len(rule), verdict, rule, slash + path))
    fields = {
        "parent": "string",
        "length": "int",
        "verdict": "string",
        "rule": "string",
        "path": "string",
    }
    max_labels = max((host.count(".") + 1 for host, *_ in parsed_rules), default=1)
    parent_domains = f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    matched_df = hosts_df.selectExpr(
        "host", f"explode({parent_domains}) AS parent"
    ).join(create_small_df(hosts_df.sparkSession, parsed_rules, fields), "parent")
    return matched_df.groupBy("host").agg(
        F.collect_list(F.struct("length", "verdict", "rule", "path")).alias("rules")
    )
