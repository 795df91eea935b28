"""Per-host bad-page rates, estimated by hierarchical empirical Bayes over host, registered domain and suffix.

A host's rate is drawn from a beta distribution centered on its domain's rate, which is drawn around its
suffix's rate, and so on up to the whole corpus. Dispersion is estimated per level by the method of moments.
Counts are aggregated bottom-up, with each child discounted to its effective sample size so that one very
large host cannot dominate its siblings. Leave-one-out priors are then propagated top-down, each excluding
the counts of the child that receives it.
"""

from collections.abc import Collection
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.operators.joins import skew_join
from postlake.storage.workspace import stage

_HIERARCHY_LEVELS = ("corpus", "suffix", "domain", "site")

# Second-level labels under which country-code registries assign names, as in example.co.uk.
_REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "ne", "net", "or", "org")

# Fallback intraclass correlation for when there are too few labels to estimate it, and bounds on the estimate.
_DEFAULT_CORRELATION = 0.1
_MIN_CORRELATION, _MAX_CORRELATION = 0.005, 0.9


def estimate_host_reputation(
    hosts: DataFrame, confidence: float = 0.95, suffixes: Collection[str] = ()
) -> DataFrame:
    """Return the posterior mean ``bad_rate`` and its one-sided lower bound ``bad_rate_low`` for each ``host``.

    ``hosts`` has one row per host with its ``labelled`` and ``bad`` page counts. A host without labels
    inherits its domain's rate. User info, ports and a trailing dot are ignored, and an IP address is treated
    as its own domain. The bound is the Wilson approximation of the beta quantile.

    A registered domain is its suffix plus one label. The suffix is the last label, a country-code pair such as
    ``co.uk``, or the longest match among the public ``suffixes``, under which unrelated owners register names.
    """
    hierarchy_df = _with_hierarchy_levels(hosts, suffixes)
    counts_by_depth, correlations = {}, {}
    counts_df = hierarchy_df.selectExpr(
        *_HIERARCHY_LEVELS, "double(labelled) AS lent", "double(bad) AS lent_bad"
    )
    for depth in reversed(range(len(_HIERARCHY_LEVELS))):
        totals_df = counts_df.groupBy(*_HIERARCHY_LEVELS[: depth + 1]).agg(
            F.sum("lent").alias("n"), F.sum("lent_bad").alias("bad")
        )
        totals_df = stage(totals_df) if depth else totals_df
        correlations[depth] = (
            _estimate_intraclass_correlation(totals_df, _HIERARCHY_LEVELS[depth - 1])
            if depth
            else 0.0
        )
        design_effect = 1 + correlations[depth] * F.greatest(F.col("n") - 1, F.lit(0))
        counts_df = totals_df.withColumns(
            {
                "lent": F.col("n") / design_effect,
                "lent_bad": F.col("bad") / design_effect,
            }
        )
        counts_by_depth[depth] = counts_df

    posterior_df = counts_by_depth[0].selectExpr(
        "corpus", "bad + 1 AS alpha", "n + 2 AS weight"
    )
    for depth in range(1, len(_HIERARCHY_LEVELS)):
        children_df = skew_join(
            counts_by_depth[depth], posterior_df, [_HIERARCHY_LEVELS[depth - 1]]
        )
        posterior_df = _compute_posterior(
            children_df, _HIERARCHY_LEVELS[depth], correlations[depth]
        )

    z = NormalDist().inv_cdf(confidence)
    rate = F.col("alpha") / F.col("weight")
    weight = F.col("weight")
    margin = z * F.sqrt(rate * (1 - rate) * weight + z * z / 4)
    lower_bound = (F.col("alpha") + z * z / 2 - margin) / (weight + z * z)
    return skew_join(hierarchy_df, posterior_df, ["site"]).select(
        "host", rate.alias("bad_rate"), lower_bound.alias("bad_rate_low")
    )


def _with_hierarchy_levels(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    site = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    is_ip_address = site.rlike(r"\A(\[.*\]|[0-9.]*)\z")
    has_registry_label = site.rlike(rf"\.({'|'.join(_REGISTRY_LABELS)})\.[a-z]{{2}}\z")
    suffix_depth = F.when(has_registry_label, 2).otherwise(1)
    for depth in {suffix.count(".") + 1 for suffix in suffixes}:
        candidates = [
            suffix.lower() for suffix in suffixes if suffix.count(".") + 1 == depth
        ]
        suffix_depth = F.greatest(
            suffix_depth,
            F.when(F.substring_index(site, ".", -depth).isin(candidates), depth),
        )
    suffix, domain = (
        F.call_function("substring_index", site, F.lit("."), -(suffix_depth + extra))
        for extra in (0, 1)
    )
    return hosts.withColumns(
        {
            "site": site,
            "domain": F.when(is_ip_address, site).otherwise(domain),
            "suffix": F.when(is_ip_address, "").otherwise(suffix),
            "corpus": F.lit(0),
        }
    )


def _estimate_intraclass_correlation(
    children_df: DataFrame, parent_column: str
) -> float:
    """Estimate overdispersion among siblings beyond sampling variance, pooled over all parents (Kleinman, 1973).

    Weights saturate with sample size, so one very large child cannot dominate the estimate.
    """
    weighted_df = children_df.where("n > 0").selectExpr(
        parent_column,
        "n",
        "bad / n AS rate",
        f"n / (1 + {_DEFAULT_CORRELATION} * (n - 1)) AS w",
    )
    parent_stats_df = weighted_df.groupBy(parent_column).agg(
        F.expr("sum(w * rate * rate) - pow(sum(w * rate), 2) / sum(w) AS scatter"),
        F.expr("sum(w * rate) * sum(w * (1 - rate)) / pow(sum(w), 2) AS variance"),
        F.expr("sum(w / n) - sum(w * w / n) / sum(w) AS freedom"),
        F.expr("sum(w) - sum(w * w) / sum(w) AS size"),
    )
    excess_variance, max_excess_variance = parent_stats_df.selectExpr(
        "sum(scatter - variance * freedom)",
        "sum(variance * greatest(size - freedom, 0))",
    ).first()
    if not max_excess_variance or max_excess_variance < 1:
        return _DEFAULT_CORRELATION
    return min(
        max(excess_variance / max_excess_variance, _MIN_CORRELATION), _MAX_CORRELATION
    )


def _compute_posterior(
    children_df: DataFrame, level: str, correlation: float
) -> DataFrame:
    """Compute each child's posterior from a prior that combines its level's dispersion and its parent's uncertainty."""
    leave_one_out_weight = F.col("weight") - F.col("lent")
    prior_mean = (F.col("alpha") - F.col("lent_bad")) / leave_one_out_weight
    prior_strength = (
        1 / (1 - (1 - correlation) * leave_one_out_weight / (leave_one_out_weight + 1))
        - 1
    )
    alpha = prior_mean * prior_strength + F.col("bad")
    weight = prior_strength + F.col("n")
    return children_df.select(level, alpha.alias("alpha"), weight.alias("weight"))
