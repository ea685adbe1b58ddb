"""URL filtering based on rules and empirical Bayes host reputation.

Hosts form a hierarchy: site, registered domain, public suffix, and the whole crawl. Each node's
bad page rate follows a beta distribution centred on its parent's rate. The concentration of that
distribution (the *prior strength*) is estimated per level from the variance between siblings.
Counts are aggregated bottom-up and priors are propagated top-down, so the estimate for a site with
few or no labelled pages comes mostly from related hosts.
"""

from collections.abc import Collection, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    sin,
    sqrt,
    when,
)

from askmart.llm import urls
from askmart.operators.joins import join_dimension
from askmart.sources.files import materialize, scratch_tables

_LEVELS = ("site", "domain", "suffix", "crawl")

# Prior strengths are page pseudo-counts. The default applies when a level has no labelled siblings.
_MIN_STRENGTH = 1.0
_DEFAULT_STRENGTH = 10.0
_MAX_STRENGTH = 1_000.0


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[urls.UrlRule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    suffixes: Collection[str] = (),
) -> DataFrame:
    """Classify each page as allowed or blocked using URL rules and host reputation.

    The longest matching rule takes precedence. A page with no matching rule is blocked if its
    site's ``bad_rate_bound`` exceeds ``max_bad_rate``.

    ``labels`` (``page_id``, ``is_bad``) covers a subset of the pages. Null labels and labels for
    unknown pages are ignored, and a page with multiple labels is bad if any of them is. Without
    labels, only rules can block a page. A URL that is null or has no ``://`` gets an empty host
    and path. Long URLs are not truncated. Duplicate pages are preserved, empty input returns no
    rows, and extra columns are ignored.

    Returns:
        page_id, host, path: the page and its parsed URL.
        rule, verdict: the matching rule, if any, and the classification.
        bad_rate: the posterior mean of the site's bad page rate.
        bad_rate_bound: the lower bound of that rate at the given ``confidence``.
    """
    url = col("url")
    url_cols = [
        urls.extract_host(url).alias("host"),
        urls.extract_path(url).alias("path"),
    ]
    parsed = pages.select("page_id", *url_cols)
    parsed = parsed.withColumn("site", urls.normalize_host(col("host")))

    page_labels = labels.groupBy("page_id").agg(bool_or("is_bad").alias("is_bad"))
    count_aggs = [count("is_bad").alias("seen"), count_if("is_bad").alias("bad")]
    site_counts = (
        parsed.join(page_labels, "page_id", "left").groupBy("site").agg(*count_aggs)
    )
    reputations = compute_site_reputations(site_counts, confidence, suffixes)

    matched_rule = urls.match_longest_rule(col("host"), col("path"), rules)
    reputation_verdict = when(
        col("bad_rate_bound") > max_bad_rate, urls.BLOCK
    ).otherwise(urls.ALLOW)
    return join_dimension(parsed, reputations, "site", "page_id").select(
        "page_id",
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def compute_site_reputations(
    site_counts: DataFrame, confidence: float = 0.95, suffixes: Collection[str] = ()
) -> DataFrame:
    """Compute ``bad_rate`` and ``bad_rate_bound`` per ``site`` from ``seen`` and ``bad`` counts."""
    site = col("site")
    nodes = site_counts.select(
        "site",
        "seen",
        "bad",
        urls.extract_public_suffix(site, suffixes).alias("suffix"),
    )
    nodes = nodes.withColumns(
        {"domain": urls.extract_registered_domain(site, col("suffix")), "crawl": lit(0)}
    )
    with scratch_tables() as store:
        hierarchy = []
        for height, parent in enumerate(_LEVELS[1:], start=1):
            nodes = store(nodes)
            strength = _estimate_prior_strength(nodes, parent)
            hierarchy.append((nodes, _LEVELS[height - 1], parent, strength))
            count_aggs = [
                F.sum(_capped_parent_contribution(name, strength)).alias(name)
                for name in ("seen", "bad")
            ]
            nodes = nodes.groupBy(*_LEVELS[height:]).agg(*count_aggs)

        posteriors = _with_beta_posterior(nodes, "crawl", mean=lit(0.5), pages=lit(1.0))
        for nodes, level, parent, strength in reversed(hierarchy):
            # Exclude the node's own contribution from its prior to avoid double counting.
            other_pages = col("pages") - _capped_parent_contribution("seen", strength)
            mean = (
                col("bad_pages") - _capped_parent_contribution("bad", strength)
            ) / other_pages
            with_parents = join_dimension(nodes, store(posteriors), parent, level)
            posteriors = _with_beta_posterior(
                with_parents, level, mean, 1 / (1 / strength + 1 / other_pages)
            )

        rate = col("bad_pages") / col("pages")
        lower_bound = _beta_lower_bound(rate, col("pages"), confidence).alias(
            "bad_rate_bound"
        )
        return materialize(
            posteriors.select("site", rate.alias("bad_rate"), lower_bound)
        )


def _capped_parent_contribution(count_col: str, strength: float) -> Column:
    """Scale a node's count so that it contributes at most ``strength`` pages to its parent."""
    return col(count_col) * strength / (col("seen") + strength)


def _with_beta_posterior(
    nodes: DataFrame, level: str, mean: Column, pages: Column
) -> DataFrame:
    """Compute each node's beta posterior from the prior ``mean`` and pseudo-count ``pages``."""
    bad_pages = (mean * pages + col("bad")).alias("bad_pages")
    return nodes.select(level, bad_pages, (pages + col("seen")).alias("pages"))


def _estimate_prior_strength(nodes: DataFrame, parent_col: str) -> float:
    """Estimate the prior strength from overdispersion among siblings.

    Uses the method of moments of Kleinman (1973). Weights saturate with page count so that a
    single large host cannot dominate the estimate.
    """
    seen = col("seen")
    node_rate = col("bad") / seen
    weight = seen / (seen + _DEFAULT_STRENGTH)
    pooled_rate = F.sum(weight * node_rate) / F.sum(weight)

    def expected_sum_squares(factor: Column) -> Column:
        weighted = F.sum(weight * factor) - F.sum(weight**2 * factor) / F.sum(weight)
        return pooled_rate * (1 - pooled_rate) * weighted

    sum_squares = F.sum(weight * node_rate**2) - F.sum(weight) * pooled_rate**2
    sibling_stats = (
        nodes.filter(seen > 0)
        .groupBy(parent_col)
        .agg(
            count("*").alias("siblings"),
            (sum_squares - expected_sum_squares(1 / seen)).alias("excess"),
            expected_sum_squares(1 - 1 / seen).alias("possible"),
        )
    )
    totals = sibling_stats.filter("siblings > 1").agg(
        F.sum("excess"), F.sum("possible")
    )
    excess, max_excess = totals.first()
    if max_excess is None or max_excess <= 0:
        return _DEFAULT_STRENGTH
    correlation = max(excess / max_excess, 1 / (_MAX_STRENGTH + 1))
    return max(1 / correlation - 1, _MIN_STRENGTH)


def _beta_lower_bound(rate: Column, pages: Column, confidence: float) -> Column:
    """Approximate a lower beta quantile by treating the arcsine square root transform as normal."""
    angle = asin(sqrt(rate)) - NormalDist().inv_cdf(confidence) / (2 * sqrt(pages))
    return sin(greatest(angle, lit(0.0))) ** 2
