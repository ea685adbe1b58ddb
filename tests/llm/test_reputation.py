"""Tests for URL rules and host reputation scoring, using synthetic hosts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from askmart.llm import urls
from askmart.llm.reputation import classify_urls, compute_site_reputations
from askmart.llm.urls import ALLOW, BLOCK, UrlRule
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_column_by_key

PAGES = "page_id long, url string"
OUTCOMES = "page_id long, is_bad boolean"
RULES = [
    UrlRule(ALLOW, "test", "/"),
    UrlRule(BLOCK, "shop.test", "/cart"),
    UrlRule(ALLOW, "spam.example", "/ok"),
]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "HTTP://WWW.Shop.TEST/cart/1?x=/y#z": (
            "www.shop.test",
            "/cart/1",
            "shop.test/cart",
            BLOCK,
        ),
        "http://myshop.test/cart": ("myshop.test", "/cart", "test/", ALLOW),
        "http://shop.test/Cart": ("shop.test", "/Cart", "test/", ALLOW),
        "http://shop.test?to=http://a.test/": ("shop.test", "", None, ALLOW),
        "ftp://Ü@shop.test:21/cart\n": ("Ü@shop.test:21", "/cart\n", None, ALLOW),
        f"http://a.b/{'x' * 200_000}": ("a.b", f"/{'x' * 200_000}", None, ALLOW),
        "shop.test/cart": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = with_conflicting_columns(
        table(spark, PAGES, enumerate(expected)), "host", "site", "is_bad"
    )
    classified = (
        classify_urls(pages, table(spark, OUTCOMES, []), RULES)
        .orderBy("page_id")
        .collect()
    )
    assert [row[1:5] for row in classified] == list(expected.values())


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "me@a.b.shop.test.:80": ("shop.test", "test"),
        "www.shop.co.uk": ("shop.co.uk", "co.uk"),
        "x.user.pages.test": ("user.pages.test", "pages.test"),
        "192.0.2.7:8080": ("192.0.2.7", ""),
        "[::1]:80": ("[::1]", ""),
        "localhost": ("localhost", "localhost"),
    }
    site = urls.normalize_host(col("host"))
    suffix = urls.extract_public_suffix(site, ["pages.test"])
    hosts = table(spark, "host string", [[host] for host in expected])
    parsed = hosts.select(
        "host", urls.extract_registered_domain(site, suffix), suffix
    ).collect()
    assert {host: tuple(parts) for host, *parts in parsed} == expected


@pytest.mark.usefixtures("tiny_pieces")
@pytest.mark.parametrize(
    "special", [{"new.spam.example": (0, 0)}, {"hacked.good1.example": (500, 450)}]
)
def test_domain_prior_dominates_only_for_hosts_with_few_observations(spark, special):
    counts = {f"s{i}.spam.example": (20, 19) for i in range(6)}
    counts |= {f"s{i}.good{n}.example": (20, i % 2) for i in range(6) for n in range(6)}
    counts |= {"unlucky.good0.example": (1, 1), "new.good1.example": (0, 0)} | special
    labelled = [
        (host, i < bad) for host, (seen, bad) in counts.items() for i in range(seen)
    ]
    labelled += [(host, None) for host in counts]
    pages = [(i, f"http://{host}/") for i, (host, _) in enumerate(labelled)]
    pages += [(-1, "http://s0.spam.example/ok")] * 2 + [(None, None)]
    outcomes = [(i, is_bad) for i, (_, is_bad) in enumerate(labelled)] * 2 + [
        (None, True)
    ]

    input_dfs = table(spark, PAGES, pages), table(spark, OUTCOMES, outcomes)
    classified = classify_urls(*input_dfs, RULES).collect()
    assert len(classified) == len(pages)
    blocked = {row.host for row in classified if row.verdict == BLOCK}
    assert blocked == {host for host in counts if "spam" in host or "hacked" in host}
    assert {row.verdict for row in classified if row.page_id == -1} == {ALLOW}


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng, true_rates, sites = random.Random(10), {}, []
    for domain in range(150):
        mean = rng.betavariate(2, 4)
        for host in range(8):
            site, seen = f"h{host}.d{domain}.test", rng.randint(1, 12)
            true_rates[site] = rng.betavariate(20 * mean, 20 * (1 - mean))
            sites.append(
                (site, seen, sum(rng.random() < true_rates[site] for _ in range(seen)))
            )

    reputations = compute_site_reputations(
        table(spark, "site string, seen long, bad long", sites)
    )
    rates, bounds = (
        collect_column_by_key(reputations, "site", name)
        for name in ("bad_rate", "bad_rate_bound")
    )
    raw_mse = np.mean(
        [(bad / seen - true_rates[site]) ** 2 for site, seen, bad in sites]
    )
    assert (
        np.mean([(rates[site] - true_rates[site]) ** 2 for site in true_rates])
        < raw_mse / 3
    )
    assert (
        0.92 < np.mean([bounds[site] <= true_rates[site] for site in true_rates]) < 0.99
    )


def test_empty_pages_return_no_verdicts(spark):
    assert (
        classify_urls(
            table(spark, PAGES, []), table(spark, OUTCOMES, [(1, True)])
        ).collect()
        == []
    )
