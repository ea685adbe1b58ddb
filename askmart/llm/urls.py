"""Column expressions for parsing URLs and matching them against allow/block rules."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

# Country-code second-level domains that act as public suffixes, such as "co.uk" or "com.br".
_COUNTRY_SUFFIX_PATTERN = r"\A(ac|co|com|edu|gov|go|ne|net|or|org)\.[a-z]{2}\z"
_IP_ADDRESS_PATTERN = r"\A([0-9.]+|\[.*\])\z"


class UrlRule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return translate(_extract_url_part(url, 1), uppercase, uppercase.lower())


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null. Block rules win ties."""

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        return when(is_match, struct(name.alias("rule"), verdict.alias("verdict")))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), no_match)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(host, r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")


def extract_public_suffix(hostname: Column, suffixes: Collection[str] = ()) -> Column:
    """Extract the public suffix of a hostname, or an empty string for an IP address.

    Uses the longest match in ``suffixes``, then a country-code second-level domain, then the TLD.
    """
    last_two_labels = substring_index(hostname, ".", -2)
    suffix = when(hostname.rlike(_IP_ADDRESS_PATTERN), "")
    for num_labels in sorted({s.count(".") + 1 for s in suffixes}, reverse=True):
        candidate = substring_index(hostname, ".", -num_labels)
        suffix = suffix.when(candidate.isin(*suffixes), candidate)
    suffix = suffix.when(
        last_two_labels.rlike(_COUNTRY_SUFFIX_PATTERN), last_two_labels
    )
    return suffix.otherwise(substring_index(hostname, ".", -1))


def extract_registered_domain(hostname: Column, suffix: Column) -> Column:
    """Extract the registered domain (eTLD+1). IP addresses and bare suffixes are returned as is."""
    prefix = substring(hostname, lit(1), length(hostname) - length(suffix) - 1)
    domain = concat_ws(".", substring_index(prefix, ".", -1), suffix)
    return when((suffix == "") | (suffix == hostname), hostname).otherwise(domain)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), lit(""))
