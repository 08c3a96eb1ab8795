"""URL filtering with a small set of manual rules and a blocklist of any size.

Uses only built-in Spark functions, and classifies the pages in a single stage without a join.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    explode,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from reviewdock.llm.bloom_cascade import CascadeTooLargeError, build_cascade
from reviewdock.llm.columns import let, text_or_empty
from reviewdock.storage import materialise

# Words that mark a domain as adult, gambling, pharmacy, spam or advertising.
BLOCKLIST_WORDS = (
    "adult",
    "porn",
    "xxx",
    "casino",
    "poker",
    "bets",
    "pills",
    "spam",
    "ads",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_cascade_bytes: int = 8 << 20,
) -> DataFrame:
    """Mark each (`page_id`, `url`) row as allowed or blocked, including duplicates and null ids.

    Returns `page_id`, `host`, `path`, the longest matching `rule` (the first in case of a tie),
    the `verdict`, and whether the URL is `listed`. Listed URLs are blocked if no rule matches.
    A URL that is null or lacks `://` has an empty host and path, and is allowed.

    A blocklist `key` is either a lowercase domain, which covers its subdomains, or a host plus an
    exact path. Blocklist lookups ignore the host's user info, port and trailing dot.
    Membership is tested with a Bloom filter cascade built over the lookup keys of all input pages.
    If the cascade would exceed `max_cascade_bytes`, a fallback join gives the same verdicts.
    """
    urls = _split_urls(pages)
    keys = _lookup_keys(col("host"), col("path"))
    all_keys = urls.select(explode(keys).alias("key"))
    try:
        cascade = build_cascade(blocklist, all_keys, max_cascade_bytes)
        flagged = urls.withColumn(
            "listed", exists(keys, lambda key: cascade.contains(key))
        )
    except CascadeTooLargeError:
        matches = (
            urls.select("host", "path", explode(keys).alias("key"))
            .join(blocklist.select("key"), "key", "left_semi")
            .select("host", "path", lit(True).alias("listed"))
        )
        flagged = urls.join(materialise(matches.distinct()), ["host", "path"], "left")
        flagged = flagged.fillna({"listed": False})

    blocklist_verdict = when(col("listed"), "block").otherwise("allow")
    return flagged.withColumn("fitting", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        coalesce("fitting.verdict", blocklist_verdict).alias("verdict"),
        "listed",
    )


def build_domain_blocklist(
    pages: DataFrame, words: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Build a blocklist of domains whose first label has a hyphen-delimited token in `words`."""
    word_pattern = "|".join(map(re.escape, words)) or "(?!)"
    return (
        _split_urls(pages)
        .select(explode(_domain_suffixes(_normalise_host(col("host")))).alias("key"))
        .filter(col("key").rlike(rf"^([^.]*-)?({word_pattern})(-[^.]*)?\."))
        .distinct()
    )


def _split_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    lowercase_host = translate(host, _UPPER_CASE, _UPPER_CASE.lower())
    return pages.select("page_id", lowercase_host.alias("host"), path.alias("path"))


def _lookup_keys(host: Column, path: Column) -> Column:
    """Return all blocklist keys that could match a URL."""
    keys = let(
        _normalise_host(host),
        lambda domain: array_append(_domain_suffixes(domain), concat(domain, path)),
    )
    return array_remove(keys, "")


def _normalise_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _domain_suffixes(host: Column) -> Column:
    """Return the host and its parent domains, up to the DNS limit of 127 labels."""
    depth = least(size(split(host, r"\.")), lit(127))
    return transform(
        sequence(lit(1), depth),
        lambda n_labels: call_function("substring_index", host, lit("."), -n_labels),
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    matched_rule = when(
        host == "", lit(None).cast("struct<rule string, verdict string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {rule.verdict!r}")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        outcome = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(is_match, outcome)
    return matched_rule
