"""Tests for the Bloom filter cascade and the URL filter. All hosts are made up."""

import pytest
from pyspark.sql.functions import col, expr

from reviewdock.llm.bloom_cascade import build_cascade
from reviewdock.llm.plans import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from reviewdock.llm.url_filter import filter_urls
from tests.compare import assert_matches
from tests.helpers import make_df, sort_rows, get_executed_plan, collect_sorted_rows
from tests.llm.odd_rows import with_conflicting_columns

PAGE_SCHEMA = "page_id BIGINT, url STRING"
BLOCKLIST = ["bad.example", "bad.example", "good.example/one", "listed.org", None, ""]
DEEPLY_NESTED_HOST = "a." * 3000 + "bad.example"

# Maps each URL to its expected (host, path, rule, verdict).
EXPECTED_VERDICTS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "bad.example/x": ("", "", None, "allow"),
    "http://A.NET/x?y#z": ("a.net", "/x", "net/", "block"),
    "http://a.net?/x": ("a.net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://example.net/en/": ("example.net", "/en/", "example.net/en/", "allow"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://É.example.com/DE/": ("É.example.com", "/DE/", None, "allow"),
    "x://example.com/de/\ny://org/": (
        "example.com",
        "/de/\ny://org/",
        "example.com/de/",
        "block",
    ),
    "http://listed.org/fr/1": ("listed.org", "/fr/1", "org/fr/", "allow"),
    "http://listed.org/en/1": ("listed.org", "/en/1", None, "block"),
    "http://me@www.BAD.example.:80": ("me@www.bad.example.:80", "", None, "block"),
    "http://notbad.example/": ("notbad.example", "/", None, "allow"),
    "http://good.example/one#x": ("good.example", "/one", None, "block"),
    "http://good.example/one/two": ("good.example", "/one/two", None, "allow"),
    f"http://{DEEPLY_NESTED_HOST}/": (DEEPLY_NESTED_HOST, "/", None, "block"),
}


def test_cascade_is_compact_and_exact_over_key_universe(spark):
    universe_df = spark.range(200_000).selectExpr("id", "string(id) AS key")
    cascade = build_cascade(universe_df.filter("id % 10 = 0"), universe_df)
    assert len(cascade.levels) >= 3
    assert sum(len(level.bits) for level in cascade.levels) < 2 * 20_000
    assert universe_df.filter(
        cascade.contains(col("key")) != expr("id % 10 = 0")
    ).isEmpty()


@pytest.mark.parametrize("max_cascade_bytes", [1000, 0])
def test_rules_take_precedence_over_blocklist(spark, max_cascade_bytes):
    pages = [*enumerate(EXPECTED_VERDICTS), *[(None, "http://listed.org/en/1")] * 2]
    verdicts_df = filter_urls(
        with_conflicting_columns(make_df(spark, pages, PAGE_SCHEMA)).repartition(2),
        make_df(spark, zip(BLOCKLIST), "key STRING"),
        URL_RULES,
        max_cascade_bytes=max_cascade_bytes,
    )
    assert ("Join" in get_executed_plan(verdicts_df)) == (max_cascade_bytes == 0)
    assert collect_sorted_rows(verdicts_df.drop("listed")) == sort_rows(
        (page_id, *EXPECTED_VERDICTS[url]) for page_id, url in pages
    )


def test_filters_corpus_in_single_stage(spark, recorded_larger):
    verdicts_df = url_verdicts(spark, recorded_larger)
    assert not any(
        node in get_executed_plan(verdicts_df)
        for node in ("Exchange", "Join", "Python", "Arrow")
    )
    assert_matches(verdicts_df, URL_VERDICTS_SQL, recorded_larger)


def test_handles_empty_pages_or_blocklist(spark):
    empty_blocklist_df = make_df(spark, [], "key STRING")
    blocklist_df = make_df(spark, zip(BLOCKLIST), "key STRING")
    assert (
        collect_sorted_rows(filter_urls(make_df(spark, [], PAGE_SCHEMA), blocklist_df))
        == []
    )
    verdicts_df = filter_urls(
        make_df(spark, [(1, "http://bad.example/")], PAGE_SCHEMA), empty_blocklist_df
    )
    assert collect_sorted_rows(verdicts_df) == [
        (1, "bad.example", "/", None, "allow", False)
    ]
