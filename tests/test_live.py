"""Tests that streaming aggregates are independent of batching, arrival order and restarts."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reviewdock import read_subscription
from reviewdock.plans import live
from reviewdock.sources.capture import Capture
from reviewdock.streaming import pages, publishers
from tests.compare import assert_matches
from tests.helpers import (
    at,
    crashing,
    make_delivery,
    publish,
    review,
    collect_sorted_rows,
)
from tests.plain_parser import parse_review

EXPECTED = {
    pages.PageTotals: live.PAGE_TOTALS_SQL,
    pages.LatestReviews: live.LATEST_REVIEWS_SQL,
    pages.WindowSentiment: live.MINUTE_SENTIMENT_SQL,
    pages.TrendingPages: live.TRENDING_PAGES_SQL,
    pages.NegativeBursts: live.NEGATIVE_BURSTS_SQL,
    publishers.RegionThroughput: live.REGION_THROUGHPUT_SQL,
    publishers.InvalidRateAlerts: live.INVALID_RATE_ALERTS_SQL,
    publishers.SilentPublishers: live.SILENCES_SQL,
}


@pytest.fixture
def merge(spark, tmp_path):
    """Return a function that publishes a batch and waits for a summary to process it."""

    def publish_and_process(summary, deliveries):
        publish(tmp_path / "topic", deliveries)
        summary.start(
            read_subscription(spark, str(tmp_path / "topic"))
        ).awaitTermination()
        return summary

    return publish_and_process


@pytest.mark.parametrize("kind", EXPECTED)
def test_results_are_unaffected_by_out_of_order_batches_and_crash(
    spark, tmp_path, odd, merge, kind
):
    capture = Capture(spark, odd)

    def create_summary():
        extra_args = (
            [capture.publishers()] if kind is publishers.RegionThroughput else []
        )
        summary = kind(spark, str(tmp_path / "job"), *extra_args)
        if kind is pages.PageTotals:
            summary.seed(capture.stored_reviews())
        return summary

    deliveries = pq.read_table(f"{odd}/review_messages.parquet").to_pylist()
    random.Random(1).shuffle(deliveries)
    merge(create_summary(), deliveries[:100])
    with crashing(after_renames=2):
        merge(create_summary(), deliveries[100:250])
    assert_matches(
        merge(create_summary(), deliveries[250:]).read(), EXPECTED[kind], odd
    )


def test_readers_see_one_row_per_page_and_keep_snapshot_across_merges(
    spark, tmp_path, merge, table_name
):
    totals = pages.PageTotals(spark, str(tmp_path / "job"), view=table_name())
    merge(totals, [make_delivery(1)])
    snapshot_dfs = [totals.read(), spark.table(totals.view)]
    for score in range(4):
        merge(totals, [make_delivery(1, payload=review("a", score))])
    assert [collect_sorted_rows(df) for df in snapshot_dfs] == [
        [("a", 1, 1, 6, 6, 6)]
    ] * 2
    assert collect_sorted_rows(spark.newSession().table(totals.view)) == [
        ("a", 5, 1, 12, 0, 6)
    ]

    with crashing(after_renames=2):
        merge(totals, [make_delivery(2, payload=review("b"))])
    totals.start(read_subscription(spark, str(tmp_path / "topic"))).awaitTermination()
    assert collect_sorted_rows(spark.table(totals.view), "url", "reviews") == [
        ("a", 5),
        ("b", 1),
    ]


@pytest.mark.parametrize("kind", [pages.WindowSentiment, publishers.InvalidRateAlerts])
def test_counters_do_not_use_state_store(spark, tmp_path, merge, kind):
    merge(kind(spark, str(tmp_path / "job")), [make_delivery(1)])
    assert not (tmp_path / "job" / "progress" / "state").exists()


def test_late_review_merges_two_bursts(spark, tmp_path, merge):
    bursts = pages.NegativeBursts(spark, str(tmp_path / "job"), min_reviews=2)
    event_times = [0, 60, 180, 200, 260.000001]
    merge(
        bursts,
        [make_delivery(1, time, review("a", 5)) for time in event_times]
        + [make_delivery(2, 120)],
    )
    assert collect_sorted_rows(bursts.read()) == [
        ("a", at(0), at(60), 2, 5),
        ("a", at(180), at(200), 2, 5),
    ]
    merge(bursts, [make_delivery(3, 120, review("a", -1))])
    assert collect_sorted_rows(bursts.read()) == [("a", at(0), at(200), 5, -1)]


def test_recent_trends_match_tail_of_full_report(spark, tmp_path, merge):
    trends = pages.TrendingPages(spark, str(tmp_path / "job"), places=1)
    url_by_time = {0: "b", 61: "b", 120: "a"}
    merge(
        trends,
        [make_delivery(1, time, review(url)) for time, url in url_by_time.items()],
    )
    expected = [(at(60), 1, "a", 1, 1), (at(120), 1, "a", 1, 1)]
    assert (
        collect_sorted_rows(trends.read_since(at(30)))
        == collect_sorted_rows(trends.read())[-2:]
        == expected
    )


def test_late_message_splits_inactivity_gap(spark, tmp_path, merge):
    gaps = publishers.SilentPublishers(spark, str(tmp_path / "job"))
    merge(gaps, [make_delivery(1, 0), make_delivery(2, 300), make_delivery(3, 1000)])
    assert collect_sorted_rows(gaps.read()) == [(1, at(300), at(1000))]
    merge(gaps, [make_delivery(4, 700), make_delivery(5, 1301, publisher=None)])
    assert collect_sorted_rows(gaps.read()) == [
        (1, at(300), at(700)),
        (1, at(1000), None),
    ]


def test_hot_page_error_bounds_hold_when_page_is_rare_in_some_batches(
    spark, tmp_path, merge
):
    hot_pages = pages.HotPages(spark, str(tmp_path / "job"), share=0.1, counters=20)
    exact_counts = Counter()
    for batch in range(4):
        urls = [f"{batch}/{i % 30}" for i in range(150)]
        urls += ["steady"] * 25 + [""] * (4, 50)[batch % 2]
        exact_counts.update(urls)
        merge(hot_pages, [make_delivery(1, payload=review(url)) for url in urls])
        assert hot_pages.table.read().count() <= 21
        assert_hot_pages(
            collect_sorted_rows(hot_pages.read()), exact_counts, share=0.1, error=1 / 21
        )


@pytest.mark.parametrize("capture", ["recorded_larger", "odd"])
def test_hot_page_error_bounds_hold_on_capture(spark, request, capture):
    capture_dir = request.getfixturevalue(capture)
    payloads = pq.read_table(f"{capture_dir}/review_messages.parquet")[
        "payload"
    ].to_pylist()
    exact_counts = Counter(
        url for url, _, reason in map(parse_review, payloads) if reason is None
    )
    assert_hot_pages(
        collect_sorted_rows(live.approx_hot_pages(spark, capture_dir)),
        exact_counts,
        share=0.01,
        error=0.001,
    )


def assert_hot_pages(rows, exact_counts, share, error):
    total = exact_counts.total()
    assert {url for url in exact_counts if exact_counts[url] >= share * total} <= {
        url for url, *_ in rows
    }
    for url, estimate, reported_total in rows:
        assert reported_total == total
        assert (
            share * total / 2
            <= estimate
            <= exact_counts[url]
            <= estimate + error * total
        )
