"""Plans that run each streaming aggregation to the end of the recorded stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewdock.plans.sandbox import Sandbox
from reviewdock.plans.shared_sql import (
    DELIVERIES_SQL,
    PARSED_DELIVERIES_SQL,
    VALID_DELIVERIES_SQL,
)
from reviewdock.streaming.pages import (
    HotPages,
    LatestReviews,
    NegativeBursts,
    PageTotals,
    TrendingPages,
    WindowSentiment,
)
from reviewdock.streaming.publishers import (
    InvalidRateAlerts,
    RegionThroughput,
    SilentPublishers,
)
from reviewdock.streaming.runner import CONTINUOUSLY
from reviewdock.streaming.summary import RunningSummary


def _run_backlog_report(sandbox: Sandbox, summary: RunningSummary) -> DataFrame:
    """Process all deliveries as a backlog and return the report."""
    summary.start(sandbox.subscription()).awaitTermination()
    return summary.read()


def _run_incremental_report(sandbox: Sandbox, summary: RunningSummary) -> DataFrame:
    """Merge deliveries in micro-batches as they arrive and return the report."""
    topic = sandbox.topic_in_thirds()
    topic.feed(summary.start(topic.subscription(), CONTINUOUSLY))
    return summary.read() if summary.view is None else sandbox.spark.table(summary.view)


def upsert_page_totals(spark: SparkSession, capture: str) -> DataFrame:
    """Seed per-page running totals from the stored reviews, then merge in each micro-batch."""
    sandbox = Sandbox(spark, capture)
    totals = PageTotals(spark, sandbox.folder, view=sandbox.table_name("page_totals"))
    totals.seed(sandbox.stored_reviews())
    return _run_incremental_report(sandbox, totals)


PAGE_TOTALS_SQL = f"""
    SELECT url, count(*) AS reviews, count(*) FILTER (page_score > 5) AS positive_reviews,
           sum(page_score)::BIGINT AS score_sum,
           min(page_score) AS min_score, max(page_score) AS max_score
    FROM (SELECT url, page_score FROM stored_reviews
          UNION ALL SELECT url, page_score FROM {VALID_DELIVERIES_SQL})
    WHERE url IS NOT NULL AND page_score IS NOT NULL GROUP BY url"""


def upsert_latest_review(spark: SparkSession, capture: str) -> DataFrame:
    """Upsert the latest review for each page, handling late and out-of-order messages."""
    sandbox = Sandbox(spark, capture)
    return _run_incremental_report(
        sandbox,
        LatestReviews(spark, sandbox.folder, view=sandbox.table_name("latest_reviews")),
    )


LATEST_REVIEWS_SQL = f"""
    SELECT DISTINCT ON (url)
           url, message_id, event_time, page_score::BIGINT AS page_score, sentiment
    FROM {VALID_DELIVERIES_SQL} ORDER BY url, event_time DESC, message_id DESC, page_score DESC"""


def stream_minute_sentiment(spark: SparkSession, capture: str) -> DataFrame:
    """Return per-minute positive and negative review counts and mean score from the file sink."""
    sandbox = Sandbox(spark, capture)
    return _run_incremental_report(sandbox, WindowSentiment(spark, sandbox.folder))


MINUTE_SENTIMENT_SQL = f"""
    SELECT window_start, count(*) FILTER (page_score > 5) AS positive_reviews,
           count(*) FILTER (page_score <= 5) AS negative_reviews,
           avg(page_score) FILTER (page_score BETWEEN 0 AND 10) AS mean_score
    FROM {VALID_DELIVERIES_SQL} WHERE NOT is_expired GROUP BY window_start"""


def stream_region_throughput(spark: SparkSession, capture: str) -> DataFrame:
    """Compute delivery count, payload bytes and peak rate per publisher region and minute."""
    sandbox = Sandbox(spark, capture)
    return _run_backlog_report(
        sandbox, RegionThroughput(spark, sandbox.folder, sandbox.publishers())
    )


REGION_THROUGHPUT_SQL = f"""
    SELECT region_name, date_trunc('minute', second) AS minute_start,
           sum(n)::BIGINT AS deliveries, sum(bytes)::BIGINT AS payload_bytes,
           max(n) AS peak_per_second
    FROM (SELECT coalesce(region_name, 'unknown') AS region_name,
                 date_trunc('second', delivery_time) AS second,
                 count(*) AS n, coalesce(sum(strlen(payload)), 0) AS bytes
          FROM {DELIVERIES_SQL} LEFT JOIN publishers USING (publisher_id) GROUP BY ALL)
    GROUP BY ALL"""


def stream_invalid_rate_alerts(spark: SparkSession, capture: str) -> DataFrame:
    """Flag 10-minute windows where a publisher's invalid rate is >= 20% and invalid count >= 2."""
    sandbox = Sandbox(spark, capture)
    return _run_backlog_report(sandbox, InvalidRateAlerts(spark, sandbox.folder))


INVALID_RATE_ALERTS_SQL = f"""
    SELECT publisher_id, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
           count(*) AS deliveries, count(*) FILTER (NOT is_valid) AS invalid_deliveries,
           invalid_deliveries / deliveries AS invalid_share
    FROM {PARSED_DELIVERIES_SQL} GROUP BY 1, 2
    HAVING invalid_deliveries >= 2 AND 5 * invalid_deliveries >= deliveries"""


def stream_silent_publishers(spark: SparkSession, capture: str) -> DataFrame:
    """Detect publisher inactivity gaps longer than five minutes, including ongoing ones."""
    sandbox = Sandbox(spark, capture)
    return _run_backlog_report(sandbox, SilentPublishers(spark, sandbox.folder))


SILENCES_SQL = f"""
    SELECT publisher_id, event_time AS silent_from,
           lead(event_time) OVER (PARTITION BY publisher_id ORDER BY event_time) AS silent_until
    FROM {DELIVERIES_SQL}
    QUALIFY publisher_id IS NOT NULL
        AND coalesce(silent_until, max(event_time) OVER ()) > event_time + INTERVAL 5 MINUTE"""


def stream_trending_pages(spark: SparkSession, capture: str) -> DataFrame:
    """Rank the top ten pages by review count in five-minute windows that slide every minute."""
    sandbox = Sandbox(spark, capture)
    return _run_backlog_report(sandbox, TrendingPages(spark, sandbox.folder))


TRENDING_PAGES_SQL = f"""
    SELECT start AS window_start,
           (row_number() OVER (PARTITION BY start ORDER BY count(*) DESC, url))::INT AS place,
           url, count(*) AS reviews, count(*) FILTER (page_score > 5) AS positive_reviews
    FROM (SELECT url, page_score, window_start - to_minutes(unnest(range(5))) AS start
          FROM {VALID_DELIVERIES_SQL})
    GROUP BY start, url QUALIFY place <= 10"""


def stream_negative_bursts(spark: SparkSession, capture: str) -> DataFrame:
    """Detect bursts of five or more negative reviews of a page, with gaps of at most one minute."""
    sandbox = Sandbox(spark, capture)
    return _run_backlog_report(sandbox, NegativeBursts(spark, sandbox.folder))


NEGATIVE_BURSTS_SQL = f"""
    SELECT url, min(event_time) AS burst_start, max(event_time) AS burst_end,
           count(*) AS negative_reviews, min(page_score) AS min_score
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY url ORDER BY event_time) AS burst
          FROM (SELECT url, event_time, page_score,
                       event_time > lag(event_time) OVER (PARTITION BY url ORDER BY event_time)
                                    + INTERVAL 60 SECOND AS opens
                FROM {VALID_DELIVERIES_SQL} WHERE page_score <= 5))
    GROUP BY url, burst HAVING count(*) >= 5"""


def approx_hot_pages(spark: SparkSession, capture: str) -> DataFrame:
    """Find pages with at least 1% of all reviews, counted to within 0.1% using bounded state."""
    sandbox = Sandbox(spark, capture)
    return _run_incremental_report(sandbox, HotPages(spark, sandbox.folder))
