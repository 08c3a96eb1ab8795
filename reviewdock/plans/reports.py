"""Plans for the batch reports on page ratings and stream health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewdock.operators.parse import valid_records
from reviewdock.plans.sandbox import Sandbox
from reviewdock.plans.shared_sql import (
    DELIVERIES_SQL,
    PARSED_DELIVERIES_SQL,
    STORED_SQL,
    VALID_DELIVERIES_SQL,
    VALID_LINES_SQL,
)
from reviewdock.reports import pages, stream_health
from reviewdock.reports.fair_scores import compute_adjusted_scores
from reviewdock.sources.capture import Capture

_HOST_SQL = "lower(regexp_extract(url, '://([^/?#:]*)', 1)) AS host"


def page_sentiment_summary(spark: SparkSession, capture: str) -> DataFrame:
    """Aggregate ratings per page across the uploaded files and the stream."""
    source = Capture(spark, capture)
    return pages.summarise_pages(source.uploaded_lines(), source.deliveries())


PAGE_RATINGS_SQL = f"""
    SELECT url, count(*) FILTER (from_file) AS file_reviews,
           count(*) FILTER (NOT from_file) AS stream_reviews,
           avg((page_score > 5)::INT) AS positive_share,
           avg(page_score) FILTER (page_score BETWEEN 0 AND 10) AS mean_score,
           median(page_score) FILTER (page_score BETWEEN 0 AND 10) AS median_score
    FROM (SELECT url, page_score, true AS from_file FROM {VALID_LINES_SQL}
          UNION ALL SELECT url, page_score, false FROM {VALID_DELIVERIES_SQL})
    GROUP BY url"""


def host_daily_trend(spark: SparkSession, capture: str) -> DataFrame:
    """Compute each host's daily and rolling seven-day share of positive stored reviews."""
    return pages.compute_daily_trend(Capture(spark, capture).stored_reviews())


DAILY_TREND_SQL = f"""
    SELECT host, review_day, reviews, positive / reviews AS positive_share,
           (sum(reviews) OVER week)::BIGINT AS week_reviews,
           sum(positive) OVER week / sum(reviews) OVER week AS week_positive_share
    FROM (SELECT {_HOST_SQL}, processing_time::DATE AS review_day, count(*) AS reviews,
                 count(*) FILTER (page_score > 5) AS positive
          FROM {STORED_SQL}
          WHERE url IS NOT NULL AND page_score IS NOT NULL AND processing_time IS NOT NULL
          GROUP BY ALL)
    WINDOW week AS (PARTITION BY host ORDER BY review_day RANGE INTERVAL 6 DAY PRECEDING)"""


def worst_pages_per_host(spark: SparkSession, capture: str) -> DataFrame:
    """Rank each host's top three pages by negative share, among pages with five or more reviews."""
    return pages.rank_worst_pages(Capture(spark, capture).stored_reviews())


WORST_PAGES_SQL = f"""
    SELECT host,
           (row_number() OVER (
               PARTITION BY host ORDER BY negative_share DESC, reviews DESC, url))::INT AS place,
           url, reviews, negative_share
    FROM (SELECT {_HOST_SQL}, url, count(*) AS reviews,
                 count(*) FILTER (page_score <= 5) / count(*) AS negative_share
          FROM stored_reviews WHERE url IS NOT NULL AND page_score IS NOT NULL GROUP BY url)
    WHERE reviews >= 5 QUALIFY place <= 3"""


def adjust_page_scores(spark: SparkSession, capture: str) -> DataFrame:
    """Compute page scores from the stream, adjusted for publisher bias."""
    return compute_adjusted_scores(valid_records(Capture(spark, capture).deliveries()))


_ITERATIONS_SQL = "".join(
    f""",
    pages_{i} AS MATERIALIZED (
        SELECT url, count(*) AS reviews, avg(page_score) AS mean_score, any_value(m) AS overall,
               sum(page_score - m - effect) / (count(*) + 5) AS effect
        FROM scored JOIN publishers_{i - 1} USING (publisher_id) GROUP BY url),
    publishers_{i} AS MATERIALIZED (
        SELECT publisher_id, sum(page_score - m - effect) / (count(*) + 5) AS effect
        FROM scored JOIN pages_{i} USING (url) GROUP BY publisher_id)"""
    for i in range(1, 11)
)

ADJUSTED_SCORES_SQL = f"""
    WITH scored AS MATERIALIZED (
        SELECT url, publisher_id, page_score, avg(page_score) OVER () AS m
        FROM {VALID_DELIVERIES_SQL} WHERE publisher_id IS NOT NULL AND page_score BETWEEN 0 AND 10),
    publishers_0 AS (SELECT DISTINCT publisher_id, 0::DOUBLE AS effect FROM scored){_ITERATIONS_SQL}
    SELECT url, reviews, mean_score, overall + effect AS adjusted_score FROM pages_10"""


def approx_distinct_pages(spark: SparkSession, capture: str) -> DataFrame:
    """Estimate distinct pages reviewed per minute, per hour and overall from stored sketches."""
    sandbox = Sandbox(spark, capture)
    sketches_table = sandbox.table("page_sketches")
    sketches_table.append(pages.build_page_sketches(sandbox.deliveries()))
    return pages.estimate_distinct_pages(sketches_table.read())


def approx_delivery_lag(spark: SparkSession, capture: str) -> DataFrame:
    """Estimate the median and tail publish-to-delivery latency for each publisher region."""
    source = Capture(spark, capture)
    return stream_health.compute_delivery_lag(source.deliveries(), source.publishers())


def subscription_backlog(spark: SparkSession, capture: str) -> DataFrame:
    """Compute the subscription backlog and redelivered message count per minute."""
    return stream_health.compute_backlog_by_minute(Capture(spark, capture).deliveries())


BACKLOG_SQL = f"""
    WITH messages AS (
        SELECT min(event_time) AS sent, min(delivery_time) AS received,
               count(DISTINCT delivery_time) > 1 AS again
        FROM {DELIVERIES_SQL} GROUP BY message_id),
    minutes AS (
        SELECT date_trunc('minute', sent) AS minute_start, count(*) AS published,
               count(*) FILTER (again) AS redelivered
        FROM messages GROUP BY 1)
    SELECT minutes.*, count(sent) AS backlog, min(sent) AS oldest_waiting
    FROM minutes LEFT JOIN messages
      ON sent < minute_start + INTERVAL 1 MINUTE AND received >= minute_start + INTERVAL 1 MINUTE
    GROUP BY ALL"""


def payload_key_drift(spark: SparkSession, capture: str) -> DataFrame:
    """Report each observed JSON key's delivery count, publisher count and first/last seen times."""
    return stream_health.summarise_key_usage(Capture(spark, capture).deliveries())


KEY_USAGE_SQL = f"""
    SELECT key_name, key_name IN ('url', 'page_score') AS declared, count(*) AS deliveries,
           count(DISTINCT publisher_id) AS publisher_count,
           min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS key_name FROM {PARSED_DELIVERIES_SQL})
    GROUP BY key_name"""
