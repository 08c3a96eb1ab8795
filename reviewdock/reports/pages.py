"""Page and site rating reports. Each uses map-side partial aggregation before shuffling."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from reviewdock.functions.base import RowFunction
from reviewdock.functions.sentiment import is_positive
from reviewdock.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    floor_time,
    period_number,
)
from reviewdock.functions.urls import extract_host
from reviewdock.operators.apply import apply_function
from reviewdock.operators.parse import valid_records
from reviewdock.schema import HIGHEST_SCORE, LOWEST_SCORE, STORED_REVIEW

_SCORE_RANGE = range(LOWEST_SCORE, HIGHEST_SCORE + 1)

# 2^14 registers give a sketch of at most 16 KB with a standard error of 0.8%.
_SKETCH_BITS = 14


def summarise_pages(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each page's valid review counts by source, positive share, and mean and median score.

    The mean and exact median use in-range scores only. The median comes from a cumulative
    histogram, which avoids collecting or sorting a page's scores.
    """
    payloads = lines.selectExpr("payload", "true AS from_file").unionByName(
        deliveries.selectExpr("payload", "false AS from_file")
    )
    cumulative_counts = [
        f"count_if(page_score BETWEEN {LOWEST_SCORE} AND {score})"
        for score in _SCORE_RANGE
    ]
    in_range_score = (
        f"IF(page_score BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}, page_score, NULL)"
    )
    page_stats = (
        valid_records(payloads)
        .groupBy("url")
        .agg(
            expr("count_if(from_file) AS file_reviews"),
            expr("count_if(NOT from_file) AS stream_reviews"),
            _fraction_where(is_positive()).alias("positive_share"),
            expr(f"avg({in_range_score}) AS mean_score"),
            expr(f"array({', '.join(cumulative_counts)}) AS up_to"),
        )
    )
    score_count = "element_at(up_to, -1)"
    lower_index = f"size(filter(up_to, n -> 2 * n < {score_count}))"
    upper_index = f"size(filter(up_to, n -> 2 * n <= {score_count}))"
    median = f"IF({score_count} > 0, {LOWEST_SCORE} + ({lower_index} + {upper_index}) / 2, NULL)"
    return page_stats.withColumn("median_score", expr(median)).drop("up_to")


def compute_daily_trend(reviews: DataFrame) -> DataFrame:
    """Compute the daily and rolling seven-day share of positive scores per site and UTC day."""
    daily_counts = (
        reviews.filter(
            "url IS NOT NULL AND page_score IS NOT NULL AND processing_time IS NOT NULL"
        )
        .groupBy(
            extract_host("url").alias("host"),
            period_number("processing_time", DAY).alias("day"),
        )
        .agg(count("*").alias("reviews"), count_if(is_positive()).alias("positive"))
    )
    week_window = Window.partitionBy("host").orderBy("day").rangeBetween(-6, 0)
    week_reviews = F.sum("reviews").over(week_window)
    return daily_counts.select(
        "host",
        expr("date_from_unix_date(int(day)) AS review_day"),
        "reviews",
        expr("positive / reviews AS positive_share"),
        week_reviews.alias("week_reviews"),
        (F.sum("positive").over(week_window) / week_reviews).alias(
            "week_positive_share"
        ),
    )


def rank_worst_pages(
    reviews: DataFrame, top_n: int = 3, min_reviews: int = 5
) -> DataFrame:
    """Return each site's `top_n` pages by share of negative scores, for triage."""
    page_stats = (
        reviews.filter("url IS NOT NULL AND page_score IS NOT NULL")
        .groupBy("url")
        .agg(
            count("*").alias("reviews"),
            _fraction_where(~is_positive()).alias("negative_share"),
        )
        .filter(col("reviews") >= min_reviews)
        .withColumn("host", extract_host("url"))
    )
    # Spark applies the per-site limit within each task before shuffling for the ranking.
    rank_window = Window.partitionBy("host").orderBy(
        desc("negative_share"), desc("reviews"), "url"
    )
    return (
        page_stats.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("host", "place", "url", "reviews", "negative_share")
    )


def count_label_changes(reviews: DataFrame, function: RowFunction) -> DataFrame:
    """Preview relabelling with `function`, counting reviews and pages per old and new label."""
    relabelled_df = apply_function(
        reviews.withColumn("old_sentiment", col("sentiment")), function, STORED_REVIEW
    )
    return (
        relabelled_df.groupBy("old_sentiment", col("sentiment").alias("new_sentiment"))
        .agg(count("*").alias("reviews"), count_distinct("url").alias("pages"))
        .withColumn("changed", expr("old_sentiment IS DISTINCT FROM new_sentiment"))
        .select("old_sentiment", "new_sentiment", "changed", "reviews", "pages")
    )


def build_page_sketches(deliveries: DataFrame) -> DataFrame:
    """Build per-minute counts of valid deliveries and storable HyperLogLog sketches of URLs."""
    # Hash the URLs first: sketches ignore the empty string, which must count as a URL.
    sketch = hll_sketch_agg(xxhash64("url"), _SKETCH_BITS)
    return (
        valid_records(deliveries)
        .groupBy(floor_time("event_time", MINUTE).alias("minute_start"))
        .agg(count("*").alias("deliveries"), sketch.alias("sketch"))
    )


def estimate_distinct_pages(sketches: DataFrame) -> DataFrame:
    """Estimate distinct pages per minute, hour and overall from `build_page_sketches` output."""

    def build_period(grain: str, duration: timedelta | None) -> Column:
        start = lit(EPOCH) if duration is None else floor_time("minute_start", duration)
        return struct(lit(grain).alias("grain"), start.alias("period_start"))

    periods = array(
        build_period("minute", MINUTE),
        build_period("hour", HOUR),
        build_period("all", None),
    )
    return (
        sketches.select(inline(periods), "deliveries", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_pages"),
        )
    )


def _fraction_where(condition: Column) -> Column:
    return count_if(condition) / count("*")
