"""Stream health reports from recorded deliveries: latency, backlog and schema drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    percentile_approx,
    zeroifnull,
)

from reviewdock.functions.times import MINUTE, period_number
from reviewdock.operators.parse import object_keys, valid_records
from reviewdock.operators.regions import with_region
from reviewdock.schema import PAGE_REVIEW, RecordSchema
from reviewdock.storage import materialise

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def count_per_window(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per `window_start`, with one count column for each named DataFrame."""
    tagged_dfs = [
        df.select("window_start", lit(name).alias("place"))
        for name, df in dfs_by_name.items()
    ]
    counts = [count_if(col("place") == name).alias(name) for name in dfs_by_name]
    return (
        reduce(DataFrame.unionByName, tagged_dfs).groupBy("window_start").agg(*counts)
    )


def count_lateness_outcomes(
    deliveries: DataFrame,
    window_minutes: Sequence[int] = (1, 5, 15),
    lateness_minutes: Sequence[int] = (0, 1, 5, 15, 60),
) -> DataFrame:
    """Count on-time, late and expired reviews for each window size and allowed lateness.

    All thresholds are whole minutes, so deliveries are aggregated once by event time minute and
    watermark minute, and each setting is evaluated against those counts.
    """
    settings_sql = ", ".join(
        f"struct({size} AS window_minutes, {lateness} AS lateness_minutes)"
        for size, lateness in product(window_minutes, lateness_minutes)
    )
    counts = (
        valid_records(deliveries)
        .groupBy(
            period_number("event_time", MINUTE).alias("minute"),
            period_number("source_watermark", MINUTE).alias("watermark"),
        )
        .agg(count("*").alias("reviews"))
    )
    # Add a zero-count row so that every setting is reported even when there are no reviews.
    placeholder_df = deliveries.sparkSession.sql(
        "SELECT 0L AS minute, NULL AS watermark, 0L AS reviews"
    )
    minutes_past_end = (
        "watermark - (minute - pmod(minute, window_minutes) + window_minutes)"
    )
    return (
        counts.unionByName(placeholder_df)
        .selectExpr("*", f"inline(array({settings_sql}))")
        .selectExpr("*", f"coalesce({minutes_past_end}, -1) AS past_end")
        .selectExpr("*", "past_end >= lateness_minutes AS lost")
        .groupBy("window_minutes", "lateness_minutes")
        .agg(
            expr("sum(IF(past_end < 0, reviews, 0)) AS on_time"),
            expr("sum(IF(past_end >= 0 AND NOT lost, reviews, 0)) AS late_kept"),
            expr("sum(IF(lost, reviews, 0)) AS expired"),
            expr(
                "count(DISTINCT IF(lost, floor(minute / window_minutes), NULL)) AS windows_hit"
            ),
        )
    )


def compute_backlog_by_minute(deliveries: DataFrame) -> DataFrame:
    """Count published, redelivered and backlogged messages per publish minute.

    A message is in the end-of-minute backlog from its publish minute (inclusive) to its first
    delivery minute (exclusive). A delta is emitted at each end of that interval and summed over
    later minutes, so the cost does not depend on how long messages stay in the backlog.
    """
    messages = deliveries.groupBy("message_id").agg(
        F.min("event_time").alias("published_at"),
        period_number(F.min("event_time"), MINUTE).alias("sent"),
        period_number(F.min("delivery_time"), MINUTE).alias("received"),
        expr("int(min(delivery_time) < max(delivery_time)) AS again"),
    )
    deltas = messages.selectExpr(
        """stack(2, sent,     1, again, -int(sent < received), NULL,
                    received, 0, 0,      int(sent < received), published_at)
           AS (minute, published, redelivered, waits_ended, oldest_received)"""
    )
    minute_stats = materialise(
        deltas.groupBy("minute").agg(
            *(
                F.sum(name).alias(name)
                for name in ("published", "redelivered", "waits_ended")
            ),
            F.min("oldest_received").alias("oldest_received"),
        )
    )
    return (
        _with_later_totals(minute_stats)
        .filter("published > 0")
        .selectExpr(
            "timestamp_seconds(minute * 60) AS minute_start",
            "published",
            "redelivered",
            "backlog",
            "IF(backlog > 0, oldest, NULL) AS oldest_waiting",
        )
    )


def _with_later_totals(minute_stats: DataFrame) -> DataFrame:
    """Add the sum of `waits_ended` and the earliest `oldest_received` over all later minutes.

    Aggregates are computed within each day and across days separately, so a window partition holds
    at most one day of minutes, or one row per day.
    """

    def add_reverse_totals(
        df: DataFrame, order_col: str, *partition_cols: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                f"waits_after_{order_col}": zeroifnull(
                    F.sum("waits_ended").over(window)
                ),
                f"oldest_after_{order_col}": F.min("oldest_received").over(window),
            }
        )

    minute_stats = minute_stats.withColumn("day", expr("minute DIV 1440"))
    daily_stats = minute_stats.groupBy("day").agg(
        F.sum("waits_ended").alias("waits_ended"),
        F.min("oldest_received").alias("oldest_received"),
    )
    later_day_totals = add_reverse_totals(daily_stats, "day").drop(
        "waits_ended", "oldest_received"
    )
    return (
        add_reverse_totals(minute_stats, "minute", "day")
        .join(later_day_totals, "day")
        .selectExpr(
            "*",
            "waits_after_minute + waits_after_day AS backlog",
            "least(oldest_after_minute, oldest_after_day) AS oldest",
        )
    )


def compute_delivery_lag(deliveries: DataFrame, publishers: DataFrame) -> DataFrame:
    """Compute the p50, p95, p99 and maximum publish-to-delivery lag per publisher region.

    Each task builds a quantile sketch, which avoids shuffling all of a region's lags to one task.
    """
    lags = deliveries.selectExpr(
        "publisher_id", "unix_micros(delivery_time) - unix_micros(event_time) AS lag"
    )
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        with_region(lags, publishers)
        .groupBy("region_name")
        .agg(
            count("*").alias("deliveries"),
            *(quantiles[i].alias(f"p{p}_lag_us") for i, p in enumerate(percentiles)),
            F.max("lag").alias("max_lag_us"),
        )
    )


def summarise_key_usage(
    deliveries: DataFrame, schema: RecordSchema = PAGE_REVIEW
) -> DataFrame:
    """Summarise top-level JSON key usage to detect new or misspelled keys that parsing ignores."""
    key_stats = (
        object_keys(deliveries)
        .groupBy("key_name")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("publisher_id").alias("publisher_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    is_declared = col("key_name").isin(schema.parsed.names).alias("declared")
    return key_stats.select("key_name", is_declared, *key_stats.columns[1:])
