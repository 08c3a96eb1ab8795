"""Streaming metrics for reviewed pages.

Every valid delivery is counted, including duplicates. URLs are compared without normalization.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    lag,
    lit,
    nth_value,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from reviewdock.functions.sentiment import (
    is_score_in_range,
    is_positive,
    sentiment_label,
)
from reviewdock.functions.times import MINUTE, floor_time, to_micros, shift_time
from reviewdock.operators.parse import valid_records
from reviewdock.operators.windows import Windows
from reviewdock.sinks.load import Load
from reviewdock.storage import Location
from reviewdock.streaming.summary import RunningSummary, build_merge_measures


class PageTotals(RunningSummary):
    """Running review counts and score aggregates per page."""

    keys = ("url",)
    measures = {
        **build_merge_measures("sum", "reviews", "positive_reviews", "score_sum"),
        **build_merge_measures("min", "min_score"),
        **build_merge_measures("max", "max_score"),
    }

    def seed(self, stored_reviews: DataFrame) -> None:
        """Initialize the totals from the review table, unless they already exist."""
        if not self.table.exists():
            scored_reviews = stored_reviews.filter(
                "url IS NOT NULL AND page_score IS NOT NULL"
            )
            with Load(stored_reviews.sparkSession) as load:
                self.merge(self._as_totals(scored_reviews), load)

    def summarise(self, deliveries: DataFrame) -> DataFrame:
        return self._as_totals(valid_records(deliveries))

    @staticmethod
    def _as_totals(reviews: DataFrame) -> DataFrame:
        score = col("page_score").cast("long")
        return reviews.select(
            "url",
            lit(1).alias("reviews"),
            is_positive().cast("int").alias("positive_reviews"),
            *(score.alias(name) for name in ("score_sum", "min_score", "max_score")),
        )


class LatestReviews(RunningSummary):
    """The latest review of each page by event time, regardless of arrival order."""

    keys = ("url",)
    measures = {
        name: f"max(struct(event_time, message_id, page_score, sentiment)).{name}"
        for name in ("message_id", "event_time", "page_score", "sentiment")
    }

    def summarise(self, deliveries: DataFrame) -> DataFrame:
        return valid_records(deliveries).select(
            "url",
            "message_id",
            "event_time",
            col("page_score").cast("long"),
            sentiment_label(is_positive()).alias("sentiment"),
        )


class WindowSentiment(RunningSummary):
    """Positive and negative review counts per window, limited to rows the file sink would write.

    Expiry is based on the source watermark, since Spark's watermark would drop different rows.
    """

    keys = ("window_start",)
    measures = build_merge_measures(
        "sum", "positive_reviews", "negative_reviews", "scored_reviews", "score_sum"
    )

    def __init__(
        self, spark: SparkSession, folder: str | Location, windows: Windows = Windows()
    ) -> None:
        super().__init__(spark, folder)
        self.windows = windows

    def summarise(self, deliveries: DataFrame) -> DataFrame:
        reviews = valid_records(deliveries.filter(~self.windows.is_expired(deliveries)))
        positive = is_positive()
        score_in_range = is_score_in_range()
        return reviews.select(
            self.windows.start(reviews).alias("window_start"),
            positive.cast("int").alias("positive_reviews"),
            (~positive).cast("int").alias("negative_reviews"),
            score_in_range.cast("int").alias("scored_reviews"),
            when(score_in_range, col("page_score")).alias("score_sum"),
        )

    def report(self, summary: DataFrame) -> DataFrame:
        mean_score = try_divide("score_sum", "scored_reviews").alias("mean_score")
        return summary.select(
            "window_start", "positive_reviews", "negative_reviews", mean_score
        )


class TrendingPages(RunningSummary):
    """The top N pages by review count in each sliding window, where N is `places`.

    Counts are stored per page and `slide` interval, so each delivery is counted once rather than
    once per overlapping window.
    """

    keys = ("start", "url")
    measures = build_merge_measures("sum", "reviews", "positive_reviews")

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Location,
        size: timedelta = 5 * MINUTE,
        slide: timedelta = MINUTE,
        places: int = 10,
    ) -> None:
        if size % slide:
            raise ValueError(f"the size {size} is no multiple of the slide {slide}")
        super().__init__(spark, folder)
        self.size = size
        self.slide = slide
        self.places = places

    def summarise(self, deliveries: DataFrame) -> DataFrame:
        return valid_records(deliveries).select(
            floor_time("event_time", self.slide).alias("start"),
            "url",
            lit(1).alias("reviews"),
            is_positive().cast("int").alias("positive_reviews"),
        )

    def report(self, summary: DataFrame) -> DataFrame:
        size, slide = (
            f"{to_micros(duration)} microseconds"
            for duration in (self.size, self.slide)
        )
        counts = self.combine(
            summary.withColumn("start", F.window("start", size, slide).start)
        )
        # Spark keeps only each task's top N rows per window before the ranking shuffle.
        rank_window = Window.partitionBy("start").orderBy(desc("reviews"), "url")
        return (
            counts.withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= self.places)
            .selectExpr(
                "start AS window_start", "place", "url", "reviews", "positive_reviews"
            )
        )

    def read_since(self, start_time: datetime) -> DataFrame:
        """Return the report for windows from `start_time` onward, reading only recent counts."""
        recent_counts = self.table.read().filter(col("start") >= start_time)
        return self.report(recent_counts).filter(col("window_start") >= start_time)


class NegativeBursts(RunningSummary):
    """Per-page sessions of at least `min_reviews` negative reviews, spaced at most `gap` apart.

    Reviews within one period of length `gap` always belong to the same session, so the summary
    stores one row per page and period. This keeps the state small regardless of review volume, and
    a late review can still merge two sessions.
    """

    keys = ("url", "period")
    measures = {
        **build_merge_measures("min", "burst_start"),
        **build_merge_measures("max", "burst_end"),
        **build_merge_measures("sum", "negative_reviews"),
        **build_merge_measures("min", "min_score"),
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Location,
        gap: timedelta = MINUTE,
        min_reviews: int = 5,
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        self.min_reviews = min_reviews

    def summarise(self, deliveries: DataFrame) -> DataFrame:
        negative_reviews = valid_records(deliveries).filter(~is_positive())
        return negative_reviews.select(
            "url",
            floor_time("event_time", self.gap).alias("period"),
            col("event_time").alias("burst_start"),
            col("event_time").alias("burst_end"),
            lit(1).alias("negative_reviews"),
            col("page_score").alias("min_score"),
        )

    def report(self, summary: DataFrame) -> DataFrame:
        window = Window.partitionBy("url").orderBy("period")
        within_gap = col("burst_start") <= shift_time(
            lag("burst_end").over(window), self.gap
        )
        flagged_df = summary.withColumn(
            "opening", when(within_gap, None).otherwise(col("period"))
        )
        sessions = self.combine(
            flagged_df.withColumn("period", F.max("opening").over(window))
        )
        return sessions.filter(col("negative_reviews") >= self.min_reviews).drop(
            "period"
        )


class HotPages(RunningSummary):
    """Heavy hitters: pages with at least `share` of all reviews, using a fixed number of counters.

    This is a Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012). Given
    N reviews, a page's count is never overestimated and is underestimated by at most
    N / (counters + 1), regardless of batch order and size. The row with a null `url` stores N.
    """

    keys = ("url",)
    measures = build_merge_measures("sum", "reviews")
    is_bounded = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Location,
        share: float = 0.01,
        counters: int = 1000,
    ) -> None:
        if share * counters <= 1:
            raise ValueError(
                f"{counters} counters are too few to find a share of {share}"
            )
        super().__init__(spark, folder)
        self.share = share
        self.counters = counters

    def summarise(self, deliveries: DataFrame) -> DataFrame:
        return valid_records(deliveries).selectExpr(
            "explode(array(url, NULL)) AS url", "1 AS reviews"
        )

    def combine(self, df: DataFrame) -> DataFrame:
        sort_order = [desc("reviews"), asc_nulls_first("url")]
        counts = super().combine(df)
        # Take the total row, the retained counters and the first evicted page. Subtracting that
        # page's count from every page eliminates it and all lower-ranked pages.
        top_counts = counts.orderBy(*sort_order).limit(self.counters + 2)
        global_window = Window.orderBy(*sort_order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        decrement = zeroifnull(
            nth_value("reviews", self.counters + 2).over(global_window)
        )
        adjusted_count = col("reviews") - when(col("url").isNull(), 0).otherwise(
            decrement
        )
        return top_counts.withColumn("reviews", adjusted_count).filter("reviews > 0")

    def report(self, summary: DataFrame) -> DataFrame:
        total = summary.filter("url IS NULL").select("reviews").scalar()
        min_count = col("total_reviews") * (self.share - 1 / self.counters)
        return (
            summary.filter("url IS NOT NULL")
            .select(
                "url",
                col("reviews").alias("approx_reviews"),
                total.alias("total_reviews"),
            )
            .filter(col("approx_reviews") >= min_count)
        )
