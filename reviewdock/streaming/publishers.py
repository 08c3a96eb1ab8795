"""Streaming metrics for publishers. All deliveries count, including late and duplicate ones."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lead,
    lit,
    octet_length,
    zeroifnull,
)

from reviewdock.functions.times import MINUTE, SECOND, floor_time, shift_time
from reviewdock.operators.parse import parse_records
from reviewdock.operators.regions import with_region
from reviewdock.storage import Location
from reviewdock.streaming.summary import RunningSummary, build_merge_measures


class RegionThroughput(RunningSummary):
    """Messages, bytes and peak messages per second, by publisher region and minute."""

    keys = ("region_name", "second")
    measures = build_merge_measures("sum", "deliveries", "payload_bytes")

    def __init__(
        self, spark: SparkSession, folder: str | Location, publishers: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.publishers = publishers

    def summarise(self, deliveries: DataFrame) -> DataFrame:
        delivery_metrics = deliveries.select(
            "publisher_id",
            floor_time("delivery_time", SECOND).alias("second"),
            lit(1).alias("deliveries"),
            zeroifnull(octet_length("payload")).alias("payload_bytes"),
        )
        return with_region(delivery_metrics, self.publishers).drop("publisher_id")

    def report(self, summary: DataFrame) -> DataFrame:
        minute = floor_time("second", MINUTE).alias("minute_start")
        return summary.groupBy("region_name", minute).agg(
            *(F.sum(name).alias(name) for name in ("deliveries", "payload_bytes")),
            F.max("deliveries").alias("peak_per_second"),
        )


class InvalidRateAlerts(RunningSummary):
    """Windows in which a publisher had a high invalid message rate, such as after a bad release.

    An alert requires at least `min_invalid` invalid messages, making up at least `min_share` of the
    publisher's deliveries. Deliveries with a null publisher form their own group.
    """

    keys = ("publisher_id", "window_start")
    measures = build_merge_measures("sum", "deliveries", "invalid_deliveries")

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Location,
        window: timedelta = 10 * MINUTE,
        min_invalid: int = 2,
        min_share: float = 0.2,
    ) -> None:
        super().__init__(spark, folder)
        self.window = window
        self.min_invalid = min_invalid
        self.min_share = min_share

    def summarise(self, deliveries: DataFrame) -> DataFrame:
        return parse_records(deliveries).select(
            "publisher_id",
            floor_time("event_time", self.window).alias("window_start"),
            lit(1).alias("deliveries"),
            isnotnull("reason").cast("int").alias("invalid_deliveries"),
        )

    def report(self, summary: DataFrame) -> DataFrame:
        return (
            summary.withColumn("invalid_share", expr("invalid_deliveries / deliveries"))
            .filter(col("invalid_deliveries") >= self.min_invalid)
            .filter(col("invalid_share") >= self.min_share)
        )


class SilentPublishers(RunningSummary):
    """Gaps longer than `idle_timeout` in which a publisher sent no messages.

    An ongoing gap has a null `silent_until` and is measured against the stream's latest event time.
    No such gap fits within a period of length `idle_timeout`, so the summary stores only the first
    and last event time per publisher and period. A late message can still split or remove a gap.
    """

    keys = ("publisher_id", "period")
    measures = build_merge_measures("min", "first_sent") | build_merge_measures(
        "max", "last_sent"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Location,
        idle_timeout: timedelta = 5 * MINUTE,
    ) -> None:
        super().__init__(spark, folder)
        self.patience = idle_timeout

    def summarise(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.select(
            "publisher_id",
            floor_time("event_time", self.patience).alias("period"),
            col("event_time").alias("first_sent"),
            col("event_time").alias("last_sent"),
        )

    def report(self, summary: DataFrame) -> DataFrame:
        max_event_time = summary.select(F.max("last_sent")).scalar()
        window = Window.partitionBy("publisher_id").orderBy("period")
        gaps = summary.filter("publisher_id IS NOT NULL").select(
            "publisher_id",
            col("last_sent").alias("silent_from"),
            lead("first_sent").over(window).alias("silent_until"),
        )
        gap_end = coalesce("silent_until", max_event_time)
        return gaps.filter(gap_end > shift_time("silent_from", self.patience))
