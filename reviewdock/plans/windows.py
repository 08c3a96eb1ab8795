"""Event time, windowing, panes and late data handling."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, row_number

from reviewdock.functions.times import HOUR, MINUTE, floor_time, period_number
from reviewdock.jobs.side_outputs import restore_expired
from reviewdock.operators.windows import Windows
from reviewdock.plans.sandbox import (
    CLOCK,
    REVIEW_LINE_SCHEMA,
    Sandbox,
    load_sentiment_function,
)
from reviewdock.plans.shared_sql import (
    CLOCK_SQL,
    DELIVERIES_SQL,
    EPOCH_SQL,
    VALID_DELIVERIES_SQL,
)
from reviewdock.reports.stream_health import count_lateness_outcomes
from reviewdock.sinks.load import Journal, Load
from reviewdock.sinks.window_folders import extract_pane
from reviewdock.sources.capture import Capture
from reviewdock.streaming.runner import CONTINUOUSLY, configure_stream_writer

log = logging.getLogger(__name__)

QUARTER_HOUR = 15 * MINUTE

_BATCH_START_SQL = "time_bucket(INTERVAL 15 MINUTE, delivery_time) AS batch_start"


def assign_event_time(spark: SparkSession, capture: str) -> DataFrame:
    """Assign each payload an event time: publish time for messages, the epoch for file lines."""
    source = Capture(spark, capture)
    lines, deliveries = (
        df.select(
            lit(kind).alias("source_kind"),
            Windows().time(df).alias("event_time"),
            "payload",
        )
        for kind, df in (
            ("files", source.uploaded_lines()),
            ("stream", source.deliveries()),
        )
    )
    return lines.unionByName(deliveries)


EVENT_TIMES_SQL = f"""
    SELECT 'stream' AS source_kind, event_time, payload FROM {DELIVERIES_SQL}
    UNION ALL SELECT 'files', {EPOCH_SQL}, line_text FROM review_lines"""


def tumbling_window(spark: SparkSession, capture: str) -> DataFrame:
    """Assign deliveries to one-minute tumbling windows and flag late and expired ones."""
    deliveries = Capture(spark, capture).deliveries()
    windows = Windows()
    return windows.assign(deliveries).select(
        "message_id",
        "event_time",
        "window_start",
        "window_end",
        windows.is_late(deliveries).alias("is_late"),
        windows.is_expired(deliveries).alias("is_expired"),
    )


WINDOW_BOUNDS_SQL = f"""
    SELECT message_id, event_time, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
           coalesce(source_watermark >= window_end, false) AS is_late, is_expired
    FROM {DELIVERIES_SQL}"""


def allowed_lateness(
    spark: SparkSession, capture: str, batch_interval: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Return the messages retained in each window when the source has no watermark.

    The watermark is derived from the maximum event time of earlier batches. The number of dropped
    deliveries per batch is recorded in the journal, and the total is logged.
    """
    sandbox = Sandbox(spark, capture)
    windows = Windows()
    retained_table = sandbox.table("kept")

    def write_unexpired(batch_df: DataFrame, load: Load) -> None:
        is_expired = windows.is_expired(batch_df)
        load.measure(batch_df, expired=count_if(is_expired))
        windowed_df = windows.assign(batch_df.filter(~is_expired))
        retained_table.write(
            windowed_df.select("message_id", "window_start", "window_end"), load
        )

    topic = sandbox.topic(
        period_number("delivery_time", batch_interval), "message_id", "event_time"
    )
    stream = topic.subscription().select("message_id", "event_time")
    event_time = col("event_time")
    topic.feed(
        configure_stream_writer(
            stream,
            write_unexpired,
            sandbox.checkpoint,
            CONTINUOUSLY,
            watermark_from=event_time,
        )
    )
    num_dropped = sum(
        metrics["expired"] for metrics in Journal(spark, sandbox.checkpoint).history()
    )
    log.warning("%d deliveries were dropped as late", num_dropped)
    return retained_table.read().distinct()


def _with_watermark_sql(
    relation: str, batch_interval: str, time_expr: str = "event_time"
) -> str:
    """Build SQL adding a per-batch cutoff: the maximum time of earlier batches minus one minute."""
    batch_expr = f"time_bucket(INTERVAL {batch_interval}, delivery_time) AS batch"
    return f"""(SELECT *, {batch_expr} FROM {relation}) JOIN (
        SELECT batch, max(newest) OVER (
                   ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) - INTERVAL 1 MINUTE AS cutoff
        FROM (SELECT {batch_expr}, max({time_expr}) AS newest FROM {relation} GROUP BY batch)
    ) USING (batch)"""


RETAINED_MESSAGES_SQL = f"""
    SELECT DISTINCT message_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end
    FROM {_with_watermark_sql(DELIVERIES_SQL, "15 MINUTE")}
    WHERE cutoff IS NULL OR window_end > cutoff"""


def ingest_stream_without_watermark(
    spark: SparkSession, capture: str, batch_interval: timedelta = HOUR
) -> DataFrame:
    """Run the full pipeline into window folders for a source with no watermark, such as Kafka.

    Returns every valid delivery, read from its window folder or, if `is_expired`, from the side
    output that this kind of job always writes.
    """
    sandbox = Sandbox(spark, capture)
    sink = sandbox.window_folders(expired=sandbox.table("expired"))
    topic = sandbox.topic(period_number("delivery_time", batch_interval))
    job = sandbox.labelling_job(sink)
    topic.feed(
        job.start(
            topic.subscription(),
            sandbox.checkpoint,
            CONTINUOUSLY,
            derive_watermark=True,
        )
    )

    written_df = sink.read(REVIEW_LINE_SCHEMA)
    expired_df = sink.windows.assign(sink.expired.read()).to(written_df.schema)
    return written_df.withColumn("is_expired", lit(False)).union(
        expired_df.select("*", lit(True))
    )


WINDOWED_BY_MAX_EVENT_TIME_SQL = f"""
    SELECT window_start, url, page_score, sentiment, {CLOCK_SQL} AS processing_time,
           coalesce(window_start + INTERVAL 1 MINUTE <= cutoff, false) AS is_expired
    FROM {_with_watermark_sql(VALID_DELIVERIES_SQL, "1 HOUR", "least(event_time, delivery_time)")}"""


def discarding_panes(
    spark: SparkSession, capture: str, batch_interval: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Stream micro-batches into window folders and list each window's panes from the files."""
    sandbox = Sandbox(spark, capture)
    sink = sandbox.window_folders(keep=["delivery_time", "source_watermark"])
    sandbox.feed(
        sandbox.labelling_job(sink),
        sandbox.topic(period_number("delivery_time", batch_interval)),
    )

    written_df = sink.read("delivery_time TIMESTAMP, source_watermark TIMESTAMP")
    is_late = Windows(time_column="window_start").is_late(written_df)
    panes = written_df.groupBy(
        "window_start", extract_pane("_metadata.file_path").alias("pane")
    ).agg(
        floor_time(F.min("delivery_time"), batch_interval).alias("batch_start"),
        count("*").alias("reviews"),
        count_if(is_late).alias("late_reviews"),
    )
    pane_index = (
        row_number().over(Window.partitionBy("window_start").orderBy("pane")) - 1
    )
    return panes.select("window_start", pane_index.alias("pane_no"), *panes.columns[2:])


PANES_SQL = f"""
    SELECT window_start,
           (row_number() OVER (PARTITION BY window_start ORDER BY batch_start) - 1)::INT AS pane_no,
           batch_start, count(*) AS reviews,
           count(*) FILTER (source_watermark >= window_start + INTERVAL 1 MINUTE) AS late_reviews
    FROM (SELECT *, {_BATCH_START_SQL} FROM {VALID_DELIVERIES_SQL} WHERE NOT is_expired)
    GROUP BY window_start, batch_start"""


def restore_expired_rows(spark: SparkSession, capture: str) -> DataFrame:
    """Route expired deliveries to a side output and backfill their windows an hour later.

    The restore runs twice; it is idempotent, so the second run adds no rows.
    """
    sandbox = Sandbox(spark, capture)
    sink = sandbox.window_folders(expired=sandbox.table("expired"))
    sandbox.drain(sandbox.labelling_job(sink))
    for _ in range(2):
        restore_expired(sink, load_sentiment_function(CLOCK + HOUR))
    return sink.read(REVIEW_LINE_SCHEMA)


RESTORED_WINDOWS_SQL = f"""
    SELECT window_start, url, page_score, sentiment,
           {CLOCK_SQL} + to_hours(is_expired::INT) AS processing_time
    FROM {VALID_DELIVERIES_SQL}"""


def lateness_tradeoff(spark: SparkSession, capture: str) -> DataFrame:
    """Count the reviews the file sink would drop for each window size and allowed lateness."""
    return count_lateness_outcomes(Capture(spark, capture).deliveries())


LATENESS_OUTCOMES_SQL = f"""
    SELECT window_minutes, lateness_minutes,
           count(window_end) FILTER (source_watermark IS NULL OR source_watermark < window_end)
               AS on_time,
           count(*) FILTER (source_watermark >= window_end AND NOT lost) AS late_kept,
           count(*) FILTER (lost) AS expired,
           count(DISTINCT window_end) FILTER (lost) AS windows_hit
    FROM (SELECT *, to_minutes(window_minutes) AS size,
                 time_bucket(size, event_time) + size AS window_end,
                 source_watermark >= window_end + to_minutes(lateness_minutes) AS lost
          FROM (SELECT *, unnest([0, 1, 5, 15, 60]) AS lateness_minutes
                FROM (SELECT *, unnest([1, 5, 15]) AS window_minutes
                      FROM (SELECT event_time, source_watermark FROM {VALID_DELIVERIES_SQL}
                            UNION ALL SELECT NULL, NULL))))
    GROUP BY window_minutes, lateness_minutes"""
