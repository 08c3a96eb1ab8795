"""Plans for archiving the raw stream, and loading, compacting and relabelling window folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewdock.functions.loading import load_function
from reviewdock.jobs.archive import compact_windows, relabel_windows
from reviewdock.jobs.ingest import Ingest
from reviewdock.plans.sandbox import Sandbox, load_sentiment_function
from reviewdock.plans.shared_sql import (
    ARCHIVE_SQL,
    CLOCK_SQL,
    DELIVERIES_SQL,
    PARSED_ARCHIVE_SQL,
    VALID_DELIVERIES_SQL,
    as_text,
    json_line,
    extract_json_field,
)
from reviewdock.sources.subscription import read_subscription
from reviewdock.streaming.raw_archive import read_archive, start_archiving


def archive_raw_stream(spark: SparkSession, capture: str) -> DataFrame:
    """Archive every raw delivery for later replay, partitioned by publish hour."""
    sandbox = Sandbox(spark, capture)
    archive_dir = sandbox.folder / "raw"
    start_archiving(
        sandbox.subscription(), archive_dir, sandbox.checkpoint
    ).awaitTermination()
    return read_archive(spark, archive_dir).select(
        "publish_hour", "message_id", "event_time", "delivery_time", "payload"
    )


RAW_BY_HOUR_SQL = f"""
    SELECT date_trunc('hour', event_time) AS publish_hour,
           message_id, event_time, delivery_time, payload
    FROM {DELIVERIES_SQL}"""


def replay_raw_archive(
    spark: SparkSession,
    capture: str,
    function_name: str = "reviewdock.examples.row_functions.ThreeWaySentiment",
) -> DataFrame:
    """Archive the stream, then replay the archive through an ingest job with another function."""
    sandbox = Sandbox(spark, capture)
    archive_dir = sandbox.folder / "raw"
    reviews_table = sandbox.table(keep=["message_id"])
    start_archiving(
        sandbox.subscription(), archive_dir, sandbox.folder / "archived"
    ).awaitTermination()
    job = Ingest(
        reviews_table,
        function=load_function(function_name, strict=True),
        rejects=sandbox.rejects,
    )
    sandbox.drain(job, read_subscription(spark, str(archive_dir)))
    return reviews_table.read().drop("processing_time")


REPLAYED_DELIVERIES_SQL = f"""
    SELECT message_id, url, page_score::BIGINT AS page_score,
           CASE WHEN page_score < 4 THEN 'negative' WHEN page_score > 6 THEN 'positive'
                ELSE 'neutral' END AS sentiment
    FROM {VALID_DELIVERIES_SQL}"""


def load_archive_to_table(spark: SparkSession, capture: str) -> DataFrame:
    """Load window folders into a table, preserving each record's window, label and timestamp."""
    sandbox = Sandbox(spark, capture)
    reviews_table = sandbox.table(keep=["window_start"])
    Ingest(reviews_table, rejects=sandbox.rejects, read_derived=True).run(
        sandbox.archive().read_lines()
    )
    return reviews_table.read()


ARCHIVED_REVIEWS_SQL = f"""
    SELECT window_start, url, page_score::BIGINT AS page_score,
           {as_text("sent_label")} AS sentiment,
           try_strptime({as_text("sent_time")}, '%Y-%m-%dT%H:%M:%S.%gZ') AS processing_time
    FROM (SELECT *, {extract_json_field("doc", "sentiment")} AS sent_label,
                 {extract_json_field("doc", "processing_time")} AS sent_time
          FROM {PARSED_ARCHIVE_SQL} WHERE is_valid)"""


def compact_archive(spark: SparkSession, capture: str) -> DataFrame:
    """Compact each window's small files and return before-and-after statistics."""
    return compact_windows(Sandbox(spark, capture).archive_in_shards())


COMPACTED_WINDOWS_SQL = f"""
    SELECT window_start, count(DISTINCT shard_id) AS files_before, count(DISTINCT pane_no) AS panes,
           count(*) AS line_count, sum(strlen(line_text))::BIGINT AS text_bytes,
           ceil(count(*) / 100000)::BIGINT AS files_after
    FROM {ARCHIVE_SQL} GROUP BY window_start"""


def relabel_archive_windows(spark: SparkSession, capture: str) -> DataFrame:
    """Reprocess only the windows with missing labels, and return the full archive."""
    archive = Sandbox(spark, capture).archive()
    relabel_windows(archive, load_sentiment_function())
    return archive.read_lines().selectExpr("window_start", "payload AS line_text")


RELABELLED_ARCHIVE_SQL = f"""
    SELECT window_start, if(is_valid AND affected, {json_line(CLOCK_SQL)}, line_text) AS line_text
    FROM (SELECT *, bool_or(is_valid AND {extract_json_field("doc", "sentiment")} IS NULL)
                        OVER (PARTITION BY window_start) AS affected
          FROM {PARSED_ARCHIVE_SQL})"""
