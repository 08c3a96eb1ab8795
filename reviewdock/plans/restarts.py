"""Plans that resume streams from their checkpoints after a planned stop or a failure."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructField, StructType

from reviewdock.functions.times import HOUR
from reviewdock.jobs.ingest import Ingest, Sink
from reviewdock.jobs.launch import Launch, launch
from reviewdock.operators.parse import INVALID_INPUT
from reviewdock.plans.sandbox import (
    CLOCK,
    REVIEW_LINE_SCHEMA,
    Sandbox,
    load_sentiment_function,
)
from reviewdock.plans.shared_sql import (
    CLOCK_SQL,
    LABELLED_SQL,
    PARSED_DELIVERIES_SQL,
    VALID_DELIVERIES_SQL,
    VALID_LINES_SQL,
    as_int,
    extract_json_field,
)
from reviewdock.schema import PAGE_REVIEW
from reviewdock.sinks.distinct_messages import MessageDeduplicator
from reviewdock.sinks.load import Load
from reviewdock.sinks.table import Table
from reviewdock.streaming.runner import CONTINUOUSLY

log = logging.getLogger(__name__)

# Default delivery-time cutoff at which a plan stops its stream.
STOP_AT = datetime(2024, 1, 31, tzinfo=timezone.utc)

_CLOCK_OF_RUN_SQL = (
    f"{CLOCK_SQL} + to_hours((delivery_time >= TIMESTAMP '2024-01-31')::INT)"
)


def resume_stream_to_table(
    spark: SparkSession, capture: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Stream to a table in three runs, an hour apart, without losing or duplicating deliveries."""
    sandbox = Sandbox(spark, capture)
    reviews_table = sandbox.table()
    _run_with_restarts(sandbox, reviews_table, stop_at)
    return reviews_table.read()


RESUMED_TABLE_SQL = f"""
    SELECT {LABELLED_SQL}, {_CLOCK_OF_RUN_SQL} AS processing_time FROM {VALID_DELIVERIES_SQL}"""


def resume_stream_to_files(
    spark: SparkSession, capture: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Stream to window folders in three runs. A window open at the cutoff gets an extra pane."""
    sandbox = Sandbox(spark, capture)
    file_sink = sandbox.window_folders()
    _run_with_restarts(sandbox, file_sink, stop_at)
    return file_sink.read(REVIEW_LINE_SCHEMA)


RESUMED_WINDOWS_SQL = f"""
    SELECT window_start, url, page_score, sentiment, {_CLOCK_OF_RUN_SQL} AS processing_time
    FROM {VALID_DELIVERIES_SQL} WHERE NOT is_expired"""


def _run_with_restarts(sandbox: Sandbox, sink: Sink, stop_at: datetime) -> None:
    """Run the stream three times: on deliveries before `stop_at`, the rest, then no new input."""
    topic = sandbox.topic(col("delivery_time") >= stop_at)
    for run_index in range(3):
        topic.release(run_index)
        sandbox.drain(
            sandbox.labelling_job(sink, clock=CLOCK + run_index * HOUR),
            topic.subscription(),
        )


def relaunch_in_new_session(
    spark: SparkSession, capture: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Launch a file load and a stream into one table, then repeat, with an hour between launches.

    Each launch uses an empty database to simulate a new session's catalog. It recovers the existing
    rows and the stream's checkpoint from storage, then appends.
    """
    sandbox = Sandbox(spark, capture)
    topic = sandbox.topic(col("delivery_time") >= stop_at)
    sources = [
        ("files", sandbox.text_files(sandbox.uploaded_lines())),
        ("stream", topic.watched.literal),
    ]
    for run_index, (kind, url) in enumerate(sources * 2):
        topic.release(run_index // 2)
        database = sandbox.new_database()
        query = launch(
            spark,
            Launch(kind, url, "table", f"{database}.reviews", "sentiment"),
            rejects=f"{database}.{kind}_rejects",
            checkpoint=sandbox.checkpoint,
            function_options={"clock": CLOCK + (run_index + 1) * HOUR},
        )
        if query is not None:
            query.awaitTermination()
    return Table(spark, f"{sandbox.new_database()}.reviews").read()


FOUR_LAUNCHES_SQL = f"""
    SELECT {LABELLED_SQL}, {CLOCK_SQL} + to_hours(unnest([1, 3])) AS processing_time
    FROM {VALID_LINES_SQL} UNION ALL
    SELECT {LABELLED_SQL}, {CLOCK_SQL} + to_hours(if(delivery_time < TIMESTAMP '2024-01-31', 2, 4))
    FROM {VALID_DELIVERIES_SQL}"""


def evolve_table_schema(
    spark: SparkSession, capture: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Stop a stream, add a nullable `dwell_ms` field to the record and table schemas, and resume.

    Rows written before the stop are not reprocessed and have null in the new column.
    """
    sandbox = Sandbox(spark, capture)
    reviews_table = sandbox.table()
    topic = sandbox.topic(col("delivery_time") >= stop_at)
    topic.release(0)
    sandbox.drain(sandbox.labelling_job(reviews_table), topic.subscription())

    fields = [*PAGE_REVIEW.parsed, StructField("dwell_ms", IntegerType())]
    evolved_schema = replace(PAGE_REVIEW, parsed=StructType(fields))
    reviews_table.widen(evolved_schema)
    topic.release(1)
    job = Ingest(
        reviews_table,
        function=load_sentiment_function(CLOCK + HOUR),
        schema=evolved_schema,
        rejects=sandbox.rejects,
    )
    sandbox.drain(job, topic.subscription())
    return reviews_table.read()


WIDENED_TABLE_SQL = f"""
    SELECT {LABELLED_SQL}, {_CLOCK_OF_RUN_SQL} AS processing_time,
           ({as_int("sent_dwell")})::BIGINT AS dwell_ms
    FROM (SELECT *, if(delivery_time >= TIMESTAMP '2024-01-31', {extract_json_field("doc", "dwell_ms")}, NULL)
                        AS sent_dwell
          FROM {VALID_DELIVERIES_SQL})
    WHERE sent_dwell IS NULL OR dwell_ms IS NOT NULL"""


def backfill_beside_stream(
    spark: SparkSession, capture: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Backfill uploaded lines, timestamped an hour later, while a stream writes to the table."""
    sandbox = Sandbox(spark, capture)
    topic = sandbox.topic(col("delivery_time") >= stop_at)
    topic.release(0)
    streaming_job = sandbox.labelling_job(sandbox.table())
    query = streaming_job.start(topic.subscription(), sandbox.checkpoint, CONTINUOUSLY)
    try:
        lines_df = sandbox.from_text_files(sandbox.uploaded_lines())
        query.processAllAvailable()
        rejects_table = sandbox.table("rejected_lines")
        Ingest(
            sandbox.table(),
            function=load_sentiment_function(CLOCK + HOUR),
            rejects=rejects_table,
        ).run(lines_df)
        topic.feed(query)
    finally:
        query.stop()
    return sandbox.table().read()


DELIVERIES_AND_LINES_SQL = f"""
    SELECT {LABELLED_SQL}, {CLOCK_SQL} AS processing_time FROM {VALID_DELIVERIES_SQL} UNION ALL
    SELECT {LABELLED_SQL}, {CLOCK_SQL} + INTERVAL 1 HOUR FROM {VALID_LINES_SQL}"""


def resume_after_bad_message(spark: SparkSession, capture: str) -> DataFrame:
    """Let a strict stream fail on an invalid message, then restart it with a dead-letter table.

    Returns each distinct delivery with its `outcome`: `loaded` or `dead_letter`.
    """
    sandbox = Sandbox(spark, capture)
    topic = sandbox.topic_in_thirds()
    key_cols = ["message_id", "delivery_time"]
    reviews_table = sandbox.table(keep=key_cols)
    with _suppress_stream_failure(INVALID_INPUT):
        sandbox.feed(Ingest(reviews_table, function=load_sentiment_function()), topic)
    sandbox.feed(sandbox.labelling_job(reviews_table), topic)

    review_cols = ["url", "page_score", "sentiment"]
    loaded_df = reviews_table.read().selectExpr(
        *key_cols, "'loaded' AS outcome", *review_cols
    )
    dead_letter_df = sandbox.rejects.read().selectExpr(
        *key_cols, "'dead_letter' AS outcome"
    )
    return loaded_df.unionByName(dead_letter_df, allowMissingColumns=True).distinct()


DELIVERY_OUTCOMES_SQL = f"""
    SELECT DISTINCT message_id, delivery_time, if(is_valid, 'loaded', 'dead_letter') AS outcome,
           {LABELLED_SQL}
    FROM {PARSED_DELIVERIES_SQL}"""


def ingest_stream_exactly_once(spark: SparkSession, capture: str) -> DataFrame:
    """Store only each message's first valid delivery despite redeliveries and an injected crash."""
    sandbox = Sandbox(spark, capture)
    topic = sandbox.topic_in_thirds()
    dedup_sink = MessageDeduplicator(spark, sandbox.table_name("reviews"))
    crash_sink = _CrashInjectingSink(after_batches=len(topic.waiting()) // 2 + 1)
    with _suppress_stream_failure(crash_sink.message):
        sandbox.feed(sandbox.labelling_job(dedup_sink, crash_sink), topic)
    sandbox.feed(sandbox.labelling_job(dedup_sink), topic)
    return dedup_sink.read().drop("processing_time")


FIRST_DELIVERIES_SQL = f"""
    SELECT DISTINCT ON (message_id) message_id, event_time, delivery_time, {LABELLED_SQL}
    FROM {VALID_DELIVERIES_SQL} ORDER BY message_id, delivery_time"""


class _CrashInjectingSink(Sink):
    """A sink that fails the job after a batch is published but before Spark's checkpoint commit."""

    metadata = ()
    message = "Crash drill"

    def __init__(self, after_batches: int) -> None:
        self._batches_left = after_batches

    def write(self, df: DataFrame, load: Load) -> None:
        self._batches_left -= 1
        if self._batches_left == 0:
            load.afterwards(self._crash)

    def _crash(self) -> None:
        raise RuntimeError(self.message)


@contextmanager
def _suppress_stream_failure(expected_message: str) -> Iterator[None]:
    """Log and suppress a stream failure containing `expected_message`; re-raise any other."""
    try:
        yield
    except StreamingQueryException as error:
        cause = next(
            (line for line in str(error).splitlines() if expected_message in line), None
        )
        if cause is None:
            raise
        log.warning("The stream stopped and will be restarted: %s", cause)
