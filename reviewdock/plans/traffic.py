"""Synthetic traffic that matches the volume of the recorded stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, unix_millis

from reviewdock.functions.sentiment import POSITIVE, Sentiment
from reviewdock.jobs.ingest import Ingest
from reviewdock.plans.sandbox import CLOCK, Sandbox
from reviewdock.plans.shared_sql import CLOCK_SQL
from reviewdock.sources import generator
from reviewdock.sources.capture import Capture
from reviewdock.sources.subscription import read_subscription
from reviewdock.streaming.runner import CONTINUOUSLY

_MESSAGE = (
    "message_id BIGINT, region_name STRING, event_time TIMESTAMP, payload STRING, "
    "delivery_time TIMESTAMP"
)

_PAYLOAD_SQL = """'{"url":"https://load.example/page","page_score":'
    || ('0x' || md5('42:' || message_id)[:8])::BIGINT % 11 || '}' AS payload"""


def generate_messages(spark: SparkSession, capture: str) -> DataFrame:
    """Generate one deterministic review message per delivery in the capture."""
    return generator.generate_messages(
        spark, Capture(spark, capture).deliveries().count()
    )


GENERATED_MESSAGES_SQL = f"""
    SELECT message_id, {_PAYLOAD_SQL}
    FROM (SELECT row_number() OVER () - 1 AS message_id FROM review_messages)"""


def generate_stream(spark: SparkSession, capture: str, seconds: int = 5) -> DataFrame:
    """Publish the capture's message volume to a single topic within `seconds`.

    Uses one publisher per registered region.
    """
    return _publish_messages(Sandbox(spark, capture), seconds).drop("delivery_time")


def _publish_messages(sandbox: Sandbox, seconds: int) -> DataFrame:
    """Publish messages to the sandbox topic in real time and return the topic's contents."""
    regions_df = sandbox.publishers().select("region_name").dropna().distinct()
    regions = sorted(name for (name,) in regions_df.collect())
    delivery_count = sandbox.deliveries().count()
    if not regions or not delivery_count:
        return sandbox.spark.createDataFrame([], _MESSAGE)

    generator.publish_to_topic(
        sandbox.spark,
        sandbox.folder / "topic",
        sandbox.folder / "sent",
        regions=regions,
        per_second=-(-delivery_count // (seconds * len(regions))),
        seconds=seconds,
        start=CLOCK,
    )
    return sandbox.spark.read.schema(_MESSAGE).parquet(str(sandbox.folder / "topic"))


GENERATED_TOPIC_SQL = f"""
    WITH senders AS (
        SELECT list(DISTINCT region_name ORDER BY region_name) AS regions, len(regions) AS r,
               ceil((SELECT count(*) FROM review_messages) / (5 * r))::BIGINT AS q
        FROM publishers WHERE region_name IS NOT NULL)
    SELECT message_id, regions[message_id % r + 1] AS region_name,
           {CLOCK_SQL} + to_seconds(message_id // (r * q)) AS event_time, {_PAYLOAD_SQL}
    FROM (SELECT *, unnest(range(5 * r * q)) AS message_id FROM senders)"""


def ingest_generated_load(
    spark: SparkSession, capture: str, seconds: int = 5
) -> DataFrame:
    """Run a load test: start the job on an empty topic, publish to it and reconcile the counts.

    Returns the `sent` and `stored` message counts, with label and score totals, per region and
    scheduled second. `max_delay_ms` is the maximum wall-clock latency from publishing to labelling.
    """
    sandbox = Sandbox(spark, capture)
    topic = sandbox.folder / "topic"
    reviews = sandbox.table(keep=["message_id"])
    topic.make_folder()
    job = Ingest(
        reviews, function=Sentiment(clock_per_row=True), rejects=sandbox.rejects
    )
    query = job.start(
        read_subscription(spark, str(topic)), sandbox.checkpoint, CONTINUOUSLY
    )
    try:
        published_df = _publish_messages(sandbox, seconds)
        query.processAllAvailable()
    finally:
        query.stop()

    # Clamp at zero for clock skew: the publisher's clock may be slightly ahead of the executor's.
    delay = greatest(
        unix_millis("processing_time") - unix_millis("delivery_time"), lit(0)
    )
    return (
        published_df.join(
            reviews.read().dropDuplicates(["message_id"]), "message_id", "left"
        )
        .groupBy("region_name", "event_time")
        .agg(
            count("*").alias("sent"),
            count("page_score").alias("stored"),
            count_if(col("sentiment") == POSITIVE).alias("positive_reviews"),
            F.sum("page_score").alias("score_sum"),
            F.max(delay).alias("max_delay_ms"),
        )
    )


# Omits `max_delay_ms`, which is machine-dependent.
GENERATED_LOAD_SQL = f"""
    SELECT region_name, event_time, count(*) AS sent, count(*) AS stored,
           count(*) FILTER (score > 5) AS positive_reviews, sum(score)::BIGINT AS score_sum
    FROM (SELECT *, (payload ->> 'page_score')::INT AS score FROM ({GENERATED_TOPIC_SQL}))
    GROUP BY region_name, event_time"""
