"""Synthetic review messages for load tests. Each depends only on its ID, so runs are comparable."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    expr,
    get,
    lit,
    md5,
    rtrim,
    struct,
    substring,
    timestamp_micros,
    to_json,
    unix_micros,
)

from reviewdock.functions.times import SECOND, to_micros
from reviewdock.schema import HIGHEST_SCORE, LOWEST_SCORE
from reviewdock.storage import Location
from reviewdock.streaming.runner import with_progress


@dataclass(frozen=True)
class MessageTemplate:
    """A review template with a constant `url` and a score from `lowest` to `highest`, inclusive."""

    seed: int = 42
    url: str = "https://load.example/page"
    lowest: int = LOWEST_SCORE
    highest: int = HIGHEST_SCORE

    def __post_init__(self) -> None:
        if self.lowest > self.highest:
            raise ValueError(f"there is no score from {self.lowest} to {self.highest}")

    def payload(self, id_column: str) -> Column:
        """Build the JSON payload, deriving the score from the MD5 of `<seed>:<message_id>`."""
        digest = md5(concat(lit(f"{self.seed}:"), col(id_column).cast("string")))
        hash_value = conv(substring(digest, 1, 8), 16, 10).cast("long")
        score = hash_value % (self.highest - self.lowest + 1) + self.lowest
        # Catalyst constant-folds the prefix, leaving one concatenation per row.
        prefix = rtrim(to_json(struct(lit(self.url).alias("url"))), lit("}"))
        return concat(prefix, lit(',"page_score":'), score.cast("string"), lit("}"))


def generate_messages(
    spark: SparkSession, count: int, template: MessageTemplate = MessageTemplate()
) -> DataFrame:
    """Generate `count` messages, each with a zero-based `message_id` and a `payload`."""
    ids_df = spark.range(count).toDF("message_id")
    return ids_df.withColumn("payload", template.payload("message_id"))


def generate_stream(
    spark: SparkSession,
    regions: Sequence[str],
    per_second: int,
    start: datetime,
    template: MessageTemplate = MessageTemplate(),
) -> DataFrame:
    """Generate an unbounded stream of `per_second` messages a second from each region's publisher.

    Each micro-batch contains one second of messages, and `event_time` is `start` plus that second's
    offset. A slow cluster therefore delays messages but does not change them.
    """
    if not regions or per_second < 1:
        raise ValueError("a generated stream needs a region and a positive rate")
    batch_size = len(regions) * per_second
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", batch_size)
        .load()
    )
    offset_seconds = expr(f"value DIV {batch_size}")
    return rate_df.select(
        col("value").alias("message_id"),
        get(lit(list(regions)), expr(f"int(value % {len(regions)})")).alias(
            "region_name"
        ),
        timestamp_micros(
            unix_micros(lit(start)) + offset_seconds * to_micros(SECOND)
        ).alias("event_time"),
        template.payload("value").alias("payload"),
    )


def publish_to_topic(
    spark: SparkSession,
    topic: str | Location,
    checkpoint: str | Location,
    *,
    regions: Sequence[str],
    per_second: int,
    seconds: int,
    start: datetime,
    template: MessageTemplate = MessageTemplate(),
) -> None:
    """Publish `generate_stream` to a topic folder in real time, and return after `seconds`.

    A message's `delivery_time` is the wall-clock time at which it was emitted.
    """
    deliveries_df = (
        generate_stream(spark, regions, per_second, start, template)
        .filter(col("message_id") < len(regions) * per_second * seconds)
        .selectExpr(
            "*",
            "current_timestamp() AS delivery_time",
            "event_time AS source_watermark",
        )
    )
    writer = with_progress(
        deliveries_df.writeStream.format("parquet"), checkpoint, SECOND
    )
    query = writer.start(str(topic))
    try:
        while not query.awaitTermination(0.05):
            progress = query.lastProgress
            if progress is not None and progress.batchId + 1 >= seconds:
                break
    finally:
        query.stop()
