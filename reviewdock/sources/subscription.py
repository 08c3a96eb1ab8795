"""Read a topic subscription as a stream with one row per message delivery."""

from __future__ import annotations

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from reviewdock.schema import DELIVERY_SCHEMA

# Default limit on Kafka messages per micro-batch. The topic URL can override it.
_MESSAGES_PER_BATCH = 50_000_000


def read_subscription(
    spark: SparkSession, url: str, max_batch_bytes: int | None = 64 << 30
) -> DataFrame:
    """Subscribe to a topic and return its deliveries as a streaming DataFrame.

    Args:
        spark: The Spark session.
        url: A folder or glob where Parquet files of deliveries arrive, or
            `kafka://host:port[,host:port]/topic[?option=value]`, which needs Spark's Kafka package.
        max_batch_bytes: Maximum bytes per micro-batch for a file source, or None for no limit.
    """
    if url.startswith("kafka://"):
        return kafka_to_deliveries(
            spark.readStream.load(format="kafka", **build_kafka_options(url))
        )
    reader = spark.readStream.schema(DELIVERY_SCHEMA).option(
        "recursiveFileLookup", True
    )
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(url)


def build_kafka_options(url: str) -> dict[str, str]:
    """Build reader options from a `kafka://` URL. New streams default to the earliest offset."""
    parts = urlsplit(url)
    if not parts.netloc or not parts.path.strip("/"):
        raise ValueError(f"expected kafka://host:port/topic, not {url}")
    return {
        "kafka.bootstrap.servers": parts.netloc,
        "subscribe": parts.path.strip("/"),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(_MESSAGES_PER_BATCH),
        **dict(parse_qsl(parts.query)),
    }


def kafka_to_deliveries(records: DataFrame) -> DataFrame:
    """Convert Kafka records to deliveries. They carry no watermark, so the job derives one."""
    return records.selectExpr(
        "shiftleft(CAST(`partition` AS BIGINT), 48) + `offset` AS message_id",
        "`timestamp` AS event_time",
        "make_valid_utf8(CAST(value AS STRING)) AS payload",
        "CAST(NULL AS BIGINT) AS publisher_id",
        "current_timestamp() AS delivery_time",
    )
