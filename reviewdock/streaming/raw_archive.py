"""Archive all raw deliveries, partitioned by publish hour.

The archive has the same layout as a topic, so a job can subscribe to it, or to a glob of its hourly
partitions, to replay the stream through a different row transformation.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from reviewdock.functions.times import HOUR, floor_time, format_iso_instant
from reviewdock.schema import DELIVERY_SCHEMA
from reviewdock.storage import Location
from reviewdock.streaming.runner import with_progress


def start_archiving(
    deliveries: DataFrame,
    folder: str | Location,
    checkpoint: str | Location,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Archive each delivery exactly once. A batch spans few hours, so it is not repartitioned."""
    archive_df = deliveries.withColumn(
        "publish_hour", format_iso_instant(floor_time("event_time", HOUR))
    )
    writer = archive_df.writeStream.format("parquet").partitionBy("publish_hour")
    return with_progress(writer, checkpoint, trigger_interval).start(str(folder))


def read_archive(spark: SparkSession, folder: str | Location) -> DataFrame:
    """Read archived deliveries. Filtering on the `publish_hour` column prunes partitions."""
    schema = StructType(
        [*DELIVERY_SCHEMA, StructField("publish_hour", TimestampType())]
    )
    return spark.read.schema(schema).parquet(str(folder))
