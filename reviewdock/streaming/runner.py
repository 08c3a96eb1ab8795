"""Run Structured Streaming queries that commit each micro-batch as one `Load`."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reviewdock.sinks.load import Journal, Load
from reviewdock.storage import Location

BatchHandler = Callable[[DataFrame, Load], None]

# Trigger interval that starts the next micro-batch as soon as input is available.
CONTINUOUSLY = timedelta(0)


def configure_stream_writer(
    stream: DataFrame,
    batch_handler: BatchHandler,
    checkpoint: str | Location,
    trigger_interval: timedelta | None = None,
    *,
    watermark_from: Column | None = None,
    on_replay: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start a query that runs `batch_handler` in one load per micro-batch, without blocking.

    The load journal is stored in the checkpoint folder, so a batch that Spark replays after a crash
    is detected, completed if necessary, and not written twice.

    Args:
        stream: The input streaming DataFrame.
        batch_handler: Adds a batch's outputs to its load.
        checkpoint: The checkpoint folder on shared storage. Reuse it to resume the query.
        trigger_interval: The time between triggers, or None to process available data and stop.
        watermark_from: An event time column, for sources without a watermark. Its maximum over all
            previous batches becomes `source_watermark`. That timestamp is the only state required.
        on_replay: Called for a replayed batch, whose `Load.afterwards` callbacks may not have run.
    """
    spark = stream.sparkSession
    folder = Location(spark, checkpoint)
    journal = Journal(spark, folder)
    journal.recover()

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if journal.figures(_load_name(batch_id)) is not None:
            on_replay()
            return
        with Load(batch.sparkSession, journal, _load_name(batch_id)) as load:
            if watermark_from is not None:
                previous_metrics = journal.figures(_load_name(batch_id - 1)) or {}
                watermark = lit(previous_metrics.get("newest_event_micros")).cast(
                    "long"
                )
                batch = load.keep(
                    batch.withColumn("source_watermark", timestamp_micros(watermark))
                )
                next_watermark = greatest(unix_micros(F.max(watermark_from)), watermark)
                load.measure(batch, newest_event_micros=next_watermark)
            batch_handler(batch, load)

    return with_progress(
        stream.writeStream.foreachBatch(load_batch), folder, trigger_interval
    ).start()


def with_progress(
    writer: DataStreamWriter,
    checkpoint: str | Location,
    trigger_interval: timedelta | None,
) -> DataStreamWriter:
    """Set the checkpoint location and trigger, as described in `configure_stream_writer`."""
    writer = writer.option("checkpointLocation", str(checkpoint))
    if trigger_interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
    )


def _load_name(batch_id: int) -> str:
    return f"{batch_id:010d}"
