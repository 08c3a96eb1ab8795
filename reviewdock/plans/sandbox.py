"""Isolated inputs and outputs for a single plan run."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, struct, url_encode

from reviewdock.functions.base import RowFunction
from reviewdock.functions.loading import load_function
from reviewdock.functions.sql_text import literal
from reviewdock.functions.times import format_iso_instant
from reviewdock.jobs.ingest import Ingest, Sink
from reviewdock.sinks.load import Load
from reviewdock.sinks.table import Table
from reviewdock.sinks.window_folders import WindowFolders
from reviewdock.sources.capture import Capture
from reviewdock.sources.replay import (
    StagedFileBatches,
    bucket_by_delivery_time,
    write_named_files,
)
from reviewdock.sources.text_files import read_lines
from reviewdock.storage import Location, create_scratch_folder
from reviewdock.streaming.runner import CONTINUOUSLY

# Fixed processing time, so that plan results are comparable across runs.
CLOCK = datetime(2024, 2, 1, tzinfo=timezone.utc)

# Schema of a labelled review as written by the file sink.
REVIEW_LINE_SCHEMA = (
    "url STRING, page_score INT, sentiment STRING, processing_time TIMESTAMP"
)


def load_sentiment_function(clock: datetime | None = CLOCK) -> RowFunction:
    """Load the built-in sentiment function by name, as a launch does."""
    return load_function("sentiment", strict=True, clock=clock)


class Sandbox(Capture):
    """A capture with its own scratch folder and database, kept until the application exits."""

    def __init__(self, spark: SparkSession, capture: str) -> None:
        super().__init__(spark, capture)
        self.folder = create_scratch_folder(spark)
        self.checkpoint = self.folder / "progress"

    def table_name(self, name: str) -> str:
        return f"{self._database}.{name}"

    def table(self, name: str = "reviews", keep: Sequence[str] = ()) -> Table:
        """Return a handle to a sandbox table without creating it."""
        return Table(self.spark, self.table_name(name), keep)

    def stored_table(self) -> Table:
        """Create a table seeded with the capture's stored reviews."""
        table = self.table()
        table.append(self.stored_reviews())
        return table

    def window_folders(self, **options) -> WindowFolders:
        return WindowFolders(self.spark, self.folder / "windows", **options)

    @cached_property
    def rejects(self) -> Table:
        return self.table("rejects")

    def labelling_job(self, *sinks: Sink, clock: datetime | None = CLOCK) -> Ingest:
        """Build the default job, which labels reviews and routes invalid input to `rejects`."""
        return Ingest(
            *sinks, function=load_sentiment_function(clock), rejects=self.rejects
        )

    def drain(self, job: Ingest, stream: DataFrame | None = None) -> None:
        """Run `job` until it has caught up with `stream` (default: all recorded deliveries)."""
        stream = self.subscription() if stream is None else stream
        job.start(stream, self.checkpoint).awaitTermination()

    def feed(self, job: Ingest, topic: StagedFileBatches) -> None:
        """Run `job` while releasing the staged batches of `topic`, one per micro-batch."""
        topic.feed(job.start(topic.subscription(), self.checkpoint, CONTINUOUSLY))

    def topic(self, batch_no: Column, *columns: str) -> StagedFileBatches:
        """Stage the deliveries in batches by `batch_no`, optionally selecting only `columns`."""
        batched_df = self.deliveries().select(
            *(columns or ["*"]), batch_no.cast("long").alias("wave")
        )
        return StagedFileBatches.of_deliveries(batched_df, self.folder / "topic")

    def topic_in_thirds(self) -> StagedFileBatches:
        return self.topic(bucket_by_delivery_time(self.deliveries(), 3))

    def text_files(self, lines_df: DataFrame) -> str:
        """Write the `payload` column to text files and return a glob that matches them."""
        folder = self.folder / "input"
        lines_df.select("payload").write.text(str(folder))
        return f"{folder.literal}/*.txt"

    def from_text_files(self, lines_df: DataFrame) -> DataFrame:
        """Write the `payload` column to text files and read them back as job input."""
        return read_lines(self.spark, self.text_files(lines_df))

    def upload_folder(self) -> Location:
        """Write the uploads as files with their recorded names, line endings and compression."""
        folder = self.folder / "uploads"
        write_named_files(self.uploads(), self.uploaded_lines(), folder)
        return folder

    def archive(self) -> WindowFolders:
        """Write the archived lines to folders partitioned by window."""
        sink = self.window_folders()
        with Load(self.spark) as load:
            sink.write_lines(
                self.archived_lines().hint("rebalance", "window_start"), load
            )
        return sink

    def archive_in_shards(self) -> WindowFolders:
        """Like `archive`, but keep the streaming layout of one small file per pane and shard."""
        sink = self.window_folders()
        shard_key = struct("window_start", "pane_no", "shard_id")
        lines_df = self.archived_lines().withColumn("file_id", shard_key)
        window = url_encode(format_iso_instant("file_id.window_start"))
        file_name = expr("'/' || file_id.pane_no || '_' || file_id.shard_id || '.json'")
        files_df = (
            lines_df.select("file_id")
            .distinct()
            .withColumn("file_path", concat(lit("window_start="), window, file_name))
            .selectExpr("*", "false AS has_crlf", "false AS has_bom")
        )
        write_named_files(files_df, lines_df, sink.folder)
        return sink

    def new_database(self) -> str:
        """Create an empty database at the tables' location, simulating a new session's catalog."""
        name = f"reviewdock_{uuid.uuid4().hex}"
        location = literal(str(self.folder / "tables"))
        self.spark.sql(f"CREATE DATABASE {name} LOCATION {location}")
        atexit.register(_drop_database, self.spark, name)
        return name

    @cached_property
    def _database(self) -> str:
        return self.new_database()


def _drop_database(spark: SparkSession, name: str) -> None:
    if spark.sparkContext._jsc is not None:
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
