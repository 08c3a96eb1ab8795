"""Read captures: a deployment's inputs and outputs, recorded as a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewdock.schema import DELIVERY_SCHEMA, STORED_REVIEW
from reviewdock.sources.subscription import read_subscription
from reviewdock.storage import escape_glob


class Capture:
    """Reads the tables of a capture. Each is a file or folder named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = escape_glob(str(folder).rstrip("/"))

    def deliveries(self) -> DataFrame:
        """Return one row per message delivery."""
        return self._read("review_messages", DELIVERY_SCHEMA)

    @property
    def subscription_url(self) -> str:
        """The deliveries' topic URL. Uses a glob because streams reject a single file's path."""
        return f"{self._folder}/{{review_messages.parquet}}"

    def subscription(self) -> DataFrame:
        """Return a stream with all captured deliveries as its backlog."""
        return read_subscription(self.spark, self.subscription_url)

    def uploads(self) -> DataFrame:
        """Read the file listing of the upload folder."""
        return self._read(
            "review_files",
            "file_id BIGINT, file_path STRING, uploaded_at TIMESTAMP, "
            "has_crlf BOOLEAN, has_bom BOOLEAN",
        )

    def uploaded_lines(self) -> DataFrame:
        """Read the lines of the uploaded files as `file_id`, `line_no` and `payload`."""
        lines_df = self._read(
            "review_lines", "file_id BIGINT, line_no BIGINT, line_text STRING"
        )
        return lines_df.withColumnRenamed("line_text", "payload")

    def stored_reviews(self) -> DataFrame:
        """Read the snapshot of the review table written by earlier runs."""
        return self._read("stored_reviews", StructType(STORED_REVIEW.fields))

    def archived_lines(self) -> DataFrame:
        """Read the lines that an earlier stream wrote to window folders, as `payload`."""
        lines_df = self._read(
            "archived_lines",
            "shard_id BIGINT, line_no BIGINT, window_start TIMESTAMP, pane_no INT, "
            "line_text STRING",
        )
        return lines_df.withColumnRenamed("line_text", "payload")

    def publishers(self) -> DataFrame:
        """Read the registered publishers."""
        return self._read("publishers", "publisher_id BIGINT, region_name STRING")

    def launches(self) -> DataFrame:
        """Read the launch options that operators passed to the entry point."""
        return self._read(
            "launches",
            "launch_id BIGINT, source_kind STRING, input_url STRING, function_name STRING, "
            "destination_kind STRING, output_url STRING",
        )

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self._folder}/{table}.parquet")
