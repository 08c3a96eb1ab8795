"""A JSON Lines sink partitioned by event-time window.

    <folder>/window_start=2024-01-30T23%3A01%3A00Z/<pane>/<shard>

A pane is one load's output for a window. It is immutable and contains only new rows; late rows go
into an additional pane. A job's panes sort by name, oldest first. Files named `<pane>_<shard>`
directly under a window's folder are also read.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator, Sequence
from datetime import timedelta
from itertools import batched
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    regexp_extract,
    substring_index,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField, StructType, TimestampType

from reviewdock.functions.sql_text import identifier
from reviewdock.functions.times import EPOCH
from reviewdock.operators.render import to_json_line
from reviewdock.operators.windows import Windows
from reviewdock.sinks.carried_rows import PACKED_ROW_COLUMN, counting
from reviewdock.sinks.load import Journal, Load
from reviewdock.sinks.table import Table
from reviewdock.storage import Location, materialise, plain_path

log = logging.getLogger(__name__)

_TIMING = ("event_time", "source_watermark")

# Maximum number of windows per load for jobs that replace panes.
_WINDOWS_PER_LOAD = 500


class WindowFolders:
    """A windowed file sink that can also read back its output."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Location,
        windows: Windows = Windows(),
        *,
        keep: Sequence[str] = (),
        expired: Table | None = None,
    ) -> None:
        """
        Args:
            spark: The Spark session.
            folder: The output folder. Existing files are preserved.
            windows: The window assignment and allowed lateness.
            keep: Metadata columns to write before the record's fields. A time column other than
                `event_time` is always written.
            expired: A side output for rows past the allowed lateness. Without one, they are
                dropped and their count is logged.
        """
        self.spark = spark
        self.folder = Location(spark, folder)
        self.windows = windows
        self.expired = expired
        self.keep = tuple(keep)
        self.metadata = tuple(dict.fromkeys([*keep, *_TIMING, windows.time_column]))

    def create(self, schema: StructType) -> None:
        """Create the output folder and any side output table for `schema`, if they are missing."""
        self.folder.make_folder()
        if self.expired is not None:
            fields = [field for field in schema if field.name != "source_watermark"]
            self.expired.create(StructType(fields))

    def keep_expired(self) -> Table:
        """Enable and return the side output for expired rows, by default subfolder `_expired`."""
        if self.expired is None:
            name = (
                f"expired_{hashlib.sha256(str(self.folder).encode()).hexdigest()[:16]}"
            )
            self.expired = Table(self.spark, name, location=self.folder / "_expired")
        return self.expired

    def write(self, df: DataFrame, load: Load) -> None:
        """Append a pane to each window in `df`. The `expired` metric counts the excluded rows."""
        if self.windows.can_expire(df):
            is_expired = self.windows.is_expired(df)
            expired_df = df.filter(is_expired)
            df = df.filter(~is_expired)
            load.measure(expired_df, expired=F.count("*"))
            if self.expired is not None:
                self.expired.write(expired_df.drop("source_watermark"), load)
            else:
                load.afterwards(lambda: self._report_dropped(load.figures["expired"]))
        lines_df = self._as_lines(df)
        staging_dir = load.stage_in(self.folder)
        load.add(lambda: self._write_panes(lines_df, staging_dir, load))

    def write_carrying(self, df: DataFrame, load: Load) -> DataFrame | None:
        """See `Sink`. Packed rows are staged with a null window. Return None if rows can expire."""
        if self.windows.can_expire(df):
            return None
        staging_dir = load.stage_in(self.folder)
        overrides = {
            "_window": when(isnull(PACKED_ROW_COLUMN), col("_window")),
            "payload": coalesce(PACKED_ROW_COLUMN, "payload"),
        }
        with counting(self._as_lines(df), load) as lines_df:
            self._write_panes(lines_df.withColumns(overrides), staging_dir, load)
        packed_dir = staging_dir / "_window=__HIVE_DEFAULT_PARTITION__"
        packed_dir.make_folder()
        return df.sparkSession.read.text(packed_dir.literal)

    def write_lines(
        self, lines_df: DataFrame, load: Load, max_lines_per_file: int = 0
    ) -> None:
        """Append each `payload` unchanged to its `window_start` partition, without a shuffle."""
        windowed_df = lines_df.withColumn("_window", unix_micros("window_start"))
        staging_dir = load.stage_in(self.folder)
        load.add(
            lambda: self._write_panes(
                windowed_df, staging_dir, load, max_lines_per_file
            )
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` in a standalone load."""
        with Load(self.spark) as load:
            self.write(df, load)

    def read_lines(self, paths: Sequence[Location] | None = None) -> DataFrame:
        """Read all lines, or those in `paths`, as `window_start`, `source_file` and `payload`."""
        # The text reader rejects `window_start` if no partition provides it; the JSON one doesn't.
        file_format = "text" if self.folder.holds("window_start=*") else "json"
        lines_df = self._scan(file_format, "payload STRING", paths)
        return lines_df.selectExpr(
            "window_start", "_metadata.file_path AS source_file", "payload"
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """Parse all lines into `window_start` and the `schema` columns. Malformed lines fail."""
        df = self._scan("json", schema)
        return df.select("window_start", *map(identifier, df.columns[:-1]))

    def recover(self) -> Journal:
        """Complete interrupted loads and return the journal. Call before replacing files."""
        journal = Journal(self.spark, self.folder)
        journal.recover()
        return journal

    def in_loads(self, parts_df: DataFrame) -> Iterator[list[Location]]:
        """Batch the files or panes in (window start, URI) rows, never splitting a window."""
        uris_df = (
            parts_df.toDF("start", "uri")
            .groupBy("start")
            .agg(collect_set("uri").alias("uris"))
        )
        paths_df = materialise(
            uris_df.select(transform("uris", plain_path).alias("paths"))
        )
        for windows in batched(paths_df.toLocalIterator(), _WINDOWS_PER_LOAD):
            yield [self.folder.at(path) for window in windows for path in window.paths]

    def _report_dropped(self, count: int) -> None:
        if count:
            log.warning(
                "%d rows came too late for their windows in %s", count, self.folder
            )

    def _scan(
        self,
        file_format: str,
        schema: StructType | str,
        paths: Sequence[Location] | None = None,
    ) -> DataFrame:
        """Scan the files, listing them eagerly. Filters on `window_start` prune partitions."""
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self.spark.read.load(
            [path.literal for path in ([self.folder] if paths is None else paths)],
            file_format,
            StructType([*fields, StructField("window_start", TimestampType())]),
            basePath=str(self.folder),
            mode="FAILFAST",
        )

    def _as_lines(self, df: DataFrame) -> DataFrame:
        """Convert each row to `_window` and a JSON `payload`, preserving any packed row column."""
        excluded_columns = {*_TIMING, PACKED_ROW_COLUMN} - set(self.keep)
        line = to_json_line(
            [name for name in df.columns if name not in excluded_columns]
        )
        windowed_df = df.withColumn("_window", unix_micros(self.windows.start(df)))
        if self.windows.time_column in df.columns:
            # Rebalance to write few files per window; adaptive execution splits skewed windows.
            windowed_df = windowed_df.hint("rebalance", "_window")
        return windowed_df.select(
            "_window", line.alias("payload"), *({PACKED_ROW_COLUMN} & set(df.columns))
        )

    def _write_panes(
        self,
        lines_df: DataFrame,
        staging_dir: Location,
        load: Load,
        max_lines_per_file: int = 0,
    ) -> None:
        # Tasks sort and partition by a numeric key, formatted once per window rather than per row.
        writer = lines_df.select("_window", "payload").write.partitionBy("_window")
        writer.option("maxRecordsPerFile", max_lines_per_file).text(str(staging_dir))
        pane = load.part_name()
        load.publish(
            (
                staged,
                self.folder
                / _format_window_folder(int(staged.name.partition("=")[2]))
                / pane,
            )
            for staged in staging_dir.glob("_window=[!_]*")
        )


def _format_window_folder(start_micros: int) -> str:
    """Format the folder name, escaping colons like Spark so `window_start` reads as a timestamp."""
    start = (EPOCH + timedelta(microseconds=start_micros)).replace(tzinfo=None)
    return f"window_start={quote(start.isoformat())}Z"


def extract_part_uri(source_file: str) -> Column:
    """Extract a file's pane folder URI, or its own URI if it is directly in the window folder."""
    return regexp_extract(source_file, "(.*/window_start=[^/]*/[^/]*)", 1)


def extract_pane(source_file: str) -> Column:
    """Extract the pane name from a window file's URI."""
    return substring_index(
        substring_index(extract_part_uri(source_file), "/", -1), "_", 1
    )


def extract_shard(source_file: str) -> Column:
    """Extract the shard name from a window file's URI."""
    return substring_index(substring_index(source_file, "/", -1), "_", -1)
