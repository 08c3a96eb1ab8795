"""Single entry point for ingesting from files or a stream into a table or files."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewdock.functions.loading import load_function
from reviewdock.jobs.ingest import Ingest
from reviewdock.operators.windows import Windows
from reviewdock.schema import PAGE_REVIEW, RecordSchema
from reviewdock.sinks.table import Table
from reviewdock.sinks.window_folders import WindowFolders
from reviewdock.sources.subscription import read_subscription
from reviewdock.sources.text_files import read_lines
from reviewdock.storage import Location, get_shared_folder

log = logging.getLogger(__name__)

SOURCE_KINDS = ("files", "stream")
DESTINATION_KINDS = ("table", "files")


class InvalidLaunchError(ValueError):
    """A required option is missing or has an unknown value."""


@dataclass(frozen=True)
class Launch:
    """Job launch options, validated before any data is read or written.

    Attributes:
        source_kind: `files` or `stream`.
        input_url: A path, a glob, or a subscription accepted by `read_subscription`.
        destination_kind: `table` or `files`.
        output_url: A table name or a folder.
        function_name: Name of the row function, passed to `load_function`.
    """

    source_kind: str
    input_url: str
    destination_kind: str
    output_url: str
    function_name: str | None = None

    def __post_init__(self) -> None:
        validation_errors = [
            f"{option} must be one of {kinds}, not {getattr(self, option)!r}"
            for option, kinds in (
                ("source_kind", SOURCE_KINDS),
                ("destination_kind", DESTINATION_KINDS),
            )
            if getattr(self, option) not in kinds
        ]
        validation_errors += [
            f"{option} is required"
            for option in ("input_url", "output_url")
            if getattr(self, option) is None
        ]
        if validation_errors:
            raise InvalidLaunchError("; ".join(validation_errors))


def open_source(spark: SparkSession, kind: str, url: str) -> DataFrame:
    """Return the raw input as a batch DataFrame for `files` or a streaming one for `stream`."""
    return {"files": read_lines, "stream": read_subscription}[kind](spark, url)


def open_destination(
    spark: SparkSession,
    kind: str,
    url: str,
    windows: Windows = Windows(),
    expired: Table | None = None,
) -> Table | WindowFolders:
    """Return a `Table` sink for `table` or a `WindowFolders` sink for `files`."""
    if kind not in DESTINATION_KINDS:
        raise InvalidLaunchError(f"unknown kind of destination: {kind!r}")
    if kind == "table":
        return Table(spark, url)
    return WindowFolders(spark, url, windows, expired=expired)


def launch(
    spark: SparkSession,
    options: Launch,
    *,
    rejects: str | None = None,
    errors: str | None = None,
    expired: str | None = None,
    checkpoint: str | Location | None = None,
    every: timedelta | None = None,
    schema: RecordSchema = PAGE_REVIEW,
    windows: Windows = Windows(),
    derive_watermark: bool = False,
    function_options: Mapping[str, Any] | None = None,
    allow_import: bool = True,
) -> StreamingQuery | None:
    """Run the ingestion job described by `options`.

    Batch loads block until complete. Streaming loads return the started query immediately.

    Args:
        spark: Spark session.
        options: Source, destination and row function settings.
        rejects: Table for invalid input. If omitted, invalid input fails the job.
        errors: Table for rows on which a Python function raises. If omitted, errors fail the job.
        expired: Table for rows that arrive too late for their window.
        checkpoint: Streaming checkpoint location. Defaults to a folder in `spark.checkpoint.dir`
            derived from the source and destination, so relaunching the same job resumes it.
        every: Streaming trigger interval. If omitted, the query stops once it has caught up.
        schema: Record schema.
        windows: Window configuration for a `files` destination.
        derive_watermark: Derive the watermark from the maximum event time seen so far, ignoring
            any source watermark. See `Ingest.start`.
        function_options: Extra arguments for `load_function`, such as `strict` or `clock`.
        allow_import: Passed to `load_function`.
    """
    log.info("Launching %s", options)

    def open_table(name: str | None) -> Table | None:
        return None if name is None else Table(spark, name)

    kind = options.destination_kind
    url = options.output_url
    job = Ingest(
        open_destination(spark, kind, url, windows, open_table(expired)),
        function=load_function(
            options.function_name, allow_import=allow_import, **(function_options or {})
        ),
        schema=schema,
        rejects=open_table(rejects),
        errors=open_table(errors),
    )
    raw_df = open_source(spark, options.source_kind, options.input_url)
    if raw_df.isStreaming:
        checkpoint = checkpoint or _get_checkpoint_location(spark, options)
        return job.start(raw_df, checkpoint, every, derive_watermark=derive_watermark)
    job.run(raw_df)
    return None


def _get_checkpoint_location(spark: SparkSession, options: Launch) -> Location:
    job_key = "\n".join(
        [options.input_url, options.destination_kind, options.output_url.rstrip("/")]
    )
    return (
        get_shared_folder(spark)
        / f"ingest-{hashlib.sha256(job_key.encode()).hexdigest()[:16]}"
    )
