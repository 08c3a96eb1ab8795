"""Plans that run the job's read and parse stages in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewdock.jobs.ingest import Ingest
from reviewdock.jobs.launch import open_source
from reviewdock.operators.parse import parse_records, valid_records
from reviewdock.plans.sandbox import Sandbox
from reviewdock.plans.shared_sql import (
    DELIVERIES_SQL,
    PARSED_DELIVERIES_SQL,
    UNLABELLED_SQL,
    VALID_DELIVERIES_SQL,
    VALID_LINES_SQL,
)
from reviewdock.schema import PAGE_REVIEW
from reviewdock.sources.capture import Capture
from reviewdock.sources.text_files import read_lines, relative_path
from reviewdock.streaming.runner import configure_stream_writer


def scan_text(
    spark: SparkSession, capture: str, pattern: str = "landing/*/*/*.json*"
) -> DataFrame:
    """Read plain or compressed uploads matching a glob, returning each line with its file path."""
    upload_dir = Sandbox(spark, capture).upload_folder()
    lines_df = read_lines(spark, f"{upload_dir.literal}/{pattern}")
    return lines_df.select(relative_path("source_file", upload_dir), "payload").toDF(
        "file_path", "line_text"
    )


MATCHED_LINES_SQL = r"""
    SELECT file_path, line_text FROM review_files JOIN review_lines USING (file_id)
    WHERE regexp_full_match(file_path, 'landing/[^/]*/[^/]*/[^/]*\.json[^/]*')"""


def scan_stream(spark: SparkSession, capture: str) -> DataFrame:
    """Read the subscription, returning one raw row per delivery even for multiline payloads."""
    sandbox = Sandbox(spark, capture)
    received_table = sandbox.table("received")
    messages_df = sandbox.subscription().select("message_id", "event_time", "payload")
    configure_stream_writer(
        messages_df, received_table.write, sandbox.checkpoint
    ).awaitTermination()
    return received_table.read()


RECEIVED_MESSAGES_SQL = f"SELECT message_id, event_time, payload FROM {DELIVERIES_SQL}"


def read_source(spark: SparkSession, capture: str) -> DataFrame:
    """Open each source type by name and ingest both with one schema, tagged by `source_kind`."""
    sandbox = Sandbox(spark, capture)
    records_table = sandbox.table(keep=["source_kind"])
    for kind, url in (
        ("files", sandbox.upload_folder().literal),
        ("stream", sandbox.subscription_url),
    ):
        raw_df = open_source(spark, kind, url).withColumn("source_kind", lit(kind))
        job = Ingest(records_table, rejects=sandbox.table(f"{kind}_rejects"))
        if raw_df.isStreaming:
            sandbox.drain(job, raw_df)
        else:
            job.run(raw_df)
    return records_table.read()


RECORDS_OF_BOTH_SOURCES_SQL = f"""
    SELECT 'files' AS source_kind, url, page_score::BIGINT AS page_score, {UNLABELLED_SQL}
    FROM {VALID_LINES_SQL} SEMI JOIN review_files USING (file_id)
    UNION ALL SELECT 'stream', url, page_score, {UNLABELLED_SQL} FROM {VALID_DELIVERIES_SQL}"""


def parse_json(spark: SparkSession, capture: str) -> DataFrame:
    """Parse each delivery, returning a validity flag and the review fields (null if invalid)."""
    parsed_df = parse_records(Capture(spark, capture).deliveries())
    return parsed_df.selectExpr(
        "message_id", "reason IS NULL AS is_valid", "url", "page_score"
    )


PARSED_FIELDS_SQL = (
    f"SELECT message_id, is_valid, url, page_score FROM {PARSED_DELIVERIES_SQL}"
)


def project_schema(spark: SparkSession, capture: str) -> DataFrame:
    """Return valid deliveries as records. Derived fields are null even if set in the payload."""
    return valid_records(Capture(spark, capture).deliveries()).select(
        *PAGE_REVIEW.names
    )


FRESH_RECORDS_SQL = (
    f"SELECT url, page_score, {UNLABELLED_SQL} FROM {VALID_DELIVERIES_SQL}"
)
