"""File-level ingestion of the upload folder: validation, incremental loads and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, format_string, lit, regexp_extract

from reviewdock.jobs.ingest import Ingest
from reviewdock.jobs.uploads import (
    audit_files,
    load_deduplicated_uploads,
    load_new_files,
    load_whole_files,
)
from reviewdock.plans.sandbox import Sandbox
from reviewdock.plans.shared_sql import (
    LABELLED_SQL,
    PARSED_LINES_SQL,
    VALID_LINES_SQL,
    to_utc,
)
from reviewdock.sources.capture import Capture
from reviewdock.sources.replay import StagedFileBatches, write_named_files
from reviewdock.sources.text_files import list_files, read_numbered_lines, relative_path

# Default run times for the scheduled load while uploads are still arriving.
SCHEDULE = (
    datetime(2024, 1, 29, tzinfo=timezone.utc),
    datetime(2024, 1, 30, tzinfo=timezone.utc),
)


def file_load_audit(spark: SparkSession, capture: str) -> DataFrame:
    """Audit each upload before loading, reporting its invalid line count and first invalid line."""
    source = Capture(spark, capture)
    return audit_files(source.uploads(), source.uploaded_lines())


FILE_AUDIT_SQL = f"""
    SELECT file_id, file_path,
           CASE WHEN count(line_no) = 0 THEN 'empty' WHEN bool_and(is_valid) THEN 'clean'
                ELSE 'refused' END AS status,
           count(line_no) AS line_count, count(*) FILTER (NOT is_valid) AS invalid_lines,
           min(line_no) FILTER (NOT is_valid) AS first_invalid_line,
           count(*) FILTER (page_score NOT BETWEEN 0 AND 10) AS off_scale_lines
    FROM review_files LEFT JOIN {PARSED_LINES_SQL} USING (file_id) GROUP BY file_id, file_path"""


def audit_upload_folder(spark: SparkSession, capture: str) -> DataFrame:
    """Audit the uploads as raw files with no stored line numbers, and list the rejected files."""
    folder = Sandbox(spark, capture).upload_folder()
    files_df = list_files(spark, folder.literal)
    lines_df = read_numbered_lines(spark, folder.literal)
    rejected_df = audit_files(files_df, lines_df).filter("status = 'refused'")
    path = relative_path("file_id", folder).alias("file_path")
    return rejected_df.select(path, "line_count", "invalid_lines", "first_invalid_line")


REJECTED_FILES_SQL = f"""
    SELECT file_path, count(*) AS line_count, count(*) FILTER (NOT is_valid) AS invalid_lines,
           min(position) FILTER (NOT is_valid) AS first_invalid_line
    FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY file_id, line_no) AS position
          FROM review_files JOIN {PARSED_LINES_SQL} USING (file_id))
    GROUP BY file_path HAVING invalid_lines > 0"""


def require_valid(spark: SparkSession, capture: str) -> DataFrame:
    """Load only fully valid files. Files with any invalid line are listed in a separate table."""
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.table(keep=["file_id", "line_no"])
    load_whole_files(
        sandbox.uploaded_lines(),
        Ingest(reviews),
        refused=sandbox.table("refused_files"),
    )
    return reviews.read().select("file_id", "line_no", "url", "page_score")


FULLY_VALID_FILES_SQL = f"""
    SELECT file_id, line_no, url, page_score::BIGINT AS page_score FROM {PARSED_LINES_SQL}
    QUALIFY bool_and(is_valid) OVER (PARTITION BY file_id)"""


def ingest_new_files(
    spark: SparkSession, capture: str, schedule: Sequence[datetime] = SCHEDULE
) -> DataFrame:
    """Incrementally ingest a watched folder, loading each upload in the first run after it arrives.

    Runs once at each time in `schedule`, once after the last upload, and once with no new files.
    """
    sandbox = Sandbox(spark, capture)
    uploads = StagedFileBatches(spark, sandbox.folder / "uploads")
    runs_missed = sum(
        ((col("uploaded_at") >= time).cast("int") for time in schedule), lit(0)
    )
    # Name files by ID so none is treated as hidden and rows trace back to a file without a join.
    extension = regexp_extract("file_path", r"\.(gz|bz2)\z", 0)
    path = format_string("wave=%d/%d.json%s", runs_missed + 1, "file_id", extension)
    files_df = sandbox.uploads().withColumn("file_path", path)
    write_named_files(files_df, sandbox.uploaded_lines(), uploads.held)

    reviews = sandbox.table(keep=["run_no", "file_id"])
    job = sandbox.labelling_job(reviews)
    folder = uploads.watched.literal
    file_id = expr(
        "bigint(substring_index(substring_index(source_file, '/', -1), '.', 1))"
    )
    for run_no in range(1, len(schedule) + 3):
        uploads.release(run_no)
        metadata = {"run_no": lit(run_no), "file_id": file_id}
        load_new_files(
            spark, folder, job, sandbox.checkpoint, read_hidden_names=False, **metadata
        )
    return (
        reviews.read()
        .withColumn("run_no", col("run_no").cast("int"))
        .drop("processing_time")
    )


LINES_PER_RUN_SQL = f"""
    SELECT CASE WHEN {to_utc("uploaded_at")} < TIMESTAMP '2024-01-29' THEN 1
                WHEN {to_utc("uploaded_at")} < TIMESTAMP '2024-01-30' THEN 2 ELSE 3 END AS run_no,
           file_id, {LABELLED_SQL}
    FROM review_files JOIN {VALID_LINES_SQL} USING (file_id)"""


def skip_reuploaded_files(spark: SparkSession, capture: str) -> DataFrame:
    """Load the uploads, skipping duplicates of earlier files, and report rows loaded per file."""
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.table(keep=["file_id"])
    status_df = load_deduplicated_uploads(
        sandbox.uploads(), sandbox.uploaded_lines(), sandbox.labelling_job(reviews)
    )
    row_counts_df = (
        reviews.read().groupBy("file_id").agg(count("*").alias("rows_loaded"))
    )
    return status_df.join(row_counts_df, "file_id", "left").fillna(0, ["rows_loaded"])


REUPLOADS_SQL = f"""
    WITH contents AS (
        SELECT file_id, list(line_text ORDER BY line_no) AS content, count(url) AS valid_lines
        FROM {PARSED_LINES_SQL} GROUP BY file_id),
    kept AS (
        SELECT *, if(content IS NULL, file_id,
                     first(file_id) OVER (PARTITION BY content ORDER BY uploaded_at, file_id))
                  AS kept_file_id
        FROM review_files LEFT JOIN contents USING (file_id))
    SELECT file_id, kept_file_id, file_id != kept_file_id AS skipped,
           if(skipped, 0, coalesce(valid_lines, 0)) AS rows_loaded
    FROM kept"""
