"""File-level jobs for auditing, deduplicating and loading uploads.

Most take numbered lines from `read_numbered_lines` and, where needed, a listing from `list_files`.
Per-file reductions always use partial aggregation, so work stays distributed across tasks even when
the input is skewed towards one file.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, row_number, struct, when

from reviewdock.concurrency import run_concurrently
from reviewdock.functions.sentiment import is_score_in_range
from reviewdock.jobs.ingest import Ingest
from reviewdock.operators.parse import parse_records
from reviewdock.sinks.load import Load
from reviewdock.sinks.table import Table
from reviewdock.sources.text_files import NoInputFilesError, read_lines, watch_lines
from reviewdock.storage import Location, materialise
from reviewdock.streaming.runner import CONTINUOUSLY

log = logging.getLogger(__name__)

_LINES_PER_BLOCK = 65536


def audit_files(listing_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each listed file's strict validation status, line counts and first invalid line."""
    is_invalid = col("reason").isNotNull()
    file_stats_df = (
        parse_records(lines_df)
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            count_if(is_invalid).alias("invalid_lines"),
            F.min(when(is_invalid, col("line_no"))).alias("first_invalid_line"),
            count_if(~is_score_in_range()).alias("off_scale_lines"),
        )
    )
    status = """CASE WHEN line_count = 0 THEN 'empty'
                     WHEN invalid_lines > 0 THEN 'refused' ELSE 'clean' END AS status"""
    return (
        listing_df.join(file_stats_df, "file_id", "left")
        .fillna(0, ["line_count", "invalid_lines", "off_scale_lines"])
        .selectExpr("file_id", "file_path", status, *file_stats_df.columns[1:])
    )


def load_whole_files(lines_df: DataFrame, job: Ingest, refused: Table) -> None:
    """Load only the files in which every line is valid.

    `refused` receives one row per rejected file, with its first invalid line and the reason. The
    first pass finds these files and the second writes; only the small list of rejected files is
    materialised in between.
    """
    with Load(lines_df.sparkSession) as load:
        rejected_files_df = load.pin(
            parse_records(lines_df, job.schema)
            .filter("reason IS NOT NULL")
            .groupBy("file_id")
            .agg(F.min(struct("line_no", "reason", "payload")).alias("first"))
            .select("file_id", "first.*")
        )
        valid_df = lines_df.join(
            rejected_files_df.select("file_id"), "file_id", "left_anti"
        )
        job.write(parse_records(valid_df, job.schema), load)
        refused.write(rejected_files_df, load)


def load_matching_files(spark: SparkSession, jobs: Mapping[str, Ingest]) -> list[str]:
    """Run each job on the files matching its glob, and return the globs that matched any files.

    Loads run concurrently. A glob with no matches is logged and does not affect the other loads.
    """

    def load_pattern(pattern: str) -> bool:
        try:
            jobs[pattern].run(read_lines(spark, pattern))
        except NoInputFilesError as error:
            log.error("Nothing was loaded: %s", error)
            return False
        return True

    return list(
        compress(
            jobs,
            run_concurrently(
                spark, [partial(load_pattern, pattern) for pattern in jobs]
            ),
        )
    )


def load_new_files(
    spark: SparkSession,
    folder: str,
    job: Ingest,
    checkpoint: str | Location,
    *,
    read_hidden_names: bool = True,
    **metadata: Column,
) -> None:
    """Run `job` incrementally on the files in `folder` not yet loaded with this checkpoint.

    Intended for scheduled runs: returns once all available files are processed, and writes nothing
    if there are no new files. `metadata` defines extra columns for the sinks and may reference
    `source_file`. See `watch_lines` for `read_hidden_names`.
    """
    lines_df = watch_lines(spark, folder, read_hidden_names=read_hidden_names)
    query = job.start(lines_df.withColumns(metadata), checkpoint, CONTINUOUSLY)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def find_duplicate_uploads(listing_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Map each listed file to the earliest upload with the same lines in the same order.

    Returns `file_id`, `kept_file_id` and `skipped`, which is true when the two IDs differ. Empty
    files are never treated as duplicates.
    """
    files_df = materialise(
        listing_df.select("file_id", "uploaded_at").join(
            _compute_content_digests(lines_df), "file_id", "left"
        )
    )
    originals_df = (
        files_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(struct("uploaded_at", "file_id"))["file_id"].alias("original"))
    )
    return files_df.join(originals_df, "digest", "left").selectExpr(
        "file_id",
        "coalesce(original, file_id) AS kept_file_id",
        "coalesce(original != file_id, false) AS skipped",
    )


def load_deduplicated_uploads(
    listing_df: DataFrame, lines_df: DataFrame, job: Ingest
) -> DataFrame:
    """Load the listed files, skipping duplicates, and return the `find_duplicate_uploads` result."""
    dedup_report_df = materialise(find_duplicate_uploads(listing_df, lines_df))
    job.run(
        lines_df.join(dedup_report_df.filter("NOT skipped"), "file_id", "left_semi")
    )
    return dedup_report_df


def _compute_content_digests(lines_df: DataFrame) -> DataFrame:
    """Compute a 256-bit `digest` per file from the SHA-256 of each line and its position.

    Line hashes are combined with XOR, which is order-independent and can be aggregated across
    tasks. Including the position prevents duplicate lines from cancelling out.
    """
    hashed_df = _add_line_positions(lines_df).selectExpr(
        "file_id", "sha2(position || ':' || payload, 256) AS sha"
    )
    lane_exprs = ", ".join(f"hex(bit_xor(xxhash64({lane}, sha)))" for lane in range(4))
    return hashed_df.groupBy("file_id").agg(
        expr(f"concat_ws('/', {lane_exprs}) AS digest")
    )


def _add_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add each line's 1-based `position` within its file.

    Files with contiguous line numbers reuse `line_no`, avoiding a shuffle. Files with gaps are
    ranked block by block.
    """
    gap_files_df = materialise(
        lines_df.groupBy("file_id")
        .agg(expr("min(line_no) != 1 OR max(line_no) != count(*) AS has_gaps"))
        .filter("has_gaps")
    )
    numbered_df = lines_df.withColumn("position", col("line_no"))
    if gap_files_df.isEmpty():
        return numbered_df

    block_keys = ["file_id", "block_no"]
    block_lines_df = lines_df.join(gap_files_df, "file_id", "left_semi").withColumn(
        "block_no", expr(f"line_no DIV {_LINES_PER_BLOCK}")
    )
    offset = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("block_no")
    ) - col("count")
    offsets_df = (
        block_lines_df.groupBy(*block_keys)
        .count()
        .select(*block_keys, offset.alias("lines_before"))
    )
    rank = row_number().over(Window.partitionBy(*block_keys).orderBy("line_no"))
    ranked_df = block_lines_df.join(offsets_df, block_keys).withColumn(
        "position", rank + col("lines_before")
    )
    return numbered_df.join(gap_files_df, "file_id", "left_anti").unionByName(
        ranked_df.drop("block_no", "lines_before")
    )
