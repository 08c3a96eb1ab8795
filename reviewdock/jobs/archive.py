"""Maintenance jobs for window folders.

These jobs remove only the panes they read, and only after the replacements are fully written, so a
stream can keep appending panes concurrently. Run only one maintenance job per folder at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    nvl2,
    octet_length,
)
from pyspark.sql.types import StringType, StructField, StructType

from reviewdock.functions.base import RowFunction
from reviewdock.operators.apply import apply_function
from reviewdock.operators.numbering import number_lines
from reviewdock.operators.parse import parse_records
from reviewdock.operators.render import to_json_line
from reviewdock.schema import PAGE_REVIEW, RecordSchema
from reviewdock.sinks.load import Load
from reviewdock.sinks.window_folders import (
    WindowFolders,
    extract_pane,
    extract_part_uri,
    extract_shard,
)
from reviewdock.storage import materialise

_LABELLED_REVIEW = RecordSchema(
    StructType(
        [*PAGE_REVIEW.parsed, StructField("sentiment", StringType(), nullable=False)]
    )
)


def compact_windows(
    folders: WindowFolders, max_lines: int = 100_000, which: Column | None = None
) -> DataFrame:
    """Compact each window into the fewest possible files of at most `max_lines` lines.

    The first pass only counts lines, and windows that are already compact are skipped. Line numbers
    come from per-file counts rather than a sort, so large windows are written in parallel.

    Args:
        folders: The archive to compact.
        max_lines: Maximum number of lines per file.
        which: A predicate on `window_start`. By default, all windows are compacted.

    Returns:
        One row per window, with `files_before` and `panes` measured before compaction, and
        `line_count`, `text_bytes` and `files_after` measured afterwards.
    """
    which = lit(True) if which is None else which
    journal = folders.recover()
    file_line_counts = materialise(
        folders.read_lines()
        .filter(which)
        .groupBy("window_start", "source_file")
        .count()
    )
    is_compact = (
        f"count(*) = ceil(sum(count) / {max_lines}) AND max(count) <= {max_lines}"
    )
    windows_to_compact = (
        file_line_counts.groupBy("window_start")
        .agg(expr(f"{is_compact} AS is_compact"))
        .filter("NOT is_compact")
    )
    for panes in folders.in_loads(
        _filter_panes_by_window(windows_to_compact, file_line_counts)
    ):
        with Load(folders.spark, journal) as load:
            lines = number_lines(folders.read_lines(panes), "window_start", load.pin)
            file_index = expr(f"(line_no - 1) DIV {max_lines}")
            folders.write_lines(
                lines.repartition("window_start", file_index), load, max_lines
            )
            load.retire(panes)

    stats_before = file_line_counts.groupBy("window_start").agg(
        count_distinct(extract_shard("source_file")).alias("files_before"),
        count_distinct(extract_pane("source_file")).alias("panes"),
    )
    stats_after = (
        folders.read_lines()
        .filter(which)
        .groupBy("window_start")
        .agg(
            count("*").alias("line_count"),
            F.sum(octet_length("payload")).alias("text_bytes"),
            count_distinct("source_file").alias("files_after"),
        )
    )
    return stats_before.join(stats_after, "window_start")


def relabel_windows(folders: WindowFolders, function: RowFunction) -> None:
    """Reprocess every window that contains a valid line with no sentiment label.

    Invalid lines in those windows are preserved byte for byte. Other windows are scanned once to
    check for missing labels, and their files are left unchanged.
    """
    if function is None:
        raise ValueError("without a row function, relabelling would only remove labels")
    journal = folders.recover()
    file_flags = materialise(
        parse_records(folders.read_lines(), _LABELLED_REVIEW)
        .groupBy("window_start", "source_file")
        .agg(expr("bool_or(reason = 'missing_sentiment') AS unlabelled"))
    )
    for panes in folders.in_loads(
        _filter_panes_by_window(file_flags.filter("unlabelled"), file_flags)
    ):
        relabelled_df = apply_function(
            parse_records(folders.read_lines(panes)), function
        )
        payload = nvl2("reason", "payload", to_json_line(PAGE_REVIEW.names))
        output_df = relabelled_df.select("window_start", payload.alias("payload"))
        with Load(folders.spark, journal) as load:
            folders.write_lines(output_df.hint("rebalance", "window_start"), load)
            load.retire(panes)


def delete_lines(
    folders: WindowFolders, which: Column, schema: RecordSchema = PAGE_REVIEW
) -> None:
    """Delete valid lines whose parsed fields match the `which` predicate.

    Only files containing a match are rewritten. Their remaining lines, including invalid ones, are
    preserved byte for byte.
    """
    journal = folders.recover()
    should_delete = isnull("reason") & which.eqNullSafe(True)
    matched_df = parse_records(folders.read_lines(), schema).filter(should_delete)
    for files in folders.in_loads(matched_df.select("window_start", "source_file")):
        retained_df = parse_records(folders.read_lines(files), schema).filter(
            ~should_delete
        )
        with Load(folders.spark, journal) as load:
            folders.write_lines(retained_df, load)
            load.retire(files)


def _filter_panes_by_window(windows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the panes in `files` that belong to any of the given `windows`."""
    matched_files = files.join(
        windows.select("window_start"), "window_start", "left_semi"
    )
    return matched_files.select("window_start", extract_part_uri("source_file"))
