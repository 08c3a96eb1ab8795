"""Assign line numbers without sorting the lines or moving a whole file into one partition."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from reviewdock.storage import materialise


def number_lines(
    source_df: DataFrame,
    partition_col: str,
    persist: Callable[[DataFrame], DataFrame] = materialise,
) -> DataFrame:
    """Add a 1-based `line_no` per `partition_col` value, ordered by file and position in the file.

    A task reads each file split sequentially, so its lines get consecutive ids. Computing the
    offset from ids to line numbers therefore needs only one row per split.

    Args:
        source_df: Lines read directly from a file source, with a `source_file` column.
        partition_col: A column whose value is constant within each file.
        persist: Materialises or caches the lines. They are used twice, and a second scan might
            split the files differently.
    """
    split_keys = list(dict.fromkeys([partition_col, "source_file", "_split"]))
    lines = persist(
        source_df.selectExpr(
            "*",
            "_metadata.file_block_start AS _split",
            "monotonically_increasing_id() AS _id",
        )
    )
    running_count = F.sum(count("*")).over(
        Window.partitionBy(partition_col).orderBy(*split_keys)
    )
    offsets = materialise(
        lines.groupBy(*split_keys).agg((running_count - F.max("_id")).alias("_shift"))
    )
    return lines.join(offsets, split_keys).select(
        *source_df.columns, expr("_id + _shift AS line_no")
    )
