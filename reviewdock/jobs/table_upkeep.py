"""Maintenance jobs for the review table. Do not run them concurrently on the same table."""

from __future__ import annotations

from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, substring_index

from reviewdock.functions.base import RowFunction
from reviewdock.functions.sentiment import is_positive
from reviewdock.functions.times import utc_date
from reviewdock.operators.apply import apply_function
from reviewdock.schema import STORED_REVIEW, RecordSchema
from reviewdock.sinks.load import Load
from reviewdock.sinks.table import Table
from reviewdock.storage import materialise


def update_rows(
    table: Table,
    which: Column,
    function: RowFunction,
    schema: RecordSchema = STORED_REVIEW,
) -> None:
    """Apply `function` in place to the rows of `table` that match the predicate `which`.

    Only files containing matching rows are rewritten, and Parquet statistics let the scan skip most
    others. Old files are removed only after their replacements are published, so an interruption
    loses no data and the next run completes the swap.
    """
    journal = table.recover()
    for files in table.files_with(which):
        df = table.read_parts(files)
        updated_df = apply_function(df.filter(which), function, schema)
        with Load(table.spark, journal) as load:
            table.write(
                df.filter(~which.eqNullSafe(True)).unionByName(updated_df), load
            )
            table.retire(files, load)


def delete_rows(table: Table, which: Column) -> None:
    """Delete rows that match the predicate `which`, rewriting files as in `update_rows`."""
    journal = table.recover()
    for files in table.files_with(which):
        with Load(table.spark, journal) as load:
            table.write(table.read_parts(files).filter(~which.eqNullSafe(True)), load)
            table.retire(files, load)


def roll_up_reviews(reviews: Table, totals: Table, cutoff: datetime) -> None:
    """Replace reviews processed before `cutoff` with aggregates per `url` and `review_day`.

    `totals` holds one row per page and UTC day, with `rolled_reviews` and the score-based counts
    `rolled_positive` and `rolled_negative`. Reviews with a null `processing_time` are retained.
    Both tables are updated in one load, so retrying an interrupted run counts each review once.
    """
    is_before_cutoff = col("processing_time") < cutoff
    journal = reviews.recover()
    totals.create(_daily_totals(reviews.read()).schema)
    for files in reviews.files_with(is_before_cutoff):
        reviews_df = reviews.read_parts(files)
        with Load(reviews.spark, journal) as load:
            new_totals_df = load.pin(_daily_totals(reviews_df.filter(is_before_cutoff)))
            date_range = new_totals_df.agg(
                F.min("review_day"), F.max("review_day")
            ).first()
            totals_files = list(
                chain(*totals.files_with(col("review_day").between(*date_range)))
            )
            combined_df = new_totals_df.unionByName(totals.read_parts(totals_files))
            totals.write(
                combined_df.groupBy("url", "review_day")
                .sum()
                .toDF(*new_totals_df.columns),
                load,
            )
            totals.retire(totals_files, load)
            reviews.write(reviews_df.filter(~is_before_cutoff.eqNullSafe(True)), load)
            reviews.retire(files, load)


def _daily_totals(reviews_df: DataFrame) -> DataFrame:
    return reviews_df.groupBy(
        "url", utc_date("processing_time").alias("review_day")
    ).agg(
        count("*").alias("rolled_reviews"),
        count_if(is_positive()).alias("rolled_positive"),
        count_if(~is_positive()).alias("rolled_negative"),
    )


def backfill_labels(table: Table, function: RowFunction) -> None:
    """Backfill sentiment labels for scored rows that were ingested without a row function."""
    update_rows(table, expr("sentiment IS NULL AND page_score IS NOT NULL"), function)


def compact_table(table: Table, small_bytes: int = 16 << 20) -> None:
    """Compact the small files written by micro-batches without changing any rows.

    Safe to run while a stream is writing. Adaptive query execution sizes the output files. Loads
    containing a file of at least `small_bytes` are skipped.
    """
    journal = table.recover()
    files_df = table.spark.read.load(
        table.folder.literal, "binaryFile", recursiveFileLookup=True
    )
    part_col = substring_index("path", "/", str(table.folder).count("/") + 2).alias(
        "part"
    )
    small_parts_df = materialise(
        files_df.groupBy(part_col)
        .agg(count("*").alias("files"), F.max("length").alias("largest"))
        .filter(col("largest") < small_bytes)
    )
    if (small_parts_df.agg(F.sum("files")).first()[0] or 0) < 2:
        return
    for parts in table.in_loads(small_parts_df.select("part")):
        with Load(table.spark, journal) as load:
            table.write(table.read_parts(parts).hint("rebalance"), load)
            table.retire(parts, load)


def deduplicate_retried_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows written by retried appends, recording the occurrence count in `copies`.

    Duplicates match on every column, including `processing_time`. Rows with a null
    `processing_time` are all retained, since they could be separate but identical reviews.
    """
    has_timestamp = col("processing_time").isNotNull()
    deduped_df = (
        df.filter(has_timestamp).groupBy(*df.columns).agg(count("*").alias("copies"))
    )
    return deduped_df.unionByName(
        df.filter(~has_timestamp).withColumn("copies", lit(1).cast("long"))
    )
