"""The job's write step in isolation: writing typed rows to each type of sink."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reviewdock.functions.times import DAY
from reviewdock.jobs.launch import open_destination
from reviewdock.operators.parse import valid_records
from reviewdock.operators.render import to_json_line
from reviewdock.operators.windows import Windows
from reviewdock.plans.sandbox import Sandbox
from reviewdock.plans.shared_sql import (
    EPOCH_SQL,
    STORED_SQL,
    VALID_DELIVERIES_SQL,
    json_line,
)
from reviewdock.sinks.load import Load
from reviewdock.sources.capture import Capture


def rows_to_json(spark: SparkSession, capture: str) -> DataFrame:
    """Serialise stored reviews as file sink JSON lines: schema order, explicit nulls, ISO times."""
    reviews = Capture(spark, capture).stored_reviews()
    return reviews.select(to_json_line(reviews.columns).alias("json_line"))


JSON_LINES_SQL = f"SELECT {json_line('processing_time')} AS json_line FROM {STORED_SQL}"


def sink_table(spark: SparkSession, capture: str) -> DataFrame:
    """Append the stored reviews twice, creating the table on first write and keeping duplicates."""
    sandbox = Sandbox(spark, capture)
    for _ in range(2):
        sandbox.table().append(sandbox.stored_reviews())
    return sandbox.table().read()


STORED_TWICE_SQL = f"FROM {STORED_SQL} UNION ALL FROM {STORED_SQL}"


def sink_windowed_files(spark: SparkSession, capture: str) -> DataFrame:
    """Write valid deliveries to one-minute window folders in one batch, with no lateness limit."""
    sandbox = Sandbox(spark, capture)
    sink = sandbox.window_folders(windows=Windows(lateness=None))
    sink.append(
        valid_records(sandbox.deliveries()).select("event_time", "url", "page_score")
    )
    return sink.read("url STRING, page_score INT")


ALL_WINDOWED_SQL = f"SELECT window_start, url, page_score FROM {VALID_DELIVERIES_SQL}"


def export_table_to_files(
    spark: SparkSession,
    capture: str,
    time_column: str = "processing_time",
    size: timedelta = DAY,
) -> DataFrame:
    """Write the stored reviews to one folder per window. Null timestamps use the epoch window."""
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.stored_reviews()
    sink = sandbox.window_folders(
        windows=Windows(size, lateness=None, time_column=time_column)
    )
    sink.append(reviews)
    return sink.read(reviews.schema)


STORED_BY_DAY_SQL = f"""
    SELECT coalesce(date_trunc('day', processing_time), {EPOCH_SQL}) AS window_start, *
    FROM {STORED_SQL}"""


def write_destination(spark: SparkSession, capture: str) -> DataFrame:
    """Open each type of sink by name, write the stored reviews to both and read them back."""
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.stored_reviews()
    table_sink = open_destination(spark, "table", sandbox.table_name("reviews"))
    file_sink = open_destination(spark, "files", f"{sandbox.folder}/windows/")
    with Load(spark) as load:
        table_sink.write(reviews, load)
        file_sink.write(reviews, load)
    table_df = table_sink.read().selectExpr("'table' AS destination_kind", "*")
    files_df = file_sink.read(reviews.schema).selectExpr("'files'", *reviews.columns)
    return table_df.union(files_df)


STORED_IN_BOTH_SQL = (
    f"SELECT unnest(['table', 'files']) AS destination_kind, * FROM {STORED_SQL}"
)
