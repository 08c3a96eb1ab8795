"""End-to-end ingestion plans for each combination of source and sink."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from reviewdock.concurrency import run_concurrently
from reviewdock.functions.times import HOUR
from reviewdock.jobs.ingest import Ingest
from reviewdock.jobs.launch import InvalidLaunchError, Launch, launch, open_destination
from reviewdock.plans.sandbox import CLOCK, REVIEW_LINE_SCHEMA, Sandbox
from reviewdock.plans.shared_sql import (
    CLOCK_SQL,
    EPOCH_SQL,
    LABELLED_SQL,
    PARSED_DELIVERIES_SQL,
    STORED_SQL,
    VALID_DELIVERIES_SQL,
    VALID_LINES_SQL,
    as_int,
    as_text,
    json_line,
    extract_json_field,
)
from reviewdock.reports.stream_health import count_per_window
from reviewdock.schema import RecordSchema
from reviewdock.storage import Location, escape_glob

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = pa.schema(
    {
        "launch_id": pa.int64(),
        "status": pa.string(),
        "rows_written": pa.int64(),
        "positive_rows": pa.int64(),
        "unlabelled_rows": pa.int64(),
    }
)


def ingest_files_to_table(spark: SparkSession, capture: str) -> DataFrame:
    """Read the uploaded lines as text files, label the valid ones and append them to a table."""
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.table()
    sandbox.labelling_job(reviews).run(
        sandbox.from_text_files(sandbox.uploaded_lines())
    )
    return reviews.read()


LABELLED_LINES_SQL = (
    f"SELECT {LABELLED_SQL}, {CLOCK_SQL} AS processing_time FROM {VALID_LINES_SQL}"
)


def ingest_stream_to_table(spark: SparkSession, capture: str) -> DataFrame:
    """Stream one labelled row per valid delivery into a new table, regardless of lateness."""
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.table()
    sandbox.drain(sandbox.labelling_job(reviews))
    return reviews.read()


LABELLED_DELIVERIES_SQL = f"""
    SELECT {LABELLED_SQL}, {CLOCK_SQL} AS processing_time FROM {VALID_DELIVERIES_SQL}"""


def ingest_stream_to_files(spark: SparkSession, capture: str) -> DataFrame:
    """Stream the deliveries into one-minute window folders, allowing one minute of lateness."""
    sandbox = Sandbox(spark, capture)
    file_sink = sandbox.window_folders()
    sandbox.drain(sandbox.labelling_job(file_sink))
    return file_sink.read(REVIEW_LINE_SCHEMA)


WINDOWED_DELIVERIES_SQL = f"""
    SELECT window_start, url, page_score, sentiment, {CLOCK_SQL} AS processing_time
    FROM {VALID_DELIVERIES_SQL} WHERE NOT is_expired"""


def ingest_files_to_files(spark: SparkSession, capture: str) -> DataFrame:
    """Label the uploaded lines and write them as JSON lines.

    The lines have no event time, so they are all assigned to the same window.
    """
    sandbox = Sandbox(spark, capture)
    file_sink = sandbox.window_folders()
    sandbox.labelling_job(file_sink).run(
        sandbox.from_text_files(sandbox.uploaded_lines())
    )
    return file_sink.read_lines().selectExpr("window_start", "payload AS json_line")


LABELLED_JSON_LINES_SQL = f"""
    SELECT {EPOCH_SQL} AS window_start, {json_line(CLOCK_SQL)} AS json_line
    FROM {VALID_LINES_SQL}"""


def ingest_declared_schema(spark: SparkSession, capture: str) -> DataFrame:
    """Stream into a table using a wider schema to drive parsing, validation and output columns."""
    schema = RecordSchema.from_ddl(
        "url STRING NOT NULL, page_score INT NOT NULL, lang STRING, dwell_ms INT"
    )
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.table()
    sandbox.drain(Ingest(reviews, schema=schema, rejects=sandbox.rejects))
    return reviews.read()


WIDER_RECORDS_SQL = f"""
    SELECT url, page_score::BIGINT AS page_score, {as_text("sent_lang")} AS lang,
           ({as_int("sent_dwell")})::BIGINT AS dwell_ms
    FROM (SELECT *, {extract_json_field("doc", "lang")} AS sent_lang, {extract_json_field("doc", "dwell_ms")} AS sent_dwell
          FROM {VALID_DELIVERIES_SQL})
    WHERE (sent_lang IS NULL OR lang IS NOT NULL)
      AND (sent_dwell IS NULL OR dwell_ms IS NOT NULL)"""


def rerun_into_existing_table(spark: SparkSession, capture: str) -> DataFrame:
    """Append the same files to a populated table twice, an hour apart. All rows are retained."""
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.stored_table()
    lines_df = sandbox.from_text_files(sandbox.uploaded_lines())
    for clock in (CLOCK, CLOCK + HOUR):
        sandbox.labelling_job(reviews, clock=clock).run(lines_df)
    return reviews.read()


STORED_AND_TWICE_LOADED_SQL = f"""
    FROM {STORED_SQL} UNION ALL
    SELECT {LABELLED_SQL}, {CLOCK_SQL} + to_hours(unnest([0, 1])) FROM {VALID_LINES_SQL}"""


def fan_out_and_reconcile(spark: SparkSession, capture: str) -> DataFrame:
    """Fan out one subscription to a table and window folders, then reconcile the row counts.

    Per window, deliveries = dead_letters + table_rows, and table_rows = file_rows + expired.
    """
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.table(keep=["event_time"])
    file_sink = sandbox.window_folders(expired=sandbox.table("expired"))
    sandbox.drain(sandbox.labelling_job(reviews, file_sink))

    datasets = {
        "deliveries": file_sink.windows.assign(sandbox.deliveries()),
        "dead_letters": file_sink.windows.assign(sandbox.rejects.read()),
        "table_rows": file_sink.windows.assign(reviews.read()),
        "file_rows": file_sink.read_lines(),
        "expired": file_sink.windows.assign(file_sink.expired.read()),
    }
    return count_per_window(datasets)


DELIVERY_RECONCILIATION_SQL = f"""
    SELECT window_start, count(*) AS deliveries, count(*) FILTER (NOT is_valid) AS dead_letters,
           count(*) FILTER (is_valid) AS table_rows,
           count(*) FILTER (is_valid AND NOT is_expired) AS file_rows,
           count(*) FILTER (is_valid AND is_expired) AS expired
    FROM {PARSED_DELIVERIES_SQL} GROUP BY window_start"""


def ingest_launches(spark: SparkSession, capture: str) -> DataFrame:
    """Replay each recorded launch into a separate destination and count the rows written.

    `status` is `rejected` for invalid options, `no_input` if no upload's path starts with
    `input_url`, and `done` otherwise.
    """
    sandbox = Sandbox(spark, capture)
    launches = sandbox.launches().collect()
    matched_urls = _find_urls_with_input(launches, sandbox.uploads())
    replay = partial(
        _replay_launch,
        sandbox,
        sandbox.upload_folder(),
        matched_urls,
        sandbox.table_name("launch"),
    )
    numbered = enumerate(launches)
    outcomes = run_concurrently(
        spark, [partial(replay, number, row) for number, row in numbered]
    )
    records = [dict(zip(_OUTCOME_SCHEMA.names, outcome)) for outcome in outcomes]
    return spark.createDataFrame(pa.Table.from_pylist(records, _OUTCOME_SCHEMA))


def _find_urls_with_input(launches: list[Row], files_df: DataFrame) -> set[str]:
    """Return the file launches' `input_url`s that prefix a listed path, using a single scan."""
    urls = {row.input_url for row in launches if row.source_kind == "files"} - {None}
    if not urls:
        return set()
    matching = F.filter(lit(sorted(urls)), lambda url: col("file_path").startswith(url))
    return {url for (url,) in files_df.select(explode(matching)).distinct().collect()}


def _replay_launch(
    sandbox: Sandbox,
    uploads: Location,
    matched_urls: set[str],
    tables: str,
    number: int,
    row: Row,
) -> tuple:
    launch_args = row.asDict()
    launch_id = launch_args.pop("launch_id")
    try:
        options = Launch(**launch_args)
    except InvalidLaunchError as error:
        log.error("Launch %s is rejected: %s", launch_id, error)
        return launch_id, "rejected", 0, 0, 0

    if options.source_kind == "stream":
        input_url = sandbox.subscription_url
    elif options.input_url not in matched_urls:
        return launch_id, "no_input", 0, 0, 0
    else:
        input_url = f"{uploads.literal}/{escape_glob(options.input_url)}**"

    is_table_sink = options.destination_kind == "table"
    output_url = (
        f"{tables}_{number}"
        if is_table_sink
        else str(sandbox.folder / f"output{number}")
    )
    query = launch(
        sandbox.spark,
        replace(options, input_url=input_url, output_url=output_url),
        rejects=f"{tables}_{number}_rejects",
        checkpoint=sandbox.checkpoint / str(number),
        allow_import=False,
    )
    if query is not None:
        query.awaitTermination()

    destination = open_destination(sandbox.spark, options.destination_kind, output_url)
    output_df = (
        destination.read() if is_table_sink else destination.read("sentiment STRING")
    )
    count_exprs = [
        "count(*)",
        "count_if(sentiment = 'positive')",
        "count_if(sentiment IS NULL)",
    ]
    return launch_id, "done", *output_df.selectExpr(*count_exprs).first()


LAUNCH_OUTCOMES_SQL = f"""
    WITH checked AS (
        SELECT *, CASE
            WHEN (source_kind IN ('files', 'stream') AND destination_kind IN ('table', 'files')
                  AND input_url IS NOT NULL AND output_url IS NOT NULL) IS NOT TRUE THEN 'rejected'
            WHEN source_kind = 'files' AND NOT EXISTS (
                FROM review_files WHERE starts_with(file_path, input_url)) THEN 'no_input'
            ELSE 'done' END AS status
        FROM launches),
    written AS (
        SELECT launch_id, page_score
        FROM {VALID_LINES_SQL} JOIN review_files USING (file_id)
        JOIN checked ON status = 'done' AND source_kind = 'files'
                    AND starts_with(file_path, input_url)
        UNION ALL
        SELECT launch_id, page_score FROM {VALID_DELIVERIES_SQL}
        JOIN checked ON status = 'done' AND source_kind = 'stream'
                    AND (destination_kind = 'table' OR NOT is_expired))
    SELECT launch_id, status, count(page_score) AS rows_written,
           count(*) FILTER (function_name = 'sentiment' AND page_score > 5) AS positive_rows,
           count(page_score) FILTER (function_name IS DISTINCT FROM 'sentiment') AS unlabelled_rows
    FROM checked LEFT JOIN written USING (launch_id) GROUP BY launch_id, status"""
