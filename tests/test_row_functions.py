"""Tests for row function loading, execution and output schema validation."""

import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException, PythonException, SparkRuntimeException
from pyspark.sql.functions import array, col, explode, lit, nullif

from reviewdock import (
    ColumnFunction,
    Ingest,
    PythonFunction,
    Sentiment,
    load_function,
    python_function,
    read_subscription,
)
from reviewdock.examples.row_functions import StripUrl, label_or_refuse
from reviewdock.functions.base import SchemaViolation
from reviewdock.functions.loading import InvalidRowFunctionError
from reviewdock.operators.apply import apply_function
from reviewdock.operators.parse import parse_records, valid_records
from reviewdock.plans.row_functions import (
    set_up_function_on_workers,
    add_processing_time,
)
from reviewdock.plans.shared_sql import VALID_DELIVERIES_SQL, VALID_LINES_SQL
from reviewdock.schema import STORED_REVIEW
from tests.compare import assert_matches
from tests.helpers import (
    STORED_SCHEMA,
    CacheEvictingSink,
    at,
    make_delivery,
    make_df,
    make_payloads_df,
    publish,
    review,
    collect_sorted_rows,
)

EXAMPLES_MODULE = "reviewdock.examples.row_functions"


def make_column_function(apply):
    function = ColumnFunction()
    function.apply = apply
    return function


@pytest.fixture
def records(spark):
    return valid_records(make_payloads_df(spark, review("a", 6)))


def test_sentiment_labels_five_as_negative_and_allows_out_of_range_scores(spark):
    scores = [-3, 0, 5, 6, 11, 2**31 - 1]
    records_df = valid_records(
        make_payloads_df(spark, *(review(score=score) for score in scores))
    )
    labelled_df = apply_function(records_df, Sentiment(clock=at(1.2349)))
    assert collect_sorted_rows(
        labelled_df, "page_score", "sentiment", "processing_time"
    ) == [
        (score, "positive" if score > 5 else "negative", at(1.234)) for score in scores
    ]


def test_processing_time_uses_wall_clock_per_batch(spark, odd):
    start = datetime.now(timezone.utc) - timedelta(milliseconds=1)
    result_df = add_processing_time(spark, odd)
    end = datetime.now(timezone.utc)
    timestamps = [
        ts
        for (ts,) in collect_sorted_rows(result_df.select("processing_time").distinct())
    ]
    assert len(timestamps) == 3
    assert all(start <= ts <= end and ts.microsecond % 1000 == 0 for ts in timestamps)
    sql = f"SELECT message_id, event_time, url, page_score, sentiment FROM {VALID_DELIVERIES_SQL}"
    assert_matches(result_df.drop("processing_time"), sql, odd)


@pytest.mark.parametrize("name", [None, "", " \t"])
def test_blank_function_name_is_silent_noop(records, caplog, name):
    assert apply_function(records, load_function(name, strict=True)) is records
    assert not caplog.records


@pytest.mark.parametrize("function", [ColumnFunction(), PythonFunction()])
def test_base_function_returns_rows_unchanged(records, function):
    assert collect_sorted_rows(
        apply_function(records, function)
    ) == collect_sorted_rows(records)


@pytest.mark.parametrize(
    "name", ["sentimnet", "no_such.Module", f"{EXAMPLES_MODULE}.Missing"]
)
def test_load_failure_logs_by_default_and_raises_when_strict(caplog, name):
    assert load_function(name) is None
    assert [
        record.levelname for record in caplog.records if name in record.message
    ] == ["ERROR"]
    with pytest.raises((LookupError, ImportError, AttributeError)):
        load_function(name, strict=True)


@pytest.mark.parametrize("name", ["FlagListedPages", "SessionSentiment"])
def test_worker_setup_failure_passes_rows_through_unless_strict(records, name):
    assert collect_sorted_rows(
        apply_function(records, load_function(f"{EXAMPLES_MODULE}.{name}"))
    ) == collect_sorted_rows(records)
    with pytest.raises(PythonException):
        apply_function(
            records, load_function(f"{EXAMPLES_MODULE}.{name}", strict=True)
        ).collect()


def test_module_missing_on_workers_passes_rows_through(records, tmp_path, monkeypatch):
    (tmp_path / "unshipped.py").write_text(
        "from reviewdock import PythonFunction\n"
        "class Label(PythonFunction):\n"
        "    def apply(self, row): return {**row, 'sentiment': 'seen'}\n"
    )
    monkeypatch.syspath_prepend(tmp_path)
    assert collect_sorted_rows(
        apply_function(records, load_function("unshipped.Label"))
    ) == collect_sorted_rows(records)


def test_setup_failure_is_logged_in_task(records, monkeypatch, caplog):
    batches = records.toArrow().to_batches()
    # Run the task code on the driver, where this function's setup fails, to capture its log.
    monkeypatch.setattr(
        type(records), "mapInArrow", lambda _, func, schema: list(func(batches))
    )
    assert (
        apply_function(records, load_function(f"{EXAMPLES_MODULE}.TaskSentiment"))
        == batches
    )
    [log_record] = caplog.records
    assert log_record.levelname == "ERROR" and "TaskSentiment" in log_record.message


def test_setup_and_timestamping_run_on_workers(spark, odd):
    start = datetime.now(timezone.utc) - timedelta(milliseconds=1)
    result_df = set_up_function_on_workers(spark, odd)
    end = datetime.now(timezone.utc)
    for run_name, ts in collect_sorted_rows(result_df, "run_name", "processing_time"):
        if run_name == "launcher_only":
            assert ts is None
        else:
            assert start <= ts <= end and ts.microsecond % 1000 == 0
    sql = f"""SELECT unnest(['workers_only', 'launcher_only']) AS run_name, file_id, line_no, url,
                     page_score::BIGINT AS page_score, unnest([sentiment, NULL]) AS sentiment
              FROM {VALID_LINES_SQL}"""
    assert_matches(result_df.drop("processing_time"), sql, odd)


def test_sentiment_supports_per_row_processing_time(spark):
    raw_df = spark.range(0, 50_000, 1, 1).select(lit(review()).alias("payload"))
    result_df = apply_function(valid_records(raw_df), Sentiment(clock_per_row=True))
    assert result_df.select("processing_time").distinct().count() > 1


def test_lookup_rejects_duplicate_non_null_join_keys(spark, records):
    def make_lookup_function(*entries):
        function = make_column_function(lambda row: row | {"sentiment": col("verdict")})
        lookup_df = make_df(spark, entries, "page STRING, verdict STRING")
        function.lookups = lambda row: [(lookup_df, {"page": row["url"]})]
        return function

    unique_key_lookup = make_lookup_function(("a", "good"), (None, "x"), (None, "y"))
    assert collect_sorted_rows(
        apply_function(records, unique_key_lookup), "sentiment"
    ) == [("good",)]
    with pytest.raises(SchemaViolation, match="2 rows"):
        apply_function(records, make_lookup_function(("a", "good"), ("a", "bad")))


@pytest.mark.parametrize("name", ["json.dumps", "json.JSONDecoder", "os.path"])
def test_loading_non_row_function_raises_unless_imports_are_disabled(name):
    with pytest.raises(InvalidRowFunctionError):
        load_function(name)
    assert load_function(name, allow_import=False) is None


def test_loads_function_distributed_with_add_py_file(spark, records, tmp_path):
    module_path = tmp_path / "shipped_function.py"
    module_path.write_text(
        "from reviewdock import ColumnFunction\n"
        "class Scale(ColumnFunction):\n"
        "    def __init__(self, by): self.by = by\n"
        "    def apply(self, row): return {**row, 'page_score': row['page_score'] * self.by}\n"
    )
    spark.sparkContext.addPyFile(str(module_path))
    scaled_df = apply_function(records, load_function("shipped_function.Scale", by=2))
    assert collect_sorted_rows(scaled_df, "page_score") == [(12,)]


def test_python_function_round_trips_all_field_types_and_nulls(spark):
    stored_rows = [
        (" a?b\n#c ", 2**62 + 1, "", at(0.000001)),
        ("\t#", None, None, None),
        (None,) * 4,
    ]
    stripped_df = apply_function(
        make_df(spark, stored_rows, STORED_SCHEMA).coalesce(1),
        StripUrl(),
        STORED_REVIEW,
    )
    assert collect_sorted_rows(stripped_df) == [
        (None,) * 4,
        ("\t", None, None, None),
        ("a", *stored_rows[0][1:]),
    ]


def test_setup_runs_once_per_task(spark):
    class TaskTagger(PythonFunction):
        def setup(self):
            self.tag = uuid.uuid4().hex

        def apply(self, row):
            return {**row, "sentiment": self.tag}

    raw_df = spark.range(0, 50_000, 1, 2).select(lit(review()).alias("payload"))
    assert (
        apply_function(valid_records(raw_df), TaskTagger())
        .select("sentiment")
        .distinct()
        .count()
        == 2
    )


@pytest.mark.parametrize("function", [label_or_refuse, Sentiment()])
def test_metadata_and_rejected_rows_pass_through_unchanged(spark, function):
    result_df = apply_function(
        parse_records(make_payloads_df(spark, review(), "junk")), function
    )
    assert collect_sorted_rows(
        result_df, "line_no", "payload", "sentiment", "reason"
    ) == [
        (1, review(), "positive", None),
        (2, "junk", None, "malformed"),
    ]


def test_python_function_runs_in_streaming_query(spark, tmp_path):
    publish(tmp_path / "topic", [make_delivery(1, payload=review("a?b"))])
    stream_df = valid_records(read_subscription(spark, str(tmp_path / "topic")))
    writer = apply_function(stream_df, StripUrl()).writeStream.trigger(
        availableNow=True
    )
    output_path = str(tmp_path / "out")
    writer.start(
        output_path, checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "message_id", "url"
    ) == [(1, "a")]


def test_function_error_fails_load_unless_error_table_is_configured(spark, new_table):
    @python_function
    def mutate_then_divide(row):
        row["sentiment"] = "seen"
        return row | {"page_score": 6 // row["page_score"]}

    raw_df = make_payloads_df(
        spark, review("a", 2), review("b", 0), review("c", 3)
    ).coalesce(1)
    reviews, errors = new_table(), new_table()
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        Ingest(reviews, function=mutate_then_divide).run(raw_df)
    assert reviews.read().isEmpty()

    Ingest(reviews, function=mutate_then_divide, errors=errors).run(raw_df)
    assert collect_sorted_rows(reviews.read()) == [
        ("a", 3, "seen", None),
        ("c", 2, "seen", None),
    ]
    [(*failed_row, error)] = collect_sorted_rows(errors.read())
    assert failed_row == [2, "b", 0, None, None] and error.startswith(
        "ZeroDivisionError: "
    )


def test_nondeterministic_failures_route_each_row_to_exactly_one_output(
    spark, new_table
):
    @python_function
    def fail_randomly(row):
        if uuid.uuid4().int % 2:
            raise TimeoutError("no answer")
        return row

    reviews = new_table("line_no")
    errors = new_table()
    job = Ingest(reviews, CacheEvictingSink(), function=fail_randomly, errors=errors)
    job.run(make_payloads_df(spark, *[review()] * 200))
    output_rows = collect_sorted_rows(reviews.read(), "line_no") + collect_sorted_rows(
        errors.read(), "line_no"
    )
    assert sorted(output_rows) == [(line_no,) for line_no in range(1, 201)]


@pytest.mark.parametrize(
    "apply",
    [
        lambda row: None,
        lambda row: row | {"line_no": 0},
        lambda row: {"url": row["url"]},
        lambda row: row | {"page_score": 7.0},
        lambda row: row | {"page_score": True},
        lambda row: row | {"page_score": 2**31},
        lambda row: row | {"sentiment": b"bytes"},
        lambda row: row | {"url": None},
    ],
)
def test_python_function_output_must_match_schema(records, apply):
    with pytest.raises(PythonException, match="SchemaViolation"):
        apply_function(records, python_function(apply), isolate_errors=True).collect()


@pytest.mark.parametrize(
    ("apply", "error"),
    [
        (lambda row: None, SchemaViolation),
        (lambda row: row | {"line_no": lit(0)}, SchemaViolation),
        (lambda row: {"url": row["url"]}, SchemaViolation),
        (lambda row: row | {"page_score": row["page_score"] / 2}, SchemaViolation),
        (lambda row: row | {"sentiment": "no column"}, SchemaViolation),
        (lambda row: row | {"url": explode(array("url", "url"))}, AnalysisException),
        (
            lambda row: row | {"url": nullif(row["url"], lit("a"))},
            SparkRuntimeException,
        ),
    ],
)
def test_column_function_output_must_match_schema(records, apply, error):
    with pytest.raises(error):
        apply_function(records, make_column_function(apply)).count()
