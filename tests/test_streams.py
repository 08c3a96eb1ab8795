"""Tests for launching, stopping and restarting streaming queries."""

import os
import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reviewdock import (
    Ingest,
    Launch,
    PythonFunction,
    Table,
    WindowFolders,
    launch,
    read_subscription,
)
from reviewdock.__main__ import main
from reviewdock.jobs.launch import InvalidLaunchError
from reviewdock.jobs.side_outputs import restore_expired
from reviewdock.plans.routes import ingest_launches
from reviewdock.schema import DELIVERY_SCHEMA
from reviewdock.sinks.distinct_messages import MessageDeduplicator
from reviewdock.sinks.load import Journal
from reviewdock.sinks.table import SchemaMismatchError
from reviewdock.sources.text_files import NoInputFilesError
from reviewdock.storage import Location
from tests.helpers import (
    CacheEvictingSink,
    at,
    crashing,
    read_data_files,
    make_delivery,
    make_df,
    publish,
    recorded_plans,
    review,
    collect_sorted_rows,
)


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "topic").mkdir()
    return tmp_path / "topic"


@pytest.fixture
def drain(spark, tmp_path, topic):
    def run_stream(job, *drop_columns):
        stream_df = read_subscription(spark, str(topic)).drop(*drop_columns)
        job.start(stream_df, str(tmp_path / "progress")).awaitTermination()

    return run_stream


def test_strict_stream_fails_on_malformed_message_without_data_loss(
    topic, drain, new_table
):
    reviews = new_table("message_id")
    rejects = new_table()
    publish(topic, [make_delivery(1)])
    drain(Ingest(reviews))
    publish(topic, [make_delivery(2), make_delivery(3, payload="junk")])
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match=r'\(malformed\): {"message_id":3'
        ):
            drain(Ingest(reviews))
        assert collect_sorted_rows(reviews.read(), "message_id") == [(1,)]

    drain(Ingest(reviews, rejects=rejects))
    assert collect_sorted_rows(reviews.read(), "message_id") == [(1,), (2,)]
    assert collect_sorted_rows(rejects.read(), "message_id", "payload", "reason") == [
        (3, "junk", "malformed")
    ]


@pytest.mark.parametrize("renames", [0, 1, 3, 5])
def test_replayed_batch_is_written_exactly_once_per_sink(
    spark, tmp_path, topic, drain, new_table, renames
):
    reviews = new_table("message_id")
    rejects = new_table()
    window_sink = WindowFolders(spark, str(tmp_path / "out"), keep=["message_id"])
    publish(
        topic,
        [make_delivery(1, 0), make_delivery(2, 60), make_delivery(3, payload=None)],
    )
    with crashing(after_renames=renames):
        drain(Ingest(reviews, window_sink, rejects=rejects))
    drain(Ingest(reviews, window_sink, rejects=rejects))
    assert collect_sorted_rows(reviews.read(), "message_id") == [(1,), (2,)]
    assert collect_sorted_rows(window_sink.read("message_id INT")) == [
        (at(0), 1),
        (at(60), 2),
    ]
    assert collect_sorted_rows(rejects.read(), "message_id") == [(3,)]


def test_micro_batch_is_scanned_once_per_sink(spark, topic, drain, new_table):
    publish(topic, [make_delivery(1), make_delivery(2, payload="junk")])
    with recorded_plans(spark) as plans:
        drain(Ingest(new_table(), rejects=new_table()))
    assert ["WriteFiles" in plan for plan in plans if "InMemoryTableScan" in plan] == [
        True,
        True,
    ]


@pytest.mark.parametrize("layout", ["parquet", "orc"])
def test_edge_case_batches_are_counted_once_after_cache_eviction(
    spark, tmp_path, topic, drain, new_table, layout
):
    reviews = new_table("message_id")
    rejects = new_table()
    spark.sql(
        f"CREATE TABLE {rejects.name} ({DELIVERY_SCHEMA.toDDL()}, reason STRING) USING {layout}"
    )
    batches = [
        [],
        [make_delivery(1), make_delivery(1), make_delivery(None)],
        [make_delivery(2, payload=None), make_delivery(None, payload="")],
    ]
    for batch in batches:
        publish(topic, batch)
        drain(Ingest(CacheEvictingSink(), reviews, rejects=rejects))
    assert collect_sorted_rows(reviews.read(), "message_id") == [(None,), (1,), (1,)]
    assert collect_sorted_rows(rejects.read(), "message_id", "payload") == [
        (None, ""),
        (2, None),
    ]
    history = Journal(spark, Location(spark, str(tmp_path / "progress"))).history()
    assert [(metrics["received"], metrics["set_aside"]) for metrics in history] == [
        (0, 0),
        (3, 0),
        (2, 2),
    ]


def test_output_tables_are_created_and_validated_before_first_message(
    spark, drain, new_table
):
    reviews = new_table()
    rejects = new_table()
    errors = new_table()
    drain(Ingest(reviews, function=PythonFunction(), rejects=rejects, errors=errors))
    assert reviews.read().columns == [
        "url",
        "page_score",
        "sentiment",
        "processing_time",
    ]
    assert [table.read().columns[-1] for table in (rejects, errors)] == [
        "reason",
        "error",
    ]
    with pytest.raises(SchemaMismatchError):
        drain(Ingest(rejects))


def test_restart_without_new_messages_writes_nothing(spark, tmp_path, topic, drain):
    job = Ingest(WindowFolders(spark, str(tmp_path / "out")))
    publish(topic, [make_delivery(1)])
    drain(job)
    written_files = read_data_files(tmp_path / "out")
    drain(job)
    assert (
        len(written_files) == 1 and read_data_files(tmp_path / "out") == written_files
    )


def test_derived_watermark_persists_across_restarts_and_does_not_filter_table_sink(
    spark, tmp_path, topic, drain, new_table
):
    window_sink = WindowFolders(spark, str(tmp_path / "out"), keep=["message_id"])
    reviews = new_table("message_id")
    rejects = new_table()
    batches = [
        {1: 10, 2: 179.999},
        {3: 59.999, 4: 60},
        {5: 61, 6: 180, 7: 0},
        {8: 119.999, 9: 120},
    ]
    for batch in batches:
        publish(
            topic,
            [
                make_delivery(message_id, event_time)
                for message_id, event_time in batch.items()
            ],
        )
        drain(Ingest(window_sink, reviews, rejects=rejects), "source_watermark")
    assert collect_sorted_rows(window_sink.read("message_id INT"), "message_id") == [
        (i,) for i in (1, 2, 4, 5, 6, 9)
    ]
    assert reviews.read().count() == 9
    history = Journal(spark, Location(spark, str(tmp_path / "progress"))).history()
    assert [metrics["expired"] for metrics in history] == [0, 1, 1, 1]


@pytest.mark.parametrize("max_batch_bytes", [1, None])
def test_derived_watermark_loses_no_rows_regardless_of_batch_size(
    spark, tmp_path, topic, max_batch_bytes
):
    publish(topic, [make_delivery(1, 0), make_delivery(2, 9000)])
    publish(topic, [make_delivery(3, 0), make_delivery(4, 9000)])
    stream_df = read_subscription(spark, str(topic), max_batch_bytes)
    window_sink = WindowFolders(spark, str(tmp_path / "out"), keep=["message_id"])
    query = Ingest(window_sink).start(
        stream_df, str(tmp_path / "progress"), derive_watermark=True
    )
    query.awaitTermination()
    assert window_sink.expired.read().count() == (1 if max_batch_bytes else 0)
    restore_expired(WindowFolders(spark, str(tmp_path / "out"), keep=["message_id"]))
    assert collect_sorted_rows(window_sink.read("message_id INT"), "message_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_future_dated_messages_do_not_expire_other_rows(
    spark, tmp_path, topic, drain, new_table
):
    window_sink = WindowFolders(spark, str(tmp_path / "out"), keep=["message_id"])
    year_seconds = 366 * 86400
    for batch in (
        [
            make_delivery(1, year_seconds, "junk"),
            make_delivery(2, year_seconds, received=0),
        ],
        [make_delivery(3, 1)],
    ):
        publish(topic, batch)
        drain(Ingest(window_sink, rejects=new_table()), "source_watermark")
    assert collect_sorted_rows(window_sink.read("message_id INT"), "message_id") == [
        (2,),
        (3,),
    ]


def test_late_id_lookup_reads_only_matching_id_range(spark, table_name):
    name = table_name()
    reviews = MessageDeduplicator(spark, name, ids_per_range=10)
    messages_df = spark.range(100).selectExpr(
        "id AS message_id", "timestamp(id) AS delivery_time"
    )
    Table(spark, name).append(messages_df.filter("message_id < 50"))
    reviews.append(messages_df)
    assert reviews.read().count() == 100
    batch_df = make_df(spark, [(3,), (99,), (100,)], "message_id BIGINT")
    assert collect_sorted_rows(reviews.stored_ids_near(batch_df)) == [
        (i,) for i in (*range(10), *range(90, 100))
    ]
    with pytest.raises(ValueError, match="ids_per_range"):
        MessageDeduplicator(spark, name).append(messages_df)


def make_messages_df(spark, message_ids):
    rows = [(message_id, at(0)) for message_id in message_ids]
    return make_df(spark, rows, "message_id BIGINT, delivery_time TIMESTAMP")


def read_message_id_files(deduplicator):
    return read_data_files(Path(deduplicator.folder.path) / "_message_ids")


def test_sparse_ids_share_index_files_and_are_deduplicated(spark, table_name):
    reviews = MessageDeduplicator(spark, table_name(), ids_per_range=10)
    reviews.append(make_messages_df(spark, range(0, 1600, 10)))
    assert len(read_message_id_files(reviews)) == 40

    reviews.append(make_messages_df(spark, [-1, 10, 11, 1590]))
    nearby_ids_df = reviews.stored_ids_near(make_messages_df(spark, [12]))
    assert collect_sorted_rows(nearby_ids_df) == [(0,), (10,), (11,), (20,), (30,)]
    reviews.append(make_messages_df(spark, [-1, 11, 12, 800]))
    expected_ids = sorted([-1, 11, 12, *range(0, 1600, 10)])
    assert collect_sorted_rows(reviews.read(), "message_id") == [
        (i,) for i in expected_ids
    ]


@pytest.mark.parametrize(
    "ids", [range(260), range(0, 130 << 48, 1 << 48)], ids=["full", "apart"]
)
def test_dense_or_distant_id_ranges_are_not_widened(spark, table_name, ids):
    reviews = MessageDeduplicator(spark, table_name(), ids_per_range=2)
    reviews.append(make_messages_df(spark, ids))
    assert collect_sorted_rows(
        reviews.stored_ids_near(make_messages_df(spark, [2]))
    ) == [(i,) for i in (2, 3) if i in ids]


def test_deduplication_handles_null_ids_null_timestamps_and_empty_batches(
    spark, table_name
):
    reviews = MessageDeduplicator(spark, table_name())
    edge_case_rows = [
        (None, at(2)),
        (None, at(1)),
        (1, None),
        (1, at(3)),
        (1, at(3)),
        (2, None),
    ]
    for batch in ([], edge_case_rows, [(None, at(4)), (1, at(0))]):
        reviews.append(
            make_df(spark, batch, "message_id BIGINT, delivery_time TIMESTAMP")
        )
    assert collect_sorted_rows(reviews.read()) == [
        (None, None),
        (None, at(1)),
        (None, at(4)),
        (1, at(3)),
    ]


def test_deduplication_runs_in_same_pass_as_write(spark, topic, drain, table_name):
    reviews = MessageDeduplicator(spark, table_name())
    for _ in range(2):
        publish(topic, [make_delivery(1), make_delivery(1), make_delivery(2)])
        with recorded_plans(spark) as plans:
            drain(Ingest(reviews))
        assert ["WriteFiles" in plan for plan in plans if "min_by" in plan] == [
            True,
            True,
        ]
    assert collect_sorted_rows(reviews.read(), "message_id") == [(1,), (2,)]


def test_deduplication_keeps_first_valid_delivery(spark, topic, drain, table_name):
    reviews = MessageDeduplicator(spark, table_name())
    batches = [
        [make_delivery(1, payload="junk"), *[make_delivery(2, received=1)] * 2],
        [make_delivery(9, payload="junk")],
        [
            make_delivery(1, received=9),
            make_delivery(1, received=8),
            make_delivery(2, received=9e5),
            make_delivery(3),
        ],
    ]
    for batch in batches:
        publish(topic, batch)
        drain(Ingest(reviews, rejects=Table(spark, table_name())))
    stored_rows = collect_sorted_rows(reviews.read(), "message_id", "delivery_time")
    assert stored_rows == [(1, at(8)), (2, at(1)), (3, at(0))]


@pytest.mark.parametrize(
    "options",
    [
        ("FILES", "in", "table", "out"),
        ("files", None, "table", "out"),
        ("stream", "in", "queue", "out"),
        ("stream", "in", "files", None),
    ],
)
def test_launch_rejects_invalid_options(options):
    with pytest.raises(InvalidLaunchError):
        Launch(*options)


def test_launch_without_input_files_does_not_create_table(spark, tmp_path, table_name):
    name = table_name()
    with pytest.raises(NoInputFilesError):
        launch(spark, Launch("files", f"{tmp_path}/*.json", "table", name))
    assert not spark.catalog.tableExists(name)


def test_recorded_launches_share_one_scan_of_upload_paths(spark, tmp_path):
    input_urls = ["in/a", "in/a", "", "IN/", "in/_", "in/*", "in//", None]
    route = {
        "source_kind": "files",
        "destination_kind": "table",
        "output_url": "reviews",
    }
    input_tables = {
        "launches": [
            {"launch_id": i, "input_url": url, **route}
            for i, url in enumerate(input_urls)
        ],
        "review_files": [{"file_id": 1, "file_path": "in/a.json"}],
        "review_lines": [{"file_id": 1, "line_no": 1, "line_text": review()}],
    }
    for name, records in input_tables.items():
        pq.write_table(pa.Table.from_pylist(records), tmp_path / f"{name}.parquet")
    with recorded_plans(spark) as plans:
        results_df = ingest_launches(spark, str(tmp_path))
    assert collect_sorted_rows(results_df, "launch_id", "status", "rows_written") == [
        *((i, "done", 1) for i in range(3)),
        *((i, "no_input", 0) for i in range(3, 7)),
        (7, "rejected", 0),
    ]
    assert sum("ReadSchema: struct<file_path:string>" in plan for plan in plans) == 1


def test_stream_launch_is_non_blocking_and_resumes_by_default(spark, topic, table_name):
    options = Launch("stream", str(topic), "table", table_name(), "sentiment")
    for score in (5, 6):
        query = launch(spark, options, every=timedelta(milliseconds=100))
        try:
            assert query.isActive
            publish(topic, [make_delivery(score, payload=review(score=score))])
            query.processAllAvailable()
        finally:
            query.stop()
    written_df = Table(spark, options.output_url).read()
    assert collect_sorted_rows(written_df, "page_score", "sentiment") == [
        (5, "negative"),
        (6, "positive"),
    ]


def test_cli_runs_stream_to_files_route(spark, tmp_path, topic):
    publish(
        topic, [make_delivery(1, 15, watermark=24), make_delivery(2, 15, watermark=25)]
    )
    main(
        f"--source stream --input {topic} --destination files --output {tmp_path}/out "
        "--function sentiment --until-caught-up --window 10 --lateness 5".split()
    )
    written_df = WindowFolders(spark, f"{tmp_path}/out").read("sentiment STRING")
    assert collect_sorted_rows(written_df) == [(at(10), "positive")]


@pytest.mark.parametrize(
    ("options", "counts"),
    [
        ("", (1, 1, 1)),
        ("--lateness unlimited", (2, 0, 1)),
        ("--watermark derived", (2, 0, 1)),
    ],
)
def test_cli_writes_expired_and_failed_rows_to_side_outputs(
    spark, tmp_path, topic, table_name, options, counts
):
    publish(
        topic,
        [
            make_delivery(1),
            make_delivery(2, watermark=120),
            make_delivery(3, payload=review("")),
        ],
    )
    expired_table = table_name()
    errors_table = table_name()
    main(
        f"--source stream --input {topic} --destination files --output {tmp_path}/out "
        "--function reviewdock.examples.row_functions.label_or_refuse --until-caught-up "
        f"--expired {expired_table} --errors {errors_table} {options}".split()
    )
    written_df = WindowFolders(spark, f"{tmp_path}/out").read_lines()
    output_dfs = (
        written_df,
        Table(spark, expired_table).read(),
        Table(spark, errors_table).read(),
    )
    assert tuple(df.count() for df in output_dfs) == counts


def test_separate_session_appends_to_table_created_by_cli(spark, tmp_path, table_name):
    (tmp_path / "in.json").write_text(review())
    cli_args = f"--source files --input {tmp_path}/in.json --destination table --output".split()
    env_overrides = {
        "PYTHONPATH": str(Path(__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--master local[1] --conf spark.ui.enabled=false pyspark-shell",
    }
    command = [sys.executable, "-m", "reviewdock", *cli_args, "Reviews"]
    subprocess.run(
        command, cwd=tmp_path, env=os.environ | env_overrides, check=True, timeout=300
    )

    database = table_name()
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/spark-warehouse'")
    with pytest.raises(SchemaMismatchError):
        Table(spark, f"{database}.Reviews").append(spark.range(1))
    spark.sql(f"DROP TABLE {database}.Reviews")
    main([*cli_args, f"{database}.Reviews"])
    assert collect_sorted_rows(spark.table(f"{database}.Reviews"), "url") == [
        ("a",),
        ("a",),
    ]
