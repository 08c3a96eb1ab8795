"""Tests for table, windowed file and keyed table sinks, including crash recovery."""

import shutil
import uuid
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reviewdock import Ingest, RecordSchema, Sentiment, Table, WindowFolders, Windows
from reviewdock.concurrency import run_concurrently
from reviewdock.functions.times import EPOCH
from reviewdock.jobs.uploads import load_whole_files
from reviewdock.sinks.keyed_table import KeyedTable
from reviewdock.sinks.load import Load
from reviewdock.sinks.table import SchemaMismatchError
from reviewdock.storage import Location
from tests.helpers import (
    CacheEvictingSink,
    at,
    crashing,
    read_data_files,
    make_deliveries_table,
    make_delivery,
    make_df,
    make_payloads_df,
    get_executed_plan,
    review,
    collect_sorted_rows,
)

TIMED_ROW_SCHEMA = "event_time TIMESTAMP, source_watermark TIMESTAMP, n INT"


def test_table_is_created_with_bigint_and_matches_columns_by_name(spark, table_name):
    name = table_name()
    qualified_table = Table(spark, f"spark_catalog:default.{name}")
    qualified_table.append(make_df(spark, [("a", 1)], "s STRING, n INT"))
    assert spark.table(name).dtypes == [("s", "string"), ("n", "bigint")]
    Table(spark, name).append(make_df(spark, [(2, "b")], "n BIGINT, s STRING"))
    assert collect_sorted_rows(spark.table(name)) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize(
    "columns", ["n BIGINT", "n INT, s STRING", "n BIGINT, s STRING, t STRING"]
)
def test_append_rejects_schema_mismatch(spark, new_table, columns):
    table = new_table()
    spark.sql(f"CREATE TABLE {table.name} ({columns}) USING parquet")
    with pytest.raises(SchemaMismatchError):
        table.append(make_df(spark, [(1, "a")], "n INT, s STRING"))
    assert table.read().isEmpty()


@pytest.mark.parametrize("layout", ["orc", "parquet PARTITIONED BY (n)"])
def test_append_uses_native_writer_for_orc_and_partitioned_tables(
    spark, new_table, layout
):
    table = new_table()
    spark.sql(f"CREATE TABLE {table.name} (n BIGINT, s STRING) USING {layout}")
    table.append(make_df(spark, [(1, "a")], "n INT, s STRING"))
    assert collect_sorted_rows(table.read(), "n", "s") == [(1, "a")]


def test_append_writes_timestamp_statistics_and_preserves_session_conf(
    spark, new_table
):
    original_conf = spark.conf.getAll
    table = new_table()
    table.append(make_df(spark, [(at(1), None, 1)], TIMED_ROW_SCHEMA))
    [path] = read_data_files(Path(table.folder.path))
    assert pq.read_metadata(path).row_group(0).column(0).statistics.max == at(1)
    assert spark.conf.getAll == original_conf


def test_concurrent_appends_do_not_conflict(spark, table_name):
    name = table_name()
    appends = [
        partial(Table(spark, name).append, spark.range(i, 6000, 6, 8)) for i in range(6)
    ]
    run_concurrently(spark, appends)
    assert collect_sorted_rows(Table(spark, name).read()) == [(i,) for i in range(6000)]


def test_failed_write_prevents_publishing_other_outputs(spark, new_table):
    healthy_table = new_table()
    failing_table = new_table()
    with pytest.raises(Exception, match="on purpose"), Load(spark) as load:
        healthy_table.write(spark.range(3), load)
        failing_table.write(
            spark.range(3).selectExpr("string(raise_error('on purpose')) AS s"), load
        )
    assert list(Path(healthy_table.folder.path).iterdir()) == []


@pytest.mark.parametrize("renames", [1, 2, 3])
def test_next_load_completes_interrupted_commit(spark, new_table, renames):
    first_table = new_table()
    second_table = new_table()
    with crashing(after_renames=renames), Load(spark) as load:
        first_table.write(spark.range(0, 4, 1, 2), load)
        second_table.write(spark.range(0, 4, 1, 2), load)
    first_table.append(spark.range(4, 5))
    assert collect_sorted_rows(first_table.read()) == [(i,) for i in range(5)]
    assert collect_sorted_rows(second_table.read()) == [(i,) for i in range(4)]


def test_missing_staged_output_fails_load(spark, new_table):
    table = new_table()
    with crashing(after_renames=1):
        table.append(spark.range(3))
    table_dir = Path(table.folder.path)
    [staging_dir] = table_dir.glob("_staged-*")
    shutil.rmtree(staging_dir)
    with pytest.raises(FileNotFoundError, match=staging_dir.name):
        table.recover()
    assert not list(table_dir.glob("_journal/*.json"))

    with pytest.raises(FileNotFoundError, match="missing"), Load(spark) as load:
        load.publish([(table.folder / "never written", table.folder / "published")])


def test_rename_count_and_journal_entry_size_are_constant(
    spark, tmp_path, new_table, monkeypatch
):
    moves, original_move_to = [], Location.move_to
    monkeypatch.setattr(
        Location, "move_to", lambda *args: moves.append(args) or original_move_to(*args)
    )
    table = new_table()
    window_sink = WindowFolders(spark, str(tmp_path))
    for num_partitions in (1, 24):
        moves.clear()
        with Load(spark) as load:
            table.write(spark.range(0, 24, 1, num_partitions), load)
            window_sink.write(spark.range(0, 24, 1, num_partitions), load)
        assert len(moves) == 4
    journal_entries = Path(table.folder.path).glob("_journal/*.json")
    assert len({entry.stat().st_size for entry in journal_entries}) == 1
    file_dfs = spark.read.parquet(table.folder.literal), spark.read.json(str(tmp_path))
    for df in (spark.table(table.name), *file_dfs):
        assert collect_sorted_rows(df, "id") == [(i // 2,) for i in range(48)]


def test_externally_created_table_keeps_flat_layout(spark, new_table):
    table = new_table()
    spark.sql(f"CREATE TABLE {table.name} (url STRING) USING parquet")
    schema = RecordSchema.from_ddl("url STRING NOT NULL")
    Ingest(table, schema=schema, rejects=new_table()).run(
        make_payloads_df(spark, review("a"), "junk")
    )
    table.append(make_df(spark, [("b",)], "url STRING"))
    assert collect_sorted_rows(spark.table(table.name)) == [("a",), ("b",)]


@pytest.mark.parametrize(
    "fields",
    ["n INT, t STRING", "n STRING, s STRING", "n INT, s STRING, t INT NOT NULL"],
)
def test_schema_evolution_only_allows_adding_nullable_columns(spark, new_table, fields):
    table = new_table("line_no")
    table.append(make_df(spark, [(7, 1, "a")], "line_no INT, n INT, s STRING"))
    with pytest.raises(SchemaMismatchError, match="earlier rows"):
        table.widen(RecordSchema.from_ddl(fields))
    for _ in range(2):
        table.widen(RecordSchema.from_ddl("t INT, n INT NOT NULL", "s STRING"))
    assert collect_sorted_rows(spark.table(table.name)) == [(7, 1, "a", None)]


@pytest.mark.parametrize("destination", ["table", "files"])
def test_batch_with_rejects_runs_at_most_two_spark_jobs(
    spark, tmp_path, new_table, destination
):
    sink = (
        new_table() if destination == "table" else WindowFolders(spark, str(tmp_path))
    )
    rejects, job_group = new_table(), uuid.uuid4().hex
    # The invalid payloads are synthetic; one of them is not valid UTF-8.
    input_rows = [
        (at(0.000001), review().encode()),
        (None, b"a,\xff\n-"),
        (at(-1), None),
        (at(1), b""),
    ]
    raw_df = make_df(spark, input_rows, "sent TIMESTAMP, payload BINARY")
    raw_df = raw_df.withColumn("payload", raw_df.payload.cast("string"))
    spark.sparkContext.setJobGroup(job_group, "one load")
    metrics = Ingest(sink, rejects=rejects).run(raw_df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)) <= 2
    assert metrics == {"received": 4, "set_aside": 3}
    written_df = sink.read() if destination == "table" else sink.read("url STRING")
    assert collect_sorted_rows(written_df, "url") == [("a",)]
    assert collect_sorted_rows(
        rejects.read().selectExpr("sent", "binary(payload)", "reason")
    ) == [
        (None, b"a,\xff\n-", "malformed"),
        (at(-1), None, "empty"),
        (at(1), b"", "empty"),
    ]


def test_empty_batch_reports_metrics_after_shuffle(spark, tmp_path, new_table):
    raw_df = spark.range(3).selectExpr(
        "timestamp(id) AS event_time", "string(id) AS payload"
    )
    job = Ingest(WindowFolders(spark, str(tmp_path)), rejects=new_table())
    assert job.run(raw_df.filter("payload = 'none'")) == {"received": 0, "set_aside": 0}


def test_batch_ingestion_does_not_cache_input(spark, tmp_path, new_table, monkeypatch):
    raw_df = make_payloads_df(spark, review(), "junk").withColumn(
        "file_id", col("line_no")
    )
    monkeypatch.setattr(
        type(raw_df), "persist", lambda *_: pytest.fail("rows were cached")
    )
    reviews = new_table()
    Ingest(reviews, rejects=new_table()).run(raw_df)
    Ingest(reviews, WindowFolders(spark, str(tmp_path)), rejects=new_table()).run(
        raw_df
    )
    load_whole_files(raw_df, Ingest(reviews), new_table())
    assert reviews.read().count() == 3


def test_load_does_not_leak_persisted_rdds(spark, new_table):
    initial_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    Ingest(new_table(), rejects=new_table()).run(
        make_payloads_df(spark, review(), "junk")
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == initial_rdd_count


def test_outputs_are_consistent_after_cache_eviction(spark, new_table):
    first_table = new_table()
    second_table = new_table()
    rejects = new_table()
    job = Ingest(
        first_table,
        CacheEvictingSink(),
        second_table,
        function=Sentiment(),
        rejects=rejects,
    )
    metrics = job.run(make_payloads_df(spark, review("a"), "junk", review("b")))
    assert metrics == {"received": 3, "set_aside": 1}
    assert collect_sorted_rows(first_table.read()) == collect_sorted_rows(
        second_table.read()
    )
    assert collect_sorted_rows(first_table.read(), "url") == [("a",), ("b",)]
    assert collect_sorted_rows(rejects.read(), "payload") == [("junk",)]


def test_windows_are_start_inclusive_and_expire_one_minute_after_end(
    spark, tmp_path, new_table
):
    input_rows = [
        (at(-0.000001), None, 1),
        (at(0), at(119.999999), 2),
        (at(59.999999), at(60), 3),
        (at(59), at(120), 4),
        (at(60), at(120), 5),
        (None, None, 6),
    ]
    window_sink = WindowFolders(spark, str(tmp_path), expired=new_table())
    with Load(spark) as load:
        window_sink.write(make_df(spark, input_rows, TIMED_ROW_SCHEMA), load)
    expected_rows = [(EPOCH, 6), (at(-60), 1), (at(0), 2), (at(0), 3), (at(60), 5)]
    assert collect_sorted_rows(window_sink.read("n INT")) == expected_rows
    assert collect_sorted_rows(window_sink.expired.read()) == [(at(59), 4)]
    assert load.figures == {"expired": 1}


def test_dropped_late_row_count_is_logged(spark, tmp_path, caplog):
    WindowFolders(spark, str(tmp_path)).append(
        make_df(spark, [(at(0), at(120), 1)] * 2, TIMED_ROW_SCHEMA)
    )
    assert "2 rows came too late" in caplog.text


def test_supports_subsecond_windows_before_epoch(spark, tmp_path):
    window_size = timedelta(milliseconds=250)
    window_sink = WindowFolders(
        spark, str(tmp_path), Windows(window_size, lateness=None)
    )
    window_sink.append(
        make_df(spark, [(EPOCH - window_size / 2, at(0), 1)], TIMED_ROW_SCHEMA)
    )
    assert collect_sorted_rows(window_sink.read("n INT")) == [(EPOCH - window_size, 1)]


@pytest.mark.parametrize(
    ("column", "start"), [("delivery_time", 60), ("processing_time", 120)]
)
def test_assigns_windows_by_custom_time_column(spark, tmp_path, column, start):
    window_sink = WindowFolders(spark, str(tmp_path), Windows(time_column=column))
    raw_df = spark.createDataFrame(
        make_deliveries_table([make_delivery(1, 0, received=61)])
    )
    Ingest(window_sink, function=Sentiment(clock=at(121))).run(raw_df)
    assert collect_sorted_rows(window_sink.read(f"{column} TIMESTAMP")) == [
        (at(start), at(start + 1))
    ]


def test_unknown_time_column_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="evnet_time"):
        window_sink = WindowFolders(
            spark, str(tmp_path), Windows(time_column="evnet_time")
        )
        window_sink.append(make_df(spark, [], TIMED_ROW_SCHEMA))


def test_appending_pane_preserves_existing_files(spark, tmp_path):
    WindowFolders(spark, f"{tmp_path}/out").append(
        make_df(spark, [(at(1), None, 1)], TIMED_ROW_SCHEMA)
    )
    files_before = read_data_files(tmp_path)
    WindowFolders(spark, f"{tmp_path}/out/").append(
        make_df(spark, [(at(2), None, 2)], TIMED_ROW_SCHEMA)
    )
    files_after = read_data_files(tmp_path)
    assert files_before.items() < files_after.items()
    assert [files_after[path] for path in sorted(files_after)] == [
        b'{"n":1}\n',
        b'{"n":2}\n',
    ]
    assert {path.parents[1].name for path in files_after} == {
        "window_start=2024-01-31T00%3A00%3A00Z"
    }


def test_empty_load_output_reads_as_empty(spark, tmp_path):
    window_sink = WindowFolders(spark, str(tmp_path / "out"))
    window_sink.append(make_df(spark, [], TIMED_ROW_SCHEMA))
    assert (
        collect_sorted_rows(window_sink.read_lines())
        == collect_sorted_rows(window_sink.read("n INT"))
        == []
    )


def test_window_filter_prunes_partitions(spark, tmp_path):
    window_sink = WindowFolders(spark, str(tmp_path))
    window_sink.append(make_df(spark, [(at(1), None, 1)], TIMED_ROW_SCHEMA))
    plan = get_executed_plan(
        window_sink.read_lines().filter(col("window_start") > at(0))
    )
    assert "PartitionFilters: [isnotnull(window_start" in plan


def test_skewed_window_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64kb")
    skewed_df = session.range(0, 200_000, 1, 8).withColumn("event_time", lit(at(0)))
    WindowFolders(session, str(tmp_path)).append(skewed_df)
    row_counts = [
        content.count(b"\n") for content in read_data_files(tmp_path).values()
    ]
    assert sum(row_counts) == 200_000 and max(row_counts) <= 50_000


def test_rejects_spark_file_stream_output_directory(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="file stream"):
        WindowFolders(spark, str(tmp_path)).append(spark.range(1))


def sums(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def merge(table, key):
    with Load(table.spark) as load:
        table.merge(
            make_df(table.spark, [(-1, 1), (key, 1)], "key INT, n BIGINT"), load
        )


def test_keyed_table_compacts_parts_and_deletes_only_current_run_files(spark, tmp_path):
    merge(KeyedTable(spark, str(tmp_path), sums), 0)
    previous_run_files = read_data_files(tmp_path)
    table = KeyedTable(spark, str(tmp_path), sums, keep_outdated=timedelta(0))
    for new_key in range(1, 7):
        merge(table, new_key)
        assert collect_sorted_rows(table.read()) == [
            (-1, new_key + 1),
            *((key, 1) for key in range(new_key + 1)),
        ]

    part_ranges = {
        tuple(map(int, path.parent.name.split("-")[:2]))
        for path in read_data_files(tmp_path)
    }
    assert part_ranges == {(0, 3), (4, 5), (6, 6)}
    assert sorted(read_data_files(tmp_path / "_retired").values()) == sorted(
        previous_run_files.values()
    )
    assert collect_sorted_rows(
        KeyedTable(spark, str(tmp_path), sums).read()
    ) == collect_sorted_rows(table.read())
