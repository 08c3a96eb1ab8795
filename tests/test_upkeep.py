"""Tests that jobs which rewrite rows are idempotent and lose no data when interrupted."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from reviewdock import Ingest, Sentiment, WindowFolders
from reviewdock.functions.urls import is_in_domain
from reviewdock.jobs.archive import compact_windows, delete_lines, relabel_windows
from reviewdock.jobs.side_outputs import repair_rejects, restore_expired
from reviewdock.jobs.table_upkeep import (
    backfill_labels,
    compact_table,
    delete_rows,
    roll_up_reviews,
)
from reviewdock.jobs.uploads import find_duplicate_uploads, load_whole_files
from tests.helpers import (
    STORED_SCHEMA,
    at,
    crashing,
    read_data_files,
    make_deliveries_table,
    make_delivery,
    make_df,
    make_payloads_df,
    review,
    collect_sorted_rows,
)

NUMBERED_LINE_SCHEMA = "file_id BIGINT, line_no BIGINT, payload STRING"
LABELLED_PAYLOAD = '{"url":"a","page_score":6,"sentiment":"old"}'


def write_window(base_dir: Path, minute: int, file_name: str, lines: list[str]) -> None:
    partition_dir = base_dir / f"window_start=2024-01-31T00%3A{minute:02d}%3A00Z"
    partition_dir.mkdir(exist_ok=True)
    (partition_dir / file_name).write_text("".join(f"{line}\n" for line in lines))


def test_window_compaction_minimizes_file_count_and_preserves_lines(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    write_window(tmp_path, 0, "0_a.json", [f"line {i}" for i in range(180)])
    write_window(tmp_path, 0, "0_b.json", ["same"] * 120)
    write_window(tmp_path, 0, "1_c.json", [""])
    write_window(tmp_path, 1, "0_a.json", ["é"] * 99)
    write_window(tmp_path, 1, "0_b.json", ['{"torn'])
    write_window(tmp_path, 2, "0_a.json", ["left alone"])
    window_sink = WindowFolders(session, str(tmp_path))
    rows_before = collect_sorted_rows(
        window_sink.read_lines(), "window_start", "payload"
    )

    report_df = compact_windows(
        window_sink, max_lines=100, which=col("window_start") < at(120)
    )
    assert collect_sorted_rows(report_df) == [
        (at(0), 3, 2, 301, 1810, 4),
        (at(60), 2, 1, 100, 204, 1),
    ]
    assert (
        collect_sorted_rows(window_sink.read_lines(), "window_start", "payload")
        == rows_before
    )
    files = read_data_files(tmp_path)
    assert Counter(content.count(b"\n") for content in files.values()) == {100: 4, 1: 2}
    assert [files[path] for path in files if path.name == "0_a.json"] == [
        b"left alone\n"
    ]
    assert len(list(tmp_path.glob("*/_retired/*.json"))) == 5
    compact_windows(window_sink, max_lines=100)
    assert read_data_files(tmp_path) == files


@pytest.mark.parametrize("renames", [0, 1, 2, 3])
def test_interrupted_compaction_preserves_all_lines(spark, tmp_path, renames):
    write_window(tmp_path, 0, "0_a.json", ["a"])
    write_window(tmp_path, 0, "0_b.json", ["b"])
    window_sink = WindowFolders(spark, str(tmp_path))
    with crashing(after_renames=renames):
        compact_windows(window_sink)
    assert set(collect_sorted_rows(window_sink.read_lines(), "payload")) == {
        ("a",),
        ("b",),
    }
    compact_windows(window_sink)
    assert collect_sorted_rows(window_sink.read_lines(), "payload") == [("a",), ("b",)]


def test_relabelling_rewrites_only_windows_with_missing_labels(spark, tmp_path):
    write_window(tmp_path, 0, "0_a.json", [LABELLED_PAYLOAD, '{"sentiment":null}'])
    write_window(
        tmp_path, 2, "0_a.json", ['{"url":"a","page_score":6,"sentiment":["odd"]}']
    )
    unchanged_files = read_data_files(tmp_path)
    write_window(tmp_path, 1, "0_a.json", [LABELLED_PAYLOAD, " junk "])
    write_window(tmp_path, 1, "1_b.json", [review("b", 5)])
    window_sink = WindowFolders(spark, str(tmp_path))

    with pytest.raises(ValueError, match="row function"):
        relabel_windows(window_sink, None)
    relabel_windows(window_sink, Sentiment(clock=at(0)))
    timestamp_suffix = '"processing_time":"2024-01-31T00:00:00.000Z"}'
    assert collect_sorted_rows(
        window_sink.read_lines().filter(col("window_start") == at(60)), "payload"
    ) == [
        (" junk ",),
        ('{"url":"a","page_score":6,"sentiment":"positive",' + timestamp_suffix,),
        ('{"url":"b","page_score":5,"sentiment":"negative",' + timestamp_suffix,),
    ]
    files_after = read_data_files(tmp_path)
    assert unchanged_files.items() < files_after.items()
    relabel_windows(window_sink, Sentiment())
    assert read_data_files(tmp_path) == files_after


@pytest.mark.parametrize("renames", [0, 1, 2, 3])
def test_backfill_rewrites_only_affected_files(spark, new_table, renames):
    table = new_table()
    unchanged_rows = [("a", 9, "", None), ("b", None, None, at(1))]
    table.append(make_df(spark, unchanged_rows, STORED_SCHEMA).coalesce(1))
    table_dir = Path(table.folder.path)
    unchanged_files = read_data_files(table_dir)
    table.append(
        make_df(
            spark, [("c", 9, "old", None), (None, 9, None, at(1))], STORED_SCHEMA
        ).coalesce(1)
    )

    with crashing(after_renames=renames):
        backfill_labels(table, Sentiment(clock=at(5)))
    assert set(collect_sorted_rows(table.read(), "url")) == {
        ("a",),
        ("b",),
        ("c",),
        (None,),
    }
    backfill_labels(table, Sentiment(clock=at(5)))
    assert collect_sorted_rows(table.read()) == [
        (None, 9, "positive", at(5)),
        *unchanged_rows,
        ("c", 9, "old", None),
    ]
    files_after = read_data_files(table_dir)
    assert unchanged_files.items() < files_after.items()
    backfill_labels(table, Sentiment())
    assert read_data_files(table_dir) == files_after


def test_table_compaction_merges_only_small_files(spark, new_table):
    table = new_table()
    table.append(spark.range(0, 5000, 1, 1))
    table_dir = Path(table.folder.path)
    large_files = read_data_files(table_dir)
    table.append(spark.range(0, 10, 1, 5))
    table.append(spark.range(0))
    rows_before = collect_sorted_rows(table.read())

    compact_table(table, small_bytes=5000)
    files_after = read_data_files(table_dir)
    assert collect_sorted_rows(table.read()) == rows_before
    assert len(files_after) == 2 and large_files.items() < files_after.items()
    compact_table(table, small_bytes=5000)
    assert read_data_files(table_dir) == files_after


@pytest.mark.parametrize("renames", [1, 2, 3])
def test_interrupted_delete_preserves_non_matching_reviews(
    spark, tmp_path, new_table, renames
):
    urls_to_delete = ["http://A.Test:80/", "x://test"]
    urls_to_keep = ["a.test", "http://attest/", "x://test.a"]
    table = new_table()
    window_sink = WindowFolders(spark, str(tmp_path))
    table.append(
        make_df(
            spark, zip([*urls_to_delete, None, *urls_to_keep]), "url STRING"
        ).coalesce(1)
    )
    write_window(tmp_path, 0, "0_a.json", [review(url) for url in urls_to_keep])
    unchanged_files = read_data_files(tmp_path)
    write_window(
        tmp_path, 1, "0_a.json", [*map(review, urls_to_delete), ' {"url":"x://test"} ']
    )

    for delete_fn, sink in ((delete_rows, table), (delete_lines, window_sink)):
        with crashing(after_renames=renames):
            delete_fn(sink, is_in_domain("url", "test"))
        delete_fn(sink, is_in_domain("url", "test"))
    assert collect_sorted_rows(table.read()) == list(zip([None, *urls_to_keep]))
    expected_lines = [' {"url":"x://test"} ', *map(review, urls_to_keep)]
    assert collect_sorted_rows(spark.read.text(str(tmp_path)), "value") == list(
        zip(expected_lines)
    )
    assert unchanged_files.items() < read_data_files(tmp_path).items()


@pytest.mark.parametrize("renames", [0, 2, 4])
def test_interrupted_rollup_counts_each_review_once(spark, new_table, renames):
    reviews, totals = new_table(), new_table()
    scores_by_time = {at(-1): 9, at(0): 5, at(1): None, at(2): 6, at(3): 1, None: 1}
    rows = [
        (None, score, "positive", processing_time)
        for processing_time, score in scores_by_time.items()
    ]
    reviews.append(make_df(spark, rows, STORED_SCHEMA).coalesce(1))
    roll_up_reviews(reviews, totals, at(1))
    with crashing(after_renames=renames):
        roll_up_reviews(reviews, totals, at(3))
    roll_up_reviews(reviews, totals, at(3))
    assert collect_sorted_rows(totals.read()) == [
        (None, at(-1).date(), 1, 1, 0),
        (None, at(0).date(), 3, 1, 1),
    ]
    assert collect_sorted_rows(reviews.read(), "processing_time") == [(None,), (at(3),)]


def test_each_expired_row_is_restored_once(spark, tmp_path, new_table):
    window_sink = WindowFolders(spark, str(tmp_path), expired=new_table())
    expired_df = spark.createDataFrame(
        make_deliveries_table([make_delivery(1, 0, watermark=120)])
    )
    Ingest(window_sink).run(expired_df)
    with crashing(after_renames=2):
        restore_expired(window_sink)
    restore_expired(window_sink)
    assert collect_sorted_rows(window_sink.read("url STRING")) == [(at(0), "a")]

    Ingest(window_sink).run(expired_df)
    for _ in range(2):
        restore_expired(window_sink)
        assert collect_sorted_rows(window_sink.read("url STRING")) == [(at(0), "a")] * 2


def test_unrepairable_rejects_remain_in_side_output(spark, new_table):
    misspelled = '{"URL":"a","pageScore":1}'
    partly_valid = f"[{review('b')}, 7]"
    reviews, rejects = new_table(), new_table()
    Ingest(reviews, rejects=rejects).run(
        make_payloads_df(
            spark, misspelled, misspelled, partly_valid, "[]", "junk", None
        ).drop("line_no")
    )
    for _ in range(2):
        repair_rejects(rejects, reviews)
        assert collect_sorted_rows(reviews.read(), "url") == [("a",), ("a",), ("b",)]
        assert collect_sorted_rows(rejects.read()) == [
            (None, "empty"),
            ("[]", "malformed"),
            (partly_valid, "partly_repaired"),
            ("junk", "malformed"),
        ]


def test_rejected_file_is_reported_with_first_invalid_line(spark, new_table):
    lines = [(1, 1, review("kept")), (2, 1, review()), (2, 10, "junk"), (2, 9, "")]
    reviews = new_table("file_id")
    rejected_files = new_table()
    load_whole_files(
        make_df(spark, lines, NUMBERED_LINE_SCHEMA), Ingest(reviews), rejected_files
    )
    assert collect_sorted_rows(reviews.read(), "file_id", "url") == [(1, "kept")]
    assert collect_sorted_rows(rejected_files.read()) == [(2, 9, "empty", "")]


def test_duplicate_uploads_are_detected_by_line_content_and_order(spark):
    lines_by_file = {
        1: {1: "a", 2: "b"},
        2: {-70_000: "a", 2**40: "b"},
        3: {1: "b", 2: "a"},
        4: {1: "a", 2: "b", 3: "", 4: ""},
        5: {1: "ab"},
        6: {},
        7: {},
    }
    lines = [
        (file_id, line_no, text)
        for file_id in lines_by_file
        for line_no, text in lines_by_file[file_id].items()
    ]
    uploads = [(file_id, at(-file_id)) for file_id in lines_by_file]
    uploads_df = make_df(spark, uploads, "file_id LONG, uploaded_at TIMESTAMP")
    results_df = find_duplicate_uploads(
        uploads_df, make_df(spark, lines, NUMBERED_LINE_SCHEMA)
    )
    assert collect_sorted_rows(results_df) == [
        (1, 2, True),
        *((file_id, file_id, False) for file_id in range(2, 8)),
    ]
