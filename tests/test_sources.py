"""Tests for text file, subscription and message generator sources."""

import bz2
import gzip
import hashlib
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from reviewdock import Ingest, read_lines, read_subscription, watch_lines
from reviewdock.jobs.uploads import load_matching_files, load_new_files
from reviewdock.plans.traffic import GENERATED_LOAD_SQL, ingest_generated_load
from reviewdock.sources.generator import (
    MessageTemplate,
    publish_to_topic,
    generate_messages,
)
from reviewdock.sources.replay import write_named_files
from reviewdock.sources.subscription import kafka_to_deliveries, build_kafka_options
from reviewdock.sources.text_files import (
    NoInputFilesError,
    list_files,
    read_numbered_lines,
    relative_path,
)
from reviewdock.storage import Location
from reviewdock.streaming.raw_archive import start_archiving
from tests.compare import assert_matches
from tests.helpers import (
    START,
    at,
    read_data_files,
    make_delivery,
    make_df,
    publish,
    review,
    collect_sorted_rows,
)


@pytest.mark.parametrize("start", ["", "_"])
def test_read_lines_handles_compression_bom_and_line_endings(spark, tmp_path, start):
    content = "\ufeff a \r\n\r\né\nno line ending".encode()
    files = {
        "a b+%.json": content,
        "b.gz": gzip.compress(content),
        "c.bz2": bz2.compress(content),
    }
    for name, data in files.items():
        (tmp_path / f"{start}{name}").write_bytes(data)
    path_col = relative_path("source_file", Location(spark, str(tmp_path)))
    assert collect_sorted_rows(
        read_lines(spark, f"{tmp_path}/*").select(path_col, "payload")
    ) == [
        (start + name, line)
        for name in files
        for line in ["", " a ", "no line ending", "é"]
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    line_counts = {"_h": 3, "a b": 3000, "c": 1, "d": 20, "e": 0}
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text("".join(f"{i + 1}\n" for i in range(line_count)))
    lines_df = read_numbered_lines(session, str(tmp_path))
    joined_df = lines_df.join(list_files(session, str(tmp_path)), "file_id")
    assert collect_sorted_rows(joined_df, "file_path", "line_no", "payload") == [
        (f"file:{tmp_path}/{name}", i + 1, str(i + 1))
        for name in line_counts
        for i in range(line_counts[name])
    ]


FILE_NAMES = [
    *("a.json", "_a.json", ".b.json", "_feed/x.json"),
    *("_feed/_y.json", "x.json.d/deep.csv", "A.JSON", "_SUCCESS"),
]


def write_reviews(output_dir, names):
    """Write one review per file, using the file name as the review's URL."""
    for name in names:
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(review(name))


@pytest.mark.parametrize(
    ("glob", "matched"),
    [
        ("/*.json*", ["a.json", "_a.json", ".b.json"]),
        ("/_a.json", ["_a.json"]),
        ("/_feed/*", ["_feed/x.json", "_feed/_y.json"]),
        ("/*/?.json", ["_feed/x.json"]),
        ("/[!_].{JSON,csv}", ["A.JSON"]),
        ("/_**.json", ["_a.json", "_feed/x.json", "_feed/_y.json"]),
        ("/**.csv", ["x.json.d/deep.csv"]),
        ("/**", FILE_NAMES),
        ("", FILE_NAMES[:-1]),
    ],
)
def test_reads_only_files_matching_glob(spark, tmp_path, glob, matched):
    write_reviews(tmp_path, FILE_NAMES)
    lines_df = read_lines(spark, f"{tmp_path}{glob}")
    assert collect_sorted_rows(lines_df, "payload") == sorted(
        (review(name),) for name in matched
    )


@pytest.mark.parametrize("name", ["torn.gz", "_torn.gz"])
def test_corrupt_file_error_includes_file_name(spark, tmp_path, name):
    # Deliberately truncate the gzip file.
    (tmp_path / name).write_bytes(gzip.compress(b"a line\n" * 100)[:-12])
    with pytest.raises(Exception, match=name):
        read_lines(spark, f"{tmp_path}/*").count()


def test_file_stream_ingests_hidden_files_exactly_once(spark, tmp_path, new_table):
    upload_dir = tmp_path / "uploads"
    reviews = new_table()
    for names in (FILE_NAMES[:4], FILE_NAMES[4:]):
        write_reviews(upload_dir, names)
        load_new_files(
            spark, str(upload_dir), Ingest(reviews), str(tmp_path / "progress")
        )
    assert collect_sorted_rows(reviews.read(), "url") == sorted(
        (name,) for name in FILE_NAMES[:-1]
    )


def test_unmatched_glob_does_not_fail_other_loads(spark, tmp_path, new_table):
    write_reviews(tmp_path, FILE_NAMES)
    jobs = {f"{tmp_path}/{glob}": Ingest(new_table()) for glob in ("*.d", "*.JSON")}
    [loaded_glob] = load_matching_files(spark, jobs)
    assert collect_sorted_rows(jobs[loaded_glob].sinks[0].read(), "url") == [
        ("A.JSON",)
    ]


def test_unmatched_glob_raises(spark, tmp_path):
    (tmp_path / "a.JSON").write_text("x")
    with pytest.raises(NoInputFilesError):
        read_lines(spark, f"{tmp_path}/*.json")


def test_large_gzip_file_is_repartitioned(spark, tmp_path):
    content = random.Random(1).randbytes(130_000 * 70).hex("\n", 70).encode()
    (tmp_path / "bulk.gz").write_bytes(gzip.compress(content, compresslevel=0))
    (tmp_path / "small.gz").write_bytes(gzip.compress(b"one more"))
    lines_df = read_lines(spark, str(tmp_path)).withColumn("task", spark_partition_id())
    partition_stats = (
        lines_df.groupBy("task").agg(count("payload"), F.max("payload")).collect()
    )
    assert sum(row[1] for row in partition_stats) == 130_001
    assert max(row[1] for row in partition_stats) < 100_000


def test_file_stream_ingests_files_with_old_modification_times(
    spark, tmp_path, new_table
):
    upload_dir = tmp_path / "uploads"
    reviews = new_table()
    upload_dir.mkdir()
    for name, file_times in (("new", None), ("copied", (1e9, 1e9))):
        (upload_dir / name).write_text(review(name))
        os.utime(upload_dir / name, file_times)
        stream_df = watch_lines(spark, str(upload_dir))
        Ingest(reviews).start(stream_df, str(tmp_path / "progress")).awaitTermination()
    assert collect_sorted_rows(reviews.read(), "url") == [("copied",), ("new",)]


def test_named_files_are_written_byte_for_byte(spark, tmp_path):
    listing_df = make_df(
        spark,
        [
            (1, "x/a b.json.gz", True, True),
            (2, "b.json", False, False),
            (3, "none", True, False),
        ],
        "file_id BIGINT, file_path STRING, has_crlf BOOLEAN, has_bom BOOLEAN",
    )
    lines_df = spark.range(20_000, 0, -1).selectExpr(
        "id % 2 + 1 AS file_id", "id AS line_no", "string(id) AS payload"
    )
    write_named_files(listing_df, lines_df, Location(spark, str(tmp_path)))
    files = read_data_files(tmp_path)
    even_lines = "\ufeff" + "".join(f"{i}\r\n" for i in range(2, 20_001, 2))
    assert gzip.decompress(files.pop(tmp_path / "x/a b.json.gz")).decode() == even_lines
    odd_lines = "".join(f"{i}\n" for i in range(1, 20_000, 2))
    assert files == {tmp_path / "b.json": odd_lines.encode(), tmp_path / "none": b""}


def test_builds_kafka_options_and_converts_records_to_deliveries(spark):
    assert build_kafka_options(
        "kafka://one.example:9092,two.example:9092/reviews?minPartitions=64"
    ) == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "reviews",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50000000",
        "minPartitions": "64",
    }
    kafka_df = make_df(
        spark,
        [(0, 5, at(1), "é".encode() + b"\xff"), (1, 5, at(2), None)],
        "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY",
    )
    assert collect_sorted_rows(
        kafka_to_deliveries(kafka_df), "message_id", "event_time", "payload"
    ) == [
        (5, at(1), "é\ufffd"),
        (2**48 + 5, at(2), None),
    ]


def test_generated_messages_match_template(spark):
    template = MessageTemplate(seed=-7, url='a "b"}', lowest=-2, highest=2)

    def build_expected_payload(message_id):
        hash_value = int(hashlib.md5(f"-7:{message_id}".encode()).hexdigest()[:8], 16)
        return json.dumps(
            {"url": template.url, "page_score": hash_value % 5 - 2},
            separators=(",", ":"),
        )

    assert collect_sorted_rows(generate_messages(spark, 200, template)) == [
        (i, build_expected_payload(i)) for i in range(200)
    ]


def test_ingests_generated_topic(spark, tmp_path, new_table):
    topic = str(tmp_path / "topic")
    reviews = new_table("message_id", "event_time")
    producer_checkpoint = str(tmp_path / "sent")
    consumer_checkpoint = str(tmp_path / "read")
    publish_to_topic(
        spark,
        topic,
        producer_checkpoint,
        regions=["a", "b"],
        per_second=3,
        seconds=2,
        start=START,
    )
    Ingest(reviews).start(
        read_subscription(spark, topic), consumer_checkpoint
    ).awaitTermination()
    assert collect_sorted_rows(reviews.read(), "message_id", "event_time") == [
        (i, at(i // 6)) for i in range(12)
    ]


def test_generated_load_accounts_for_every_message(spark, recorded):
    result_df = ingest_generated_load(spark, recorded)
    assert_matches(result_df.drop("max_delay_ms"), GENERATED_LOAD_SQL, recorded)
    assert all(
        0 < delay_ms < 600_000
        for (delay_ms,) in collect_sorted_rows(result_df, "max_delay_ms")
    )


def test_replays_single_hourly_partition_of_raw_archive(spark, tmp_path, new_table):
    publish(
        tmp_path / "topic",
        [make_delivery(1, -1), make_delivery(2, 0), make_delivery(3, 3600)],
    )
    live_df = read_subscription(spark, str(tmp_path / "topic"))
    start_archiving(
        live_df, str(tmp_path / "raw"), str(tmp_path / "archived")
    ).awaitTermination()

    reviews = new_table("message_id")
    replay_df = read_subscription(spark, f"{tmp_path}/raw/publish_hour=2024-01-31T00*")
    Ingest(reviews).start(replay_df, str(tmp_path / "replayed")).awaitTermination()
    assert collect_sorted_rows(reviews.read(), "message_id") == [(2,)]
