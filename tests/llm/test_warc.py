"""Tests for writing and reading WARC archives. The pages and corrupt files are synthetic."""

import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from reviewdock.llm.plans import PAGE_RECORDS_SQL, archived_pages
from reviewdock.llm.warc_pages import list_pages, write_pages
from reviewdock.llm.warc_reader import read_archives
from tests.compare import assert_matches
from tests.helpers import read_data_files, make_df, sort_rows, collect_sorted_rows
from tests.llm.odd_rows import with_conflicting_columns

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_resource_record(block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type:\r\n resource\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def stored_member(record: bytes) -> bytes:
    """Wrap a record in an uncompressed gzip member so its bytes appear verbatim in the file."""
    return gzip.compress(record, compresslevel=0, mtime=0)


def test_corpus_round_trips_through_warc(spark, recorded):
    assert_matches(archived_pages(spark, recorded), PAGE_RECORDS_SQL, recorded)


@pytest.mark.parametrize("packed", [True, False])
def test_duplicates_become_revisit_records_referencing_smallest_id(
    spark, tmp_path, packed
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    embedded_warc = "\r\n\r\n" + make_resource_record(b"quoted").decode() * 3
    large_html = random.Random(1).randbytes(300_000).hex()
    pages = [
        (3, "u", at_threshold, 1),
        (3, "u", at_threshold, 1),
        (1, "u\r\nContent-Length: 0\r\n\r\n" + "u" * 9000, at_threshold, None),
        (1, "u", at_threshold, None),
        (None, "u", at_threshold, None),
        (4, None, below_threshold, None),
        (5, "", below_threshold, None),
        (6, "u", None, None),
        (7, "u", "", None),
        (8, "u", embedded_warc, -9),
        (-9, "u", embedded_warc, None),
        (10, "u", large_html, None),
    ]
    pages_df = with_conflicting_columns(make_df(spark, pages, PAGE_SCHEMA)).coalesce(2)
    write_pages(pages_df, str(tmp_path), gzip=packed)
    result_df = list_pages(read_archives(spark, str(tmp_path), split_bytes=100_000))

    expected = []
    for page_id, _, html, original_id in pages:
        payload = (html or "").encode()
        record_type = "response" if original_id is None else "revisit"
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, len(payload), digest, record_type, original_id, True))
    assert collect_sorted_rows(result_df.drop("url")) == sort_rows(expected)
    content = b"".join(read_data_files(tmp_path).values())
    assert (gzip.decompress(content) if packed else content).count(
        at_threshold.encode()
    ) == 3
    with pytest.raises(FileExistsError):
        write_pages(pages_df, str(tmp_path))


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    expected = []
    for filename, wrap in (("a.warc", bytes), ("b.warc.gz", stored_member)):
        embedded = wrap(make_resource_record(b"inner"))
        # The second block contains a false-positive record that ends where a real record starts.
        blocks = [
            embedded * 8,
            embedded[:-4],
            b"",
            b"WARC/1.0\r\n\x1f\x8b\x08",
            embedded,
            b"last",
        ]
        records = [wrap(make_resource_record(block)) for block in blocks]
        (tmp_path / filename).write_bytes(b"".join(records))
        for i, block in enumerate(blocks):
            offset = sum(map(len, records[:i]))
            expected.append((f"file:{tmp_path}/{filename}", offset, "resource", block))
    (tmp_path / "empty.warc").touch()
    records_df = read_archives(spark, str(tmp_path), split_bytes=split_bytes)
    assert (
        collect_sorted_rows(records_df, "path", "offset", "record_type", "payload")
        == expected
    )


def test_corrupt_record_raises_if_strict_and_yields_damaged_row_otherwise(
    spark, tmp_path
):
    valid_record = make_resource_record(b"sound")
    (tmp_path / "torn.warc").write_bytes(
        valid_record + make_resource_record(valid_record * 2)[:-9]
    )
    with pytest.raises(
        PythonException, match=f"torn.warc has no whole .* offset {len(valid_record)}"
    ):
        read_archives(spark, str(tmp_path)).collect()
    (tmp_path / "other.txt").write_bytes(b"no archive")
    lenient_df = read_archives(
        spark, str(tmp_path), split_bytes=len(valid_record), strict=False
    )
    actual = collect_sorted_rows(lenient_df, "offset", "record_type")
    assert actual == [(0, "damaged"), (0, "resource"), (len(valid_record), "damaged")]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_pages(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert collect_sorted_rows(list_pages(read_archives(spark, str(tmp_path)))) == []
