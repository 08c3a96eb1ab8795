"""Write web pages to WARC archives with payload deduplication, and list archived pages."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    try_element_at,
)

from reviewdock.llm.batches import MAX_CHUNK_BYTES, chunk_batches
from reviewdock.llm.columns import text_or_empty
from reviewdock.llm.warc_records import encode_record
from reviewdock.storage import Location, get_arrow_file_system, materialize, materialise

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_pages(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 100,
    gzip: bool = True,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new or empty directory.

    Among pages with identical payloads of at least `min_revisit_bytes`, the smallest id is written
    as a response and the rest as revisits that refer to it. Rows that duplicate that id or have a
    null id are also responses. Null HTML becomes an empty payload, a null URL becomes
    `about:blank`, and spaces and control characters in URLs are percent-encoded.

    Each task writes one archive to a hidden temporary file and then renames it, so a retried task
    overwrites only its own output. `_SUCCESS` marks the directory as complete.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.holds("*"):
        raise FileExistsError(f"{target} is not empty")
    target.make_folder()
    uri = str(target)
    extension = ".warc.gz" if gzip else ".warc"
    crawl_id = uuid.uuid4()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in chunk_batches(batches) for row in chunk.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        file_system, path = get_arrow_file_system(uri)
        file_name = f"{crawl_id.hex}-{TaskContext.get().partitionId():05}{extension}"
        temp_path = f"{path}/_{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(
            temp_path, None, MAX_CHUNK_BYTES
        ) as archive:
            for row in chain([first_row], rows):
                archive.write(encode_record(*_build_record(row, crawl_id, date), gzip))
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch({"name": [file_name]})

    materialize(
        _add_original_page_ids(pages, min_revisit_bytes).mapInArrow(
            write_partition, "name STRING"
        )
    )
    (target / "_SUCCESS").write_text("")


def list_pages(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in the output of `read_archives`.

    Returns `page_id`, the full payload's `payload_bytes` and `payload_digest` (hexadecimal SHA-256,
    computed from the bytes read), `record_type`, `refers_to` (for a revisit, its response's page
    id), `url`, and `digest_ok`: whether the digest matches the record's own header. If a revisit's
    response is missing, the columns derived from it are null and `digest_ok` is false.
    """

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(name))

    pages = materialise(
        records.filter(col("record_type").isin("response", "revisit")).select(
            get_header("page-id").try_cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            get_header("warc-target-uri").alias("url"),
            get_header("warc-payload-digest").alias("stated_digest"),
            coalesce(get_header("warc-refers-to"), get_header("warc-record-id")).alias(
                "response_id"
            ),
        )
    )
    responses = pages.filter("record_type = 'response'")
    payload_cols = ["payload_bytes", "payload_digest"]
    originals = responses.select(
        "response_id", col("page_id").alias("refers_to"), *payload_cols
    )
    revisits = (
        pages.filter("record_type = 'revisit'")
        .drop(*payload_cols)
        .join(
            materialise(originals.dropDuplicates(["response_id"])),
            "response_id",
            "left",
        )
    )
    digest = concat(lit("sha256:"), "payload_digest")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        *payload_cols,
        "record_type",
        "refers_to",
        "url",
        coalesce(col("stated_digest") == digest, lit(False)).alias("digest_ok"),
    )


def _add_original_page_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their payload as `text` and, for revisits, the `original` page id.

    Duplicates are detected on digests alone. The payload join key includes the page id to avoid
    skew from heavily duplicated payloads.
    """
    payloads = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string").cast("binary"),
        text_or_empty("html").cast("binary").alias("text"),
    ).withColumn("digest", sha2("text", 256))
    digests = materialise(
        payloads.filter(octet_length("text") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    duplicates = materialise(
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("last > original")
        .drop("last")
    )
    revisits = materialise(
        digests.join(duplicates, "digest").filter("page_id > original").distinct()
    )
    return payloads.join(revisits, ["page_id", "digest"], "left")


def _build_record(page: dict, crawl_id: uuid.UUID, date: str) -> tuple[dict, bytes]:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(crawl_id, f'{page_id} {page['digest']}').urn}>"

    is_revisit = page["original"] is not None
    url = "about:blank" if page["url"] is None else page["url"].decode(errors="replace")
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), url
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(page["original"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER.format(len(page["text"])).encode()
    return headers, http_header if is_revisit else http_header + page["text"]
