"""Read WARC archives in parallel by byte range, without an index.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so
each task lists every candidate in its split with the offset of its successor. Only the chain from
the start of the file is valid. Pointer jumping finds it in a logarithmic number of steps: first
within each split, then across the splits of each file.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from reviewdock.llm.batches import MAX_CHUNK_BYTES
from reviewdock.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    extract_payload,
    read_record,
)
from reviewdock.storage import get_arrow_file_system, materialise

DAMAGED = "damaged"

_TASK_BYTES = 128 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_archives(
    spark: SparkSession, path: str, *, split_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read plain or per-record gzipped archives from a directory or glob, one row per record.

    Returns `path`, the `offset` and `length` in that file, `record_type`, `headers` keyed by
    lowercase name, and `payload`. The result is independent of `split_bytes`. Empty files yield no
    records. A corrupt or truncated record fails the read with its path and offset; if `strict` is
    false, the rest of that file is returned as a single row of type `damaged` instead.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", col("length").alias("size"))
    )
    files = materialise(files.where("size > 0"))
    total_size, max_size = files.agg(F.sum("size"), F.max("size")).first()
    n_tasks = max(
        math.ceil((total_size or 0) / _TASK_BYTES),
        spark.sparkContext.defaultParallelism,
    )

    starts = sequence(lit(0), col("size") - 1, lit(split_bytes))
    splits = files.withColumn("start", explode(starts)).withColumn(
        "end", least(col("start") + split_bytes, "size")
    )
    candidates = materialise(
        splits.repartition(n_tasks).mapInArrow(
            _list_candidates,
            "path STRING, offset BIGINT, successor BIGINT, exit BIGINT",
        )
    )
    entries = _find_split_entry_offsets(
        files, candidates, math.ceil((max_size or 1) / split_bytes)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for split in _iter_rows(batches):
            for record in _read_split_records(split, strict):
                buffer.append(record)
                n_bytes += record["length"] + len(record.get("payload", b""))
                if n_bytes >= MAX_CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    return (
        entries.withColumn("start", col("offset") - col("offset") % split_bytes)
        .join(splits, ["path", "start"])
        .repartition(n_tasks)
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _find_split_entry_offsets(
    files: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Return the `path` and `offset` where the chain from each file's start enters each split.

    An entry can only be the start of a file or a candidate's exit offset. Each iteration marks the
    targets of reachable entries as reachable, then doubles the jump distance of every pointer.
    """
    key_cols = ["path", "offset"]
    pointers = materialise(
        files.select("path", lit(0).alias("offset"))
        .union(candidates.select("path", "exit").dropna())
        .distinct()
        .join(candidates, key_cols, "left")
        .select(
            *key_cols,
            col("exit").alias("target"),
            (col("offset") == 0).alias("reached"),
        )
    )
    for _ in range(max_splits.bit_length()):
        marked = pointers.where("reached").selectExpr(
            "path", "target AS offset", "true AS marked"
        )
        next_hops = pointers.select(*key_cols, "target").toDF(
            "path", "target", "doubled"
        )
        pointers = materialise(
            pointers.join(marked, key_cols, "left")
            .join(next_hops, ["path", "target"], "left")
            .select(*key_cols, "doubled", coalesce("marked", "reached"))
            .toDF(*pointers.columns)
        )
    return pointers.where("reached").select(key_cols)


def _list_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each parseable record's offset, successor, and its chain's `exit` from the split."""
    for split in _iter_rows(batches):
        with _open(split["path"]) as archive:
            magic = (
                GZIP_MAGIC
                if archive.read(len(GZIP_MAGIC)) == GZIP_MAGIC
                else PLAIN_MAGIC
            )
            archive.seek(split["start"])
            content = archive.read(split["end"] - split["start"] + len(magic) - 1)
            matches = re.finditer(re.escape(magic), content)
            magic_offsets = (split["start"] + match.start() for match in matches)
            links = [
                (offset, record.successor)
                for offset in magic_offsets
                if (
                    record := read_record(
                        archive, offset, split["size"], with_block=False
                    )
                )
            ]
        if links:
            offsets, successors = np.array(links).T
            exits = _find_chain_ends(offsets, successors)
            yield pa.record_batch(
                {
                    "path": pa.repeat(split["path"], len(links)),
                    "offset": offsets,
                    "successor": successors,
                    "exit": pa.array(exits, mask=exits < split["end"]),
                }
            )


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate, return the first offset in its chain that is not in `offsets`."""
    next_indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    while (pointers[pointers] != pointers).any():
        pointers = pointers[pointers]
    return successors[pointers]


def _read_split_records(split: dict, strict: bool) -> Iterator[dict]:
    """Yield the records that start in a split, beginning at its verified entry offset."""
    path, offset = split["path"], split["offset"]
    with _open(path) as archive:
        while offset < split["end"]:
            record = read_record(archive, offset, split["size"], with_block=True)
            location = {"path": path, "offset": offset}
            if record is None:
                if strict:
                    raise ValueError(
                        f"{path} has no whole WARC record at offset {offset}"
                    )
                yield {
                    **location,
                    "length": split["size"] - offset,
                    "record_type": DAMAGED,
                }
                return
            yield {
                **location,
                "length": record.successor - offset,
                "record_type": record.headers.get("warc-type"),
                "headers": record.headers,
                "payload": extract_payload(record),
            }
            offset = record.successor


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _open(uri: str) -> BinaryIO:
    file_system, path = get_arrow_file_system(uri)
    return io.BufferedReader(file_system.open_input_file(path), MAX_CHUNK_BYTES)
