"""Replay captured rows as the files and the stream they were recorded from."""

from __future__ import annotations

import bz2
import codecs
import gzip
import posixpath
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, call_function, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from reviewdock.sources.subscription import read_subscription
from reviewdock.storage import Location, get_arrow_file_system, materialize

_MIN_ROWS_PER_FILE = 16384
_FILES_PER_CORE = 16
_LINES_PER_BLOCK = 4096
_BYTES_PER_BLOCK = 4 << 20


class StagedFileBatches:
    """Numbered batches of files, staged until they are moved into a watched folder.

    Attributes:
        held: The staging folder. Each batch's files go under `wave=<number>`.
        watched: The input folder that the streaming job reads.
    """

    def __init__(self, spark: SparkSession, folder: Location) -> None:
        self.spark = spark
        self.held = folder / "held"
        self.watched = folder / "watched"
        self.watched.make_folder()

    @classmethod
    def of_deliveries(
        cls, deliveries: DataFrame, folder: Location
    ) -> StagedFileBatches:
        """Stage deliveries as a file-based topic, batched by their `wave` column."""
        staged = cls(deliveries.sparkSession, folder)
        # Multiple files per batch allow parallel reads, like the partitions of a real topic.
        cores = deliveries.sparkSession.sparkContext.defaultParallelism
        rows_per_file = max(
            _MIN_ROWS_PER_FILE, deliveries.count() // (_FILES_PER_CORE * cores)
        )
        writer = deliveries.write.option("maxRecordsPerFile", rows_per_file)
        writer.partitionBy("wave").parquet(str(staged.held))
        if not staged.waiting():
            # A summary exists only after its first batch, so stage one even for empty input.
            deliveries.drop("wave").write.parquet(str(staged.held / "wave=0"))
        return staged

    def subscription(self) -> DataFrame:
        """Return a stream of deliveries that never splits a staged batch across micro-batches."""
        return read_subscription(self.spark, self.watched.literal, max_batch_bytes=None)

    def waiting(self) -> list[int]:
        return sorted(
            int(path.name.removeprefix("wave=")) for path in self.held.glob("wave=*")
        )

    def release(self, batch_id: int) -> None:
        """Atomically move a batch's files, if it has any, into the watched folder."""
        for batch_folder in self.held.glob(f"wave={batch_id}"):
            batch_folder.move_to(self.watched / f"wave{batch_id}")

    def feed(self, query: StreamingQuery) -> None:
        """Process each pending batch as one micro-batch, in order, then stop the query."""
        try:
            query.processAllAvailable()
            for batch_id in self.waiting():
                self.release(batch_id)
                query.processAllAvailable()
        finally:
            query.stop()


def bucket_by_delivery_time(deliveries: DataFrame, num_buckets: int) -> Column:
    """Assign `delivery_time` to one of `num_buckets` equal-width buckets, numbered from 0."""
    micros = unix_micros("delivery_time")
    start, end = deliveries.agg(F.min(micros), F.max(micros)).first()
    if start is None:
        return lit(0)
    return call_function("div", micros - start, lit((end - start) // num_buckets + 1))


def write_named_files(listing: DataFrame, lines: DataFrame, folder: Location) -> None:
    """Write text files with exactly the given names, line endings and compression.

    Spark's text writer generates its own file names, so executors write these files directly. Lines
    are concatenated and compressed in blocks across the cluster, which works because gzip and bzip2
    streams can be concatenated. The task writing a file then only copies its blocks, one at a time.

    Args:
        listing: `file_id`, `file_path` relative to `folder`, `has_crlf` and `has_bom`.
        lines: `file_id`, `line_no` and `payload`. Lines of unlisted files are dropped.
        folder: The output folder, which PyArrow must be able to access from every executor.
    """
    running_bytes = "sum(octet_length(payload)) OVER (PARTITION BY file_id, run_no ORDER BY line_no)"
    blocks = (
        lines.withColumn("run_no", expr(f"line_no DIV {_LINES_PER_BLOCK}"))
        .withColumn("block_no", expr(f"{running_bytes} DIV {_BYTES_PER_BLOCK}"))
        .groupBy("file_id", "run_no", "block_no")
        .agg(
            expr("sort_array(collect_list(struct(line_no, payload))).payload AS lines")
        )
    )
    newline = r"IF(has_crlf, '\r\n', '\n')"
    text = expr(
        f"CAST(coalesce(array_join(lines, {newline}) || {newline}, '') AS BINARY)"
    )
    # Start every file with an empty block so that files with no lines are still written.
    compressed_blocks = (
        listing.unionByName(blocks.join(listing, "file_id"), allowMissingColumns=True)
        .withColumn("content", arrow_udf(_compress_all, "binary")("file_path", text))
        .select("file_path", "file_id", "run_no", "block_no", "has_bom", "content")
    )
    folder.make_folder()
    write_partition = partial(_write_files, *get_arrow_file_system(str(folder)))
    sorted_blocks = compressed_blocks.repartition("file_path").sortWithinPartitions(
        "file_path", "file_id", "run_no", "block_no"
    )
    materialize(sorted_blocks.mapInArrow(write_partition, "file_path STRING"))


def _compress(path: str, content: bytes) -> bytes:
    if path.endswith(".gz"):
        return gzip.compress(content, compresslevel=1)
    if path.endswith(".bz2"):
        return bz2.compress(content, compresslevel=1)
    return content


def _compress_all(paths: pa.Array, contents: pa.Array) -> pa.Array:
    return pa.array(
        map(_compress, paths.to_pylist(), contents.to_pylist()), pa.binary()
    )


def _write_files(
    fs: FileSystem, base_path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a hidden temporary path and rename it, so task retries are safe."""
    blocks = (block for batch in batches for block in batch.to_pylist())
    for path, file_blocks in groupby(blocks, lambda block: block["file_path"]):
        if ".." in path.split("/"):
            raise ValueError(f"{path} does not lie below the folder")
        parent = posixpath.dirname(f"{base_path}/{path}")
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        fs.create_dir(parent)
        with fs.open_output_stream(temp_path, compression=None) as file:
            for index, block in enumerate(file_blocks):
                if index == 0 and block["has_bom"]:
                    file.write(_compress(path, codecs.BOM_UTF8))
                file.write(block["content"])
        fs.move(temp_path, f"{base_path}/{path}")
    yield from ()
