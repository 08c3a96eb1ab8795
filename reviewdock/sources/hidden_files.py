"""Read hidden text files, which Spark's readers skip because of their names.

Tasks read one file at a time through PyArrow and produce the same lines as Spark's reader would.
"""

from __future__ import annotations

import bz2
import codecs
import io
import posixpath
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from reviewdock.sources.globs import FileGlob, has_hidden_name
from reviewdock.storage import get_arrow_file_system

_LINE_SCHEMA = "source_file STRING, line_no BIGINT, payload BINARY"
_CODECS = {".gz": "gzip", ".deflate": "gzip", ".zst": "zstd"}
_HADOOP_ONLY_EXTENSIONS = (".lz4", ".snappy")
_BATCH_BYTES = 4 << 20
_TASKS_PER_CORE = 4


def path_to_uri(path: str) -> str:
    """Convert a path to a percent-encoded URI, the format that Spark's readers report."""
    return quote(path, safe=":/@=")


def read_hidden_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the lines of the given files as `source_file`, `line_no` and `payload`."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_file(path)

    num_partitions = min(
        len(paths), _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    paths_df = spark.createDataFrame(pa.table({"path": paths})).repartition(
        num_partitions
    )
    return _cast_payload_to_string(paths_df.mapInArrow(read_partition, _LINE_SCHEMA))


def stream_hidden_files(spark: SparkSession, glob: FileGlob) -> DataFrame:
    """Stream the lines of files that match `glob` but are skipped by Spark's file source."""
    spark.dataSource.register(_HiddenFilesDataSource)
    return _cast_payload_to_string(
        spark.readStream.load(
            format=_HiddenFilesDataSource.name(), pattern=glob.pattern
        )
    )


class _HiddenFilesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "reviewdock_hidden_files"

    def schema(self) -> str:
        return _LINE_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _HiddenFilesStreamReader(FileGlob(self.options["pattern"]))


class _HiddenFilesStreamReader(DataSourceStreamReader):
    """Reads new hidden files in each micro-batch. An offset lists the hidden files that exist."""

    def __init__(self, glob: FileGlob) -> None:
        self._glob = glob

    def initialOffset(self) -> dict:
        return {"names": []}

    def latestOffset(self) -> dict:
        glob = self._glob
        fs, base = get_arrow_file_system(glob.base)
        entries = fs.get_file_info(
            FileSelector(base, allow_not_found=True, recursive=True)
        )
        paths = (
            glob.base + entry.path.removeprefix(base)
            for entry in entries
            if entry.is_file
        )
        hidden = (
            path
            for path in paths
            if has_hidden_name(path) or glob.is_in_hidden_folder(path)
        )
        matched = (
            path
            for path in hidden
            if glob.matches(path) and not glob.is_bookkeeping(path)
        )
        return {"names": sorted(path.removeprefix(glob.base) for path in matched)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(name) for name in sorted({*end["names"]} - {*start["names"]})
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _read_file(self._glob.base + partition.value)


def _cast_payload_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("payload", col("payload").cast("string"))


def _read_file(path: str) -> Iterator[pa.RecordBatch]:
    start_line = 1
    try:
        for lines in _iter_line_batches(path):
            yield pa.record_batch(
                {
                    "source_file": pa.repeat(path_to_uri(path), len(lines)),
                    "line_no": pa.array(
                        range(start_line, start_line + len(lines)), pa.int64()
                    ),
                    "payload": pa.array(lines, pa.binary()),
                }
            )
            start_line += len(lines)
    except (OSError, pa.ArrowException) as error:
        raise OSError(f"cannot read {path}: {error}") from error


def _iter_line_batches(path: str) -> Iterator[list[bytes]]:
    extension = posixpath.splitext(path)[1]
    if extension in _HADOOP_ONLY_EXTENSIONS:
        raise OSError(
            "only Spark can unpack it, and only under a name that it does not skip"
        )
    fs, fs_path = get_arrow_file_system(path)
    with fs.open_input_stream(fs_path, _CODECS.get(extension)) as stream:
        # PyArrow fails on some concatenated bzip2 streams.
        decompressed = bz2.open(stream) if extension == ".bz2" else stream
        # Latin-1 round-trips every byte, and the wrapper accepts LF, CRLF and CR line endings.
        reader = io.TextIOWrapper(decompressed, "latin-1")
        bom = codecs.BOM_UTF8
        while lines := reader.readlines(_BATCH_BYTES):
            yield "".join(lines).encode("latin-1").removeprefix(bom).splitlines()
            bom = b""
