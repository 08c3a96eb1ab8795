"""Read text files as one row per line, with columns `source_file` and `payload`.

Compression is inferred from the extension. Only line endings and a byte-order mark are stripped.
Exactly the files matched by `sources.globs` are read, including those with hidden names. An
unreadable file fails the job with an error that names it.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, position, substr, substring_index

from reviewdock.operators.numbering import number_lines
from reviewdock.sources.globs import FileGlob, has_hidden_name
from reviewdock.sources.hidden_files import (
    path_to_uri,
    read_hidden_files,
    stream_hidden_files,
)
from reviewdock.storage import Location, escape_glob, plain_path

# A compressed file of this size decompresses to more than a typical input partition.
BULK_BYTES = 16 << 20

_COLUMNS = ["_metadata.file_path AS source_file", "value AS payload"]
_UNSPLITTABLE = ("gz", "zst", "deflate", "lz4", "snappy")


class NoInputFilesError(FileNotFoundError):
    """Raised when no file matches a path or glob."""


class _MatchedFiles(NamedTuple):
    """A scan of the matching files that Spark can read, plus the paths of the hidden ones."""

    scan: DataFrame
    hidden: list[str]
    has_unsplittable: bool


def read_lines(
    spark: SparkSession, pattern: str, large_file_bytes: int = BULK_BYTES
) -> DataFrame:
    """Read lines from a file, folder or glob.

    An unsplittable file is decompressed by a single task. If it exceeds `large_file_bytes`, its
    lines are then repartitioned to parallelize the more expensive parsing. The rows are unchanged.

    Raises:
        NoInputFilesError: No file matches the pattern.
    """
    scan, hidden_paths, has_unsplittable = _match_files(spark, pattern, "text")
    lines = (
        _repartition_large_files(scan, large_file_bytes)
        if has_unsplittable
        else scan.selectExpr(*_COLUMNS)
    )
    if hidden_paths:
        return lines.unionByName(
            read_hidden_files(spark, hidden_paths).drop("line_no").hint("rebalance")
        )
    return lines


def read_numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read lines as `file_id` (the file's URI), `line_no` and `payload`.

    The lines are eagerly materialized in the shared folder, for jobs that scan them more than once.
    """
    scan, hidden_paths, _ = _match_files(spark, pattern, "text")
    lines = number_lines(scan.selectExpr(*_COLUMNS), "source_file")
    if hidden_paths:
        lines = lines.unionByName(read_hidden_files(spark, hidden_paths))
    return lines.selectExpr("source_file AS file_id", "line_no", "payload")


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List non-empty files as `file_id`, `file_path`, `uploaded_at` and `file_bytes`.

    Only metadata is read; the files are not opened.
    """
    scan, hidden_paths, _ = _match_files(spark, pattern, "binaryFile")
    listing = scan.selectExpr(
        "_metadata.file_path AS file_id",
        "path AS file_path",
        "modificationTime AS uploaded_at",
        "length AS file_bytes",
    )
    if not hidden_paths:
        return listing
    hidden_files = [
        (path_to_uri(str(file)), str(file), file.modified_at(), file.size())
        for file in map(Location(spark, pattern).at, hidden_paths)
    ]
    return listing.union(
        spark.createDataFrame(hidden_files, listing.schema).filter("file_bytes > 0")
    )


def watch_lines(
    spark: SparkSession,
    folder: str,
    max_batch_bytes: int = 64 << 30,
    *,
    large_file_bytes: int = BULK_BYTES,
    read_hidden_names: bool = True,
) -> DataFrame:
    """Stream lines from files arriving in a folder or glob, reading each once per checkpoint.

    Files must appear atomically. Disable `read_hidden_names` if producers write to a temporary name
    starting with `_` or a dot and then rename, or if PyArrow cannot access the folder. While it is
    enabled, a stream without a trigger interval processes its entire backlog in one batch.
    """
    glob = FileGlob(str(Location(spark, folder)))
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_batch_bytes,
        # By default Spark ignores a new file whose modification time is a week behind the newest.
        maxFileAge="36500d",
    )
    scan = reader.text(glob.roots)
    lines = _repartition_large_files(
        _filter_by_glob(scan, glob) if glob.has_wildcards else scan, large_file_bytes
    )
    if read_hidden_names:
        return lines.unionByName(stream_hidden_files(spark, glob).drop("line_no"))
    return lines


def relative_path(source_file: Column | str, folder: Location) -> Column:
    """Decode the percent-encoded URI `source_file` into a path relative to `folder`."""
    path = plain_path(source_file)
    prefix = lit(folder.path + "/")
    return substr(path, position(prefix, path) + length(prefix))


def _match_files(spark: SparkSession, pattern: str, file_format: str) -> _MatchedFiles:
    """Scan the glob's roots, excluding non-matching files and adding those Spark would skip."""
    location = Location(spark, pattern)
    glob = FileGlob(str(location))
    candidates: list[str] = []
    for depth in count() if glob.is_deep else range(2):
        if not (paths_at_depth := location.expand(glob.roots + "/*" * depth)):
            break
        candidates += paths_at_depth
    matched_paths = list(filter(glob.matches, candidates))

    def is_file(path: str) -> bool:
        return location.at(path).is_file()

    if not (any(map(is_file, matched_paths)) if glob.has_wildcards else candidates):
        raise NoInputFilesError(f"no file matches {pattern}")
    skipped_paths = [
        path
        for path in matched_paths
        if (has_hidden_name(path) or glob.is_in_hidden_folder(path)) and is_file(path)
    ]
    explicit_paths = [
        escape_glob(path) for path in skipped_paths if not has_hidden_name(path)
    ]
    scan = spark.read.load(
        [glob.roots, *explicit_paths], file_format, recursiveFileLookup=True
    )
    if glob.has_wildcards and len(matched_paths) < len(candidates):
        scan = _filter_by_glob(scan, glob)
    has_unsplittable = any(
        path.rpartition(".")[2] in _UNSPLITTABLE for path in matched_paths
    )
    return _MatchedFiles(
        scan, list(filter(has_hidden_name, skipped_paths)), has_unsplittable
    )


def _filter_by_glob(scan: DataFrame, glob: FileGlob) -> DataFrame:
    """Keep matching files. Filtering on `_metadata` prunes the rest without opening them."""
    return scan.filter(plain_path("_metadata.file_path").rlike(glob.regex))


def _repartition_large_files(scan: DataFrame, large_file_bytes: int) -> DataFrame:
    """Shuffle only the lines of large unsplittable files. Each file is still read once."""
    extension = substring_index("_metadata.file_name", ".", -1)
    is_large = (col("_metadata.file_size") > large_file_bytes) & extension.isin(
        *_UNSPLITTABLE
    )
    large_df, other_df = (
        scan.filter(cond).selectExpr(*_COLUMNS) for cond in (is_large, ~is_large)
    )
    return other_df.unionByName(large_df.hint("rebalance"))
