"""Path utilities for any Spark-accessible file system, meant for metadata and small files only."""

from __future__ import annotations

import copy
import re
import tempfile
import uuid
from datetime import datetime, timezone
from urllib.parse import quote

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode

# Matches the files visible to Spark's readers, which skip names that start with `_` or a dot.
DATA_FILE_GLOB = "[!_.]*"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_root_uri(uri: str) -> str:
    """Return the file system root of a qualified path, such as `hdfs://host/`."""
    return re.match(r"[^/]*:(//[^/]*)?", uri)[0] + "/"


def plain_path(uri: Column | str) -> Column:
    """Decode a percent-encoded file path as reported by Spark's readers."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def get_arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a qualified path, for tasks that open files."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


class Location:
    """A fully qualified file or folder path. A trailing slash is ignored."""

    def __init__(self, spark: SparkSession, path: str | Location) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._fs = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._uri = self._fs.makeQualified(jvm_path).toString()

    def __str__(self) -> str:
        return self._uri

    def __repr__(self) -> str:
        return f"Location({self._uri!r})"

    def __truediv__(self, name: str) -> Location:
        return self.at(f"{self._uri.rstrip('/')}/{name}")

    def at(self, uri: str) -> Location:
        """Return a location for another fully qualified path on the same file system."""
        location = copy.copy(self)
        location._uri = uri
        return location

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self.at(self._uri.rpartition("/")[0])

    @property
    def path(self) -> str:
        """The path without its scheme and host."""
        return "/" + self._uri.removeprefix(get_root_uri(self._uri))

    @property
    def literal(self) -> str:
        """The escaped path for Spark's readers, which treat every path as a glob."""
        return escape_glob(self._uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path())

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path())

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path()).isFile()

    def size(self) -> int:
        return self._fs.getFileStatus(self._path()).getLen()

    def modified_at(self) -> datetime:
        epoch_millis = self._fs.getFileStatus(self._path()).getModificationTime()
        return datetime.fromtimestamp(epoch_millis / 1000, timezone.utc)

    def glob(self, pattern: str) -> list[Location]:
        """Return sorted matches for `pattern` under this folder, or `[]` if it does not exist."""
        return [self.at(uri) for uri in self.expand(f"{self.literal}/{pattern}")]

    def expand(self, pattern: str) -> list[str]:
        """Expand a fully qualified glob on this file system into a sorted list of paths."""
        statuses = self._fs.globStatus(self._hadoop_path(pattern))
        if not statuses:
            return []
        # Fetch all paths at once, since a JVM round trip takes longer than listing a file.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this folder matches `pattern`."""
        return bool(self._fs.globStatus(self._hadoop_path(f"{self.literal}/{pattern}")))

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to `target`.

        Raises:
            FileNotFoundError: The source path does not exist.
        """
        try:
            moved = self._fs.rename(self._path(), target._path())
        except Py4JJavaError as error:
            not_found_class = "java.io.FileNotFoundException"
            if not is_instance_of(self._gateway, error.java_exception, not_found_class):
                raise
            moved = False
        if not moved:
            error_type = OSError if self.exists() else FileNotFoundError
            raise error_type(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path = self.parent / f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(temp_path._path(), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def _path(self):
        return self._hadoop_path(self._uri)

    def _java(self, class_name: str):
        return getattr(self._gateway.jvm, class_name)


class ManagedFolder:
    """A folder with a unique random name. This library never deletes any other kind of path."""

    def __init__(self, parent: Location, prefix: str = "") -> None:
        self.location = parent / f"{prefix}{uuid.uuid4().hex}"

    def remove(self) -> None:
        self.location._fs.delete(self.location._path(), True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.location.make_folder()
        self.location._fs.deleteOnExit(self.location._path())


def get_shared_folder(spark: SparkSession) -> Location:
    """`spark.checkpoint.dir`, which every executor can reach. Only a local session may lack it."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, f"file://{tempfile.gettempdir()}")


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    folder = ManagedFolder(get_shared_folder(spark), "reviewdock_")
    folder.remove_at_exit()
    return folder.location


def materialise(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write `rows` as Parquet to a new folder (a scratch folder by default) and read them back.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size
    statistics, so a later join broadcasts the result only if it is small.
    """
    folder = folder or create_scratch_folder(rows.sparkSession) / "rows"
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.literal)


def materialize(rows: DataFrame) -> None:
    """Run a query for its side effects, such as populating a cache, and discard the output."""
    rows.write.format("noop").mode("append").save()
