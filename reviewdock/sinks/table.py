"""An append-only sink for a catalog table, which is created if it does not exist."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, takewhile
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull
from pyspark.sql.types import DataType, IntegralType, StructType

from reviewdock.functions.sql_text import identifier, literal
from reviewdock.schema import RecordSchema
from reviewdock.sinks.carried_rows import PACKED_ROW_COLUMN, counting
from reviewdock.sinks.load import Journal, Load
from reviewdock.storage import DATA_FILE_GLOB, Location, materialise, plain_path

# Headings in DESCRIBE TABLE output that indicate a partitioned or bucketed table.
_LAYOUT_MARKERS = {"# Partition Information", "# Partitioning", "Num Buckets"}

# Batch size for jobs that replace files. Bounds each load's file list and journal entry.
_FILES_PER_LOAD = 10_000


class _TableMetadata(NamedTuple):
    columns: dict[str, str]
    folder: Location | None
    has_subfolders: bool


class SchemaMismatchError(ValueError):
    """An existing table's schema does not match the data being appended."""


class Table:
    """A table sink. It widens integers to 64 bits and never truncates, merges or deduplicates.

    Writes to a plain Parquet table are exactly-once. For tables created by this class, each load is
    published as a subfolder in a single rename, regardless of file count. Other tables, such as
    partitioned or transactional ones, use their own writer with at-least-once semantics.

    Spark's default catalog does not persist tables across sessions. Files left in the database
    folder by an earlier session are validated and re-registered, so no metastore is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        keep: Sequence[str] = (),
        *,
        location: Location | None = None,
    ) -> None:
        """
        Args:
            spark: The session whose catalog contains the table.
            name: `table`, `database.table`, `catalog.database.table` or `catalog:database.table`.
            keep: Metadata columns, such as `message_id`, to store before the record's fields.
            location: Where to create the table. Defaults to a path under its database's folder.
        """
        self.spark = spark
        *self._database, self._short_name = name.replace(":", ".", 1).split(".")
        self.name = ".".join(map(identifier, [*self._database, self._short_name]))
        self.metadata = tuple(keep)
        self._location = location
        self._description: _TableMetadata | None = None

    def create(self, schema: StructType) -> None:
        """Create the table with `schema`, or validate its schema if it already exists.

        Raises:
            SchemaMismatchError: The column names or types differ. Column order is ignored.
        """
        columns = _get_column_types(schema)
        existing = self._describe(if_new=columns).columns
        if existing != columns:
            raise SchemaMismatchError(
                f"{self.name} has the columns {existing}, not {columns}"
            )

    def widen(self, schema: RecordSchema) -> None:
        """Evolve the table by adding the new fields of `schema`, which are null in existing rows.

        No files are rewritten. Restart the jobs that write to the table with the new schema.

        Raises:
            SchemaMismatchError: A column would be dropped or retyped, or a new field is required.
        """
        fields = _get_column_types(StructType(schema.fields))
        existing = self._describe().columns
        added = {name: dtype for name, dtype in fields.items() if name not in existing}
        stored_fields = existing.keys() - self.metadata
        dropped_or_retyped = [
            name for name in stored_fields if fields.get(name) != existing[name]
        ]
        if incompatible := sorted(
            [*dropped_or_retyped, *(added.keys() & schema.required)]
        ):
            raise SchemaMismatchError(
                f"earlier rows of {self.name} would not fit in {incompatible}"
            )
        if added:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({_as_ddl(added)})")
            self._description = None

    def write(self, df: DataFrame, load: Load) -> None:
        """Append `df` as part of `load`, creating the table if needed."""
        self.create(df.schema)
        aligned_df = df.selectExpr(self._casts())
        if self._describe().folder is None:
            load.add(lambda: aligned_df.write.insertInto(self.name))
        else:
            staging_dir = load.stage_in(self.folder)

            def write_staged() -> None:
                aligned_df.write.parquet(str(staging_dir))
                self._publish(staging_dir, load)

            load.add(write_staged)
        # A refresh lists all of the table's files, which is too expensive to do per micro-batch.
        if not load.is_micro_batch:
            load.afterwards(self._refresh)

    @property
    def stages_in_one_pass(self) -> bool:
        """Whether `write` stages its input in a single pass, without a shuffle."""
        return self._describe().folder is not None

    def write_carrying(self, df: DataFrame, load: Load) -> DataFrame | None:
        """See `Sink`. Packed rows are staged in a string column, so the table must have one."""
        self.create(df.drop(PACKED_ROW_COLUMN).schema)
        columns, folder, _ = self._describe()
        string_column = next(
            (name for name, dtype in columns.items() if dtype == "string"), None
        )
        if folder is None or string_column is None:
            return None
        staging_dir = load.stage_in(folder)
        data_dir = staging_dir / f"{PACKED_ROW_COLUMN}=false"
        packed_dir = staging_dir / f"{PACKED_ROW_COLUMN}=true"
        overrides = {
            string_column: coalesce(PACKED_ROW_COLUMN, identifier(string_column)),
            PACKED_ROW_COLUMN: isnotnull(PACKED_ROW_COLUMN),
        }
        with counting(
            df.selectExpr(*self._casts(), PACKED_ROW_COLUMN), load
        ) as counted_df:
            counted_df.withColumns(overrides).write.partitionBy(
                PACKED_ROW_COLUMN
            ).parquet(str(staging_dir))
        if data_dir.exists():
            self._publish(data_dir, load)
        load.afterwards(self._refresh)
        packed_dir.make_folder()
        return df.sparkSession.read.schema(_as_ddl({string_column: "string"})).parquet(
            packed_dir.literal
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` in a standalone load."""
        with Load(self.spark) as load:
            self.write(df, load)

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows appended by other jobs since the last read."""
        self._describe()
        self._refresh()
        return self.spark.table(self.name)

    @property
    def folder(self) -> Location:
        """The data folder of a plain Parquet table. Required by jobs that replace rows."""
        folder = self._describe().folder
        if folder is None:
            raise ValueError(f"{self.name} is not an unpartitioned Parquet table")
        return folder

    def recover(self) -> Journal:
        """Complete interrupted loads and return the table's journal. Call before replacing rows."""
        journal = Journal(self.spark, self.folder)
        journal.recover()
        return journal

    def parts(self) -> list[Location]:
        """List the per-load subfolders and any top-level data files."""
        return self.folder.glob(DATA_FILE_GLOB)

    def files_with(self, predicate: Column) -> Iterator[list[Location]]:
        """Return the files that contain a row matching `predicate`, in one batch per load.

        Parquet statistics let the scan skip most non-matching files.
        """
        files_df = (
            self.read().filter(predicate).select("_metadata.file_path").distinct()
        )
        return self.in_loads(files_df.select(plain_path("file_path")))

    def in_loads(self, paths_df: DataFrame) -> Iterator[list[Location]]:
        """Split a single-column DataFrame of paths in the table folder into one batch per load."""
        for batch in batched(
            materialise(paths_df.toDF("path")).toLocalIterator(), _FILES_PER_LOAD
        ):
            yield [self.folder.at(path) for (path,) in batch]

    def read_parts(self, paths: Sequence[Location]) -> DataFrame:
        """Read only the given files or subfolders, ignoring concurrent appends."""
        reader = self.spark.read.schema(_as_ddl(self._describe().columns))
        return reader.parquet(
            *(path.literal for path in paths), recursiveFileLookup=True
        )

    def retire(self, paths: Sequence[Location], load: Load) -> None:
        """Remove the given files or subfolders from the table as part of `load`."""
        load.retire(paths)
        load.afterwards(self._refresh)

    def _publish(self, staging_dir: Location, load: Load) -> None:
        if self._describe().has_subfolders:
            # A Hive-style partition name lets path-based readers discover the rows too.
            load.publish([(staging_dir, self.folder / f"load_id={load.part_name()}")])
        else:
            load.publish(
                (file, self.folder / file.name)
                for file in staging_dir.glob(DATA_FILE_GLOB)
            )

    def _casts(self) -> list[str]:
        return [
            f"CAST({identifier(name)} AS {dtype}) AS {identifier(name)}"
            for name, dtype in self._describe().columns.items()
        ]

    def _describe(self, if_new: dict[str, str] | None = None) -> _TableMetadata:
        if self._description is None:
            if not self.spark.catalog.tableExists(self.name):
                self._enter(if_new)
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
            pairs = [(row.col_name, row.data_type) for row in rows]
            columns = dict(takewhile(lambda pair: pair[1], pairs))
            properties = dict(pairs)
            is_parquet = properties.get("Provider", "").lower() == "parquet"
            is_plain_parquet = is_parquet and _LAYOUT_MARKERS.isdisjoint(properties)
            folder = (
                Location(self.spark, properties["Location"])
                if is_plain_parquet
                else None
            )
            options = properties.get("Storage Properties", "").lower()
            self._description = _TableMetadata(
                columns, folder, "recursivefilelookup=true" in options
            )
        return self._description

    def _enter(self, if_new: dict[str, str] | None) -> None:
        """Register the table with the schema of its existing files, falling back to `if_new`."""
        folder = self._location or self._default_folder()
        has_files = folder is not None and folder.holds("*")
        columns = (self._stored_columns(folder) if has_files else None) or if_new
        if columns:
            location_clause = (
                f"LOCATION {literal(str(folder))}"
                if has_files or self._location
                else ""
            )
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {self.name} ({_as_ddl(columns)})
                    USING parquet OPTIONS (recursiveFileLookup true) {location_clause}"""
            )

    def _default_folder(self) -> Location | None:
        catalog = self.spark.catalog
        database = (
            ".".join(map(identifier, self._database)) or catalog.currentDatabase()
        )
        db_uri = catalog.getDatabase(database).locationUri
        return (
            Location(self.spark, unquote(db_uri)) / self._short_name.lower()
            if db_uri
            else None
        )

    def _stored_columns(self, folder: Location) -> dict[str, str] | None:
        reader = self.spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        try:
            return _get_column_types(reader.parquet(folder.literal).schema)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def _refresh(self) -> None:
        self.spark.catalog.refreshTable(self.name)


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: _column_type(field.dataType) for field in schema}


def _as_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{identifier(name)} {dtype}" for name, dtype in columns.items())


def _column_type(data_type: DataType) -> str:
    return "bigint" if isinstance(data_type, IntegralType) else data_type.simpleString()
