"""Upserts on plain Parquet, without rewriting the whole table for every batch.

Each merge writes one part, named for the range of merges it covers. The newest parts are compacted
into it as long as each covers no more merges than it does. After n merges there are at most
log2(n) + 1 parts, and no row has been rewritten more times than that. Parts are merged on read.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewdock.functions.sql_text import identifier
from reviewdock.functions.times import HOUR
from reviewdock.sinks.load import Load
from reviewdock.storage import DATA_FILE_GLOB, Location, ManagedFolder


class _Part(NamedTuple):
    first: int
    last: int
    folder: Location


class KeyedTable:
    """A table with one row per key. Supports upserts from one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Location,
        combine: Callable[[DataFrame], DataFrame],
        *,
        single_part: bool = False,
        keep_outdated: timedelta = HOUR,
    ) -> None:
        """
        Args:
            spark: The Spark session.
            folder: Directory containing the parts.
            combine: Aggregates rows to one per key, preserving their columns. Must be commutative
                and associative, like a sum or a maximum.
            single_part: Rewrite the whole table on every merge. Suits tables of bounded size.
            keep_outdated: How long a part superseded by compaction is retained for its readers.
        """
        self.spark = spark
        self.folder = Location(spark, folder)
        self.combine = combine
        self.single_part = single_part
        self.keep_outdated = keep_outdated
        self._schema: StructType | None = None
        self._written: dict[str, ManagedFolder] = {}

    def exists(self) -> bool:
        return bool(self._parts())

    def merge(self, df: DataFrame, load: Load) -> None:
        """Upsert `df` into the table as part of `load`."""
        parts = self._parts()
        self._clear_outdated(parts, load)
        parts = _get_active_parts(parts)
        first = last = parts[-1].last + 1 if parts else 0
        to_compact = []
        while parts and (
            self.single_part or parts[-1].last - parts[-1].first <= last - first
        ):
            to_compact.append(parts.pop())
            first = to_compact[-1].first

        merged_df = self.combine(
            df.unionByName(self._read(to_compact)) if to_compact else df
        )
        self._schema = merged_df.schema
        part = ManagedFolder(self.folder, f"{first:010d}-{last:010d}-")
        self._written[part.location.name] = part
        staging_dir = load.stage_in(self.folder)
        load.add(lambda: merged_df.write.parquet(str(staging_dir)))
        load.publish([(staging_dir, part.location)])

    def read(self) -> DataFrame:
        """Return a snapshot as of the last completed merge, readable for `keep_outdated`."""
        parts = _get_active_parts(self._parts())
        if not parts:
            raise FileNotFoundError(f"nothing has been merged into {self.folder}")
        return self._read(parts) if len(parts) == 1 else self.combine(self._read(parts))

    def parts_in_sql(self) -> str:
        """Return the active parts, not yet combined, as a relation for a view's `FROM` clause."""
        names = ",".join(part.folder.name for part in _get_active_parts(self._parts()))
        return f"parquet.{identifier(f'{self.folder.literal}/{{{names}}}')}"

    def _read(self, parts: list[_Part]) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*(part.folder.literal for part in parts))

    def _parts(self) -> list[_Part]:
        """List all parts, oldest first."""
        parts = [
            _Part(*map(int, folder.name.split("-")[:2]), folder)
            for folder in self.folder.glob(DATA_FILE_GLOB)
        ]
        return sorted(parts, key=lambda part: part.last)

    def _clear_outdated(self, parts: list[_Part], load: Load) -> None:
        """Delete superseded parts past retention, retiring those from earlier runs via `load`."""
        cutoff = datetime.now(timezone.utc) - self.keep_outdated
        old_parts = list(
            takewhile(lambda part: part.folder.modified_at() <= cutoff, parts)
        )
        for part in set(old_parts) - set(_get_active_parts(old_parts)):
            if part.folder.name in self._written:
                self._written.pop(part.folder.name).remove()
            else:
                load.retire([part.folder])


def _get_active_parts(parts: list[_Part]) -> list[_Part]:
    """Return the parts that have not been compacted into a later part, oldest first."""
    active_parts: list[_Part] = []
    for part in reversed(parts):
        if not active_parts or part.last < active_parts[0].first:
            active_parts.insert(0, part)
    return active_parts
