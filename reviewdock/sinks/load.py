"""A staged commit protocol that writes a batch to all of its outputs or to none of them.

Spark writes and commits each output to its own hidden staging folder. Once all writes succeed, the
renames that publish those folders, one per table or window, are recorded in a journal and then
executed. A crash before the journal entry is written leaves nothing visible; after that, the next
load with the same journal completes the renames. Replaced data is moved to `_retired` folders,
never deleted.

Separate staging also lets several jobs append to one folder concurrently, whereas Spark's own
appends would share, and clear, a single `_temporary` folder.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import cache, partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reviewdock.concurrency import run_concurrently
from reviewdock.storage import (
    Location,
    ManagedFolder,
    materialize,
    materialise,
    get_root_uri,
    get_shared_folder,
)

log = logging.getLogger(__name__)

Move = tuple[Location, Location]

_MAX_CONCURRENT_RENAMES = 8


class Journal:
    """A write-ahead log with one file per load: its renames and metrics such as row counts."""

    def __init__(self, spark: SparkSession, folder: Location) -> None:
        self._open = cache(partial(Location, spark))
        self._pending = folder / "_journal" / "pending"
        self._done = folder / "_journal"

    def recover(self) -> None:
        """Complete any loads that were interrupted while publishing."""
        for entry_file in self._pending.glob("*.json"):
            entry = json.loads(entry_file.read_text())
            log.warning("Finishing the interrupted load %s", entry_file)
            for step in ("publish", "retire"):
                _move_all(
                    [(self._locate(src), self._locate(dst)) for src, dst in entry[step]]
                )
            _move(entry_file, self._done / entry_file.name)

    def figures(self, name: str) -> dict[str, Any] | None:
        """Return the metrics of the named load, or None if no such load has completed."""
        entry_file = self._done / f"{name}.json"
        return (
            json.loads(entry_file.read_text())["figures"]
            if entry_file.exists()
            else None
        )

    def history(self) -> list[dict[str, Any]]:
        """Return the metrics of all completed loads, oldest first."""
        return [
            json.loads(file.read_text())["figures"]
            for file in self._done.glob("*.json")
        ]

    def commit(
        self,
        name: str,
        publish: list[Move],
        retire: list[Move],
        metrics: dict[str, Any],
    ) -> None:
        entry_file = self._pending / f"{name}.json"
        entry = {"publish": publish, "retire": retire, "figures": metrics}
        entry_file.write_text(json.dumps(entry, default=str))
        _move_all(publish)
        _move_all(retire)
        _move(entry_file, self._done / entry_file.name)

    def _locate(self, uri: str) -> Location:
        """Resolve a URI. A load may span file systems, and each is opened only once."""
        return self._open(get_root_uri(uri)).at(uri)


class Load:
    """A context manager that collects a batch's outputs, then writes and publishes them on exit.

    Attributes:
        name: The load's identifier, which sorts in load order.
        is_micro_batch: Whether the load is part of a stream, whose source limits its size.
        figures: The metrics collected by `measure`, available after the context exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        journal: Journal | None = None,
        batch_name: str | None = None,
    ) -> None:
        """Create a load. `journal` defaults to the one in the first folder passed to `stage_in`."""
        now = datetime.now(timezone.utc)
        self.name = batch_name or f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self.is_micro_batch = batch_name is not None
        self.figures: dict[str, Any] = {}
        self._spark = spark
        self._journal = journal
        self._jobs: list[Callable[[], object]] = []
        self._publish: list[Move] = []
        self._retire: list[Move] = []
        self._afterwards: list[Callable[[], None]] = []
        self._cached: list[DataFrame] = []
        self._stages: list[ManagedFolder] = []

    def __enter__(self) -> Load:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            if error is None:
                self._commit()
        finally:
            for df in self._cached:
                df.unpersist()
            for staging_dir in self._stages:
                staging_dir.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` once for all outputs. Only micro-batches are cached on the executors."""
        if not self.is_micro_batch:
            return self.pin(df)
        if not df.is_cached:
            self._cached.insert(0, df.persist())
            materialize(df.select())
        return df

    def write_and_keep(
        self,
        df: DataFrame,
        write_fn: Callable[[DataFrame, Load], None],
        **aggregates: Column,
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `keep`, but also stage an output and compute `aggregates` in the same pass.

        `write_fn` must read all rows once, without a shuffle: only a job's final stage is
        guaranteed to count each row exactly once. Returns the materialized DataFrame and the
        aggregate values.
        """
        if not self.is_micro_batch:
            df = self.pin(df)
        elif not df.is_cached:
            self._cached.insert(0, df.persist())
        observation = Observation()
        write_fn(
            df.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            ),
            self,
        )
        run_concurrently(self._spark, self._jobs)
        self._jobs.clear()
        return df, observation.get

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to shared storage so that it is never recomputed."""
        self._stages.append(
            ManagedFolder(get_shared_folder(self._spark), "reviewdock_")
        )
        return materialise(df, self._stages[-1].location)

    def stage_in(self, folder: Location) -> Location:
        """Return a new hidden staging folder under `folder` for one output."""
        if (folder / "_spark_metadata").exists():
            raise ValueError(
                f"{folder} belongs to a file stream; readers would miss added files"
            )
        if self._journal is None:
            self._journal = Journal(self._spark, folder)
            self._journal.recover()
        self._stages.append(ManagedFolder(folder, "_staged-"))
        return self._stages[-1].location

    def part_name(self) -> str:
        """Generate a name for a published folder that is unique across jobs."""
        return f"{self.name}_{uuid.uuid4().hex[:12]}"

    def add(self, job: Callable[[], object]) -> None:
        """Schedule `job` to run concurrently with the other jobs by the time the context exits."""
        self._jobs.append(job)

    def publish(self, moves: Iterable[Move]) -> None:
        """Schedule renames that make staged output visible once all writes have succeeded."""
        self._publish.extend(list(moves))

    def retire(self, paths: Iterable[Location]) -> None:
        """Schedule files or folders to move to `_retired` once all new output is published."""
        self._retire.extend((path, _retired(path)) for path in paths)

    def measure(self, df: DataFrame, **aggregates: Column) -> None:
        """Compute metrics on `df` concurrently with the writes, for the log and the journal."""
        metrics_df = df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        self.add(lambda: self.figures.update(metrics_df.collect()[0].asDict()))

    def afterwards(self, callback: Callable[[], None]) -> None:
        self._afterwards.append(callback)

    def _commit(self) -> None:
        run_concurrently(self._spark, self._jobs)
        if missing := [source for source, _ in self._publish if not source.exists()]:
            raise FileNotFoundError(f"staged output is missing: {missing}")
        if self._journal is not None:
            # Skip staging cleanup if publishing fails partway: recovery needs the staged files.
            staging_dirs, self._stages = self._stages, []
            self._journal.commit(self.name, self._publish, self._retire, self.figures)
            self._stages = staging_dirs
        for callback in self._afterwards:
            callback()
        log.info("Load %s finished: %s", self.name, self.figures)


def _retired(path: Location) -> Location:
    return path.parent / "_retired" / path.name


def _move(source: Location, target: Location) -> None:
    """Rename idempotently. A missing source is allowed only if the target exists or was retired."""
    try:
        source.move_to(target)
    except FileNotFoundError:
        if not (target.exists() or _retired(target).exists()):
            raise


def _move_all(moves: list[Move]) -> None:
    folders = {str(target.parent): target.parent for _, target in moves}
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        map_fn = pool.map if len(moves) > _MAX_CONCURRENT_RENAMES else map
        list(map_fn(Location.make_folder, folders.values()))
        list(map_fn(lambda move: _move(*move), moves))
