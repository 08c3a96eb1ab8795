"""Base class for jobs that maintain incremental aggregates over a stream."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from reviewdock.functions.sql_text import identifier
from reviewdock.sinks.keyed_table import KeyedTable
from reviewdock.sinks.load import Load
from reviewdock.storage import Location
from reviewdock.streaming.runner import configure_stream_writer


class RunningSummary(ABC):
    """A running aggregate of all deliveries, into which each micro-batch is merged exactly once.

    The summary is stored in a table rather than in Spark's state store, so it scales with the
    number of pages and accepts arbitrarily late data. Merging is a regular aggregation, so rows for
    a hot key are partially aggregated in each task before the shuffle.

    Attributes:
        keys: The grouping columns that uniquely identify a summary row.
        measures: Maps each remaining column to the SQL aggregate that merges it.
        is_bounded: Whether the summary has a fixed size and is therefore rewritten by every batch.
    """

    keys: tuple[str, ...]
    measures: Mapping[str, str]
    is_bounded = False

    def __init__(
        self, spark: SparkSession, folder: str | Location, view: str | None = None
    ) -> None:
        """
        Args:
            spark: The Spark session.
            folder: Stores the summary table and the streaming checkpoint. Reuse it to resume.
            view: Optional name of a catalog view that exposes the summary, with one row per key,
                as of the last completed micro-batch.
        """
        root = Location(spark, folder)
        self.checkpoint = root / "progress"
        self.table = KeyedTable(
            spark, root / "summary", self.combine, single_part=self.is_bounded
        )
        self.view = view

    @abstractmethod
    def summarise(self, deliveries: DataFrame) -> DataFrame:
        """Transform deliveries into update rows with the summary's schema."""

    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate summary rows to one row per key, as described in `KeyedTable`."""
        return df.groupBy(*self.keys).agg(*map(expr, self._aggregates()))

    def report(self, summary: DataFrame) -> DataFrame:
        """Build the user-facing report from the stored summary."""
        return summary

    def merge(self, updates: DataFrame, load: Load) -> None:
        """Merge rows from `summarise` into the summary table as part of `load`."""
        self.table.merge(updates, load)
        load.afterwards(self._renew_view)

    def start(
        self, deliveries: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start merging a delivery stream. See `configure_stream_writer` for `trigger_interval`."""
        updates = self.summarise(deliveries)
        return configure_stream_writer(
            updates,
            self.merge,
            self.checkpoint,
            trigger_interval,
            on_replay=self._renew_view,
        )

    def read(self) -> DataFrame:
        """Return the report as of the last completed micro-batch. Safe while the stream runs."""
        return self.report(self.table.read())

    def _aggregates(self) -> list[str]:
        return [f"{aggregate} AS {name}" for name, aggregate in self.measures.items()]

    def _renew_view(self) -> None:
        if self.view is not None:
            name = ".".join(map(identifier, self.view.split(".")))
            keys = ", ".join(self.keys)
            self.table.spark.sql(
                f"""CREATE OR REPLACE VIEW {name} AS SELECT {keys}, {", ".join(self._aggregates())}
                    FROM {self.table.parts_in_sql()} GROUP BY {keys}"""
            )


def build_merge_measures(aggregate: str, *columns: str) -> dict[str, str]:
    """Build measures that merge each column with the same SQL aggregate, such as `sum`."""
    return {column: f"{aggregate}({column})" for column in columns}
