"""Helpers for building small test inputs. All URLs and messages in these tests are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewdock.schema import DELIVERY_SCHEMA
from reviewdock.storage import Location

START = datetime(2024, 1, 31, tzinfo=timezone.utc)
STORED_SCHEMA = (
    "url STRING, page_score BIGINT, sentiment STRING, processing_time TIMESTAMP"
)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def review(url: str = "a", score: int = 6) -> str:
    return json.dumps({"url": url, "page_score": score})


def make_delivery(
    message_id: int,
    sent: float = 0,
    payload: str | None = review(),
    *,
    received: float | None = None,
    watermark: float | None = None,
    publisher: int | None = 1,
) -> dict:
    """Build a delivery record. Times are given as offsets in seconds from `START`."""
    return {
        "message_id": message_id,
        "event_time": at(sent),
        "payload": payload,
        "publisher_id": publisher,
        "delivery_time": at(sent if received is None else received),
        "source_watermark": None if watermark is None else at(watermark),
    }


def make_deliveries_table(deliveries: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(deliveries), to_arrow_schema(DELIVERY_SCHEMA))


def publish(topic_dir: Path, deliveries: Iterable[dict]) -> None:
    """Atomically add a Parquet file of deliveries to a topic directory."""
    topic_dir.mkdir(exist_ok=True)
    pq.write_table(make_deliveries_table(deliveries), topic_dir / ".draft")
    (topic_dir / ".draft").rename(topic_dir / f"{uuid.uuid4().hex}.parquet")


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_payloads_df(spark: SparkSession, *payloads: str | None) -> DataFrame:
    """Build a raw input DataFrame from the payloads, with line numbers starting at 1."""
    return make_df(spark, enumerate(payloads, 1), "line_no BIGINT, payload STRING")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_data_files(directory: Path) -> dict[Path, bytes]:
    """Return the contents of all non-hidden files under `directory`, keyed by path."""
    return {
        path: path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
        and not any(part[0] in "_." for part in path.relative_to(directory).parts)
    }


@contextmanager
def crashing(after_renames: int) -> Iterator[None]:
    """Inject a file system failure after `after_renames` renames and expect the block to raise.

    The first rename in a load writes its marker file.
    """
    original_move_to = Location.move_to
    rename_counter = count()

    def rename_or_crash(source: Location, target: Location) -> None:
        if next(rename_counter) >= after_renames:
            raise OSError("the file system is gone")
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "move_to", rename_or_crash)
        with pytest.raises(Exception, match="the file system is gone"):
            yield


class CacheEvictingSink:
    """A sink that simulates executor loss by evicting all cached blocks before the writes start."""

    metadata = ()

    def create(self, schema: StructType) -> None:
        """Accept any schema, since this sink stores nothing."""

    def write(self, df: DataFrame, load: object) -> None:
        jsc = df.sparkSession.sparkContext._jsc
        for rdd_id in jsc.getPersistentRDDs():
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    plans = []
    first_id = get_latest_execution_id() + 1
    yield plans
    executions = map(
        status_store.execution, range(first_id, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
