"""A table sink that deduplicates messages regardless of how often or late they are redelivered."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    count,
    explode,
    expr,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from reviewdock.functions.sql_text import identifier
from reviewdock.sinks.load import Load
from reviewdock.sinks.table import Table
from reviewdock.storage import Location

_NUM_BUCKETS = 1 << 16

# ID range width per index level, as a multiple of `ids_per_range`. Each level has its own buckets.
_WIDTHS = (1, 4, 16, 64, 256)

# A load writes one file per bucket it touches. Above this many buckets, it tries wider ranges.
_FEW_BUCKETS_THRESHOLD = 100


class MessageDeduplicator(Table):
    """Stores the first delivery of each `message_id`, along with its ID and timestamps.

    Streaming state would have to evict IDs or grow without bound, so stored IDs are indexed in the
    table's `_message_ids` subfolder. Each ID range hashes to one of 65,536 buckets (the `shelf`
    partition column), and a batch reads only the buckets for its own IDs: a late ID adds one
    bucket, however far it is from the rest. Set `ids_per_range` to at least 1% of the typical batch
    size. Use one writer per table.

    Sparse IDs would create small files in many buckets, so such batches are indexed with wider
    ranges, until the average file holds about `ids_per_range` IDs.
    """

    stages_in_one_pass = False

    def __init__(
        self, spark: SparkSession, name: str, ids_per_range: int = 1 << 14
    ) -> None:
        super().__init__(
            spark, name, keep=("message_id", "event_time", "delivery_time")
        )
        self._ids_per_range = ids_per_range

    def write(self, df: DataFrame, load: Load) -> None:
        self.create(df.schema)
        # Stage first: this completes any interrupted load, whose IDs the lookup below must see.
        staging_dir = load.stage_in(self.folder)
        is_indexed = self._shelves.exists()
        if not is_indexed and self._shelves.parent.holds("*"):
            raise ValueError(
                f"the ids of {self.name} were shelved with another ids_per_range"
            )
        existing_ids = (
            self.stored_ids_near(df) if is_indexed else self.read().select("message_id")
        )

        row_struct = struct(*map(identifier, df.columns))
        deduped_df = df.groupBy("message_id").agg(
            min_by(row_struct, "delivery_time").alias("row")
        )
        new_df = deduped_df.join(existing_ids, "message_id", "left_anti").select(
            "row.*"
        )
        # Approximate counts suffice: they only pick the level, and lookups search every level.
        range_aggs = {
            str(width): approx_count_distinct(self._range(width), 0.15)
            for width in _WIDTHS
        }
        new_df, counts = load.write_and_keep(
            new_df, super().write, ids=count("*"), **range_aggs
        )
        level = self._level_for(counts["ids"], [counts[name] for name in range_aggs])
        new_ids = new_df.select("message_id")
        bucket = self._shelf(level).alias("shelf")

        def write_index() -> None:
            index_df = (new_ids if is_indexed else new_ids.union(existing_ids)).select(
                "message_id", bucket
            )
            index_df.hint("rebalance", "shelf").write.partitionBy("shelf").parquet(
                str(staging_dir)
            )
            part_name = load.part_name()
            load.publish(
                (path, self._shelves / path.name / part_name)
                for path in staging_dir.glob("shelf=*")
            )

        load.add(write_index)

    def write_carrying(self, df: DataFrame, load: Load) -> None:
        """Do nothing: deduplication merges rows, so this write cannot include side output rows."""

    def stored_ids_near(self, ids_df: DataFrame) -> DataFrame:
        """Return the stored IDs in the buckets that the given `message_id` values hash to."""
        bucket_dirs = {
            int(path.name.partition("=")[2]): path
            for path in self._shelves.glob("shelf=*")
        }
        levels = {bucket // _NUM_BUCKETS for bucket in bucket_dirs}
        target_buckets = (
            ids_df.select(explode(array(*map(self._shelf, levels))))
            .distinct()
            .collect()
        )
        paths = [
            bucket_dirs[bucket].literal
            for (bucket,) in target_buckets
            if bucket in bucket_dirs
        ]
        reader = ids_df.sparkSession.read.schema("message_id BIGINT")
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _level_for(self, num_ids: int, range_counts: list[int]) -> int:
        """Choose a load's index level from its ID count and distinct range count at each width."""
        for level, (num_files, next_num_files) in enumerate(pairwise(range_counts)):
            is_worth_widening = (
                num_files > _FEW_BUCKETS_THRESHOLD and next_num_files <= num_files / 2
            )
            if not is_worth_widening or num_ids > next_num_files * self._ids_per_range:
                return level
        return len(range_counts) - 1

    def _range(self, width: int) -> Column:
        return expr(f"message_id DIV {self._ids_per_range} DIV {width}")

    def _shelf(self, level: int) -> Column:
        return level * _NUM_BUCKETS + pmod(
            xxhash64(self._range(_WIDTHS[level])), _NUM_BUCKETS
        )

    @property
    def _shelves(self) -> Location:
        return self.folder / "_message_ids" / str(self._ids_per_range)
