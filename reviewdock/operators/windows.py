"""Tumbling event-time windows and late-data detection."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from reviewdock.functions.times import EPOCH, MINUTE, floor_time, shift_time


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned tumbling windows with an inclusive start and exclusive end.

    Each row is checked against its own `source_watermark`. The check is stateless, needs no
    shuffle, and gives the same result regardless of micro-batch boundaries or replays.

    Attributes:
        size: The window duration.
        lateness: Allowed lateness after the window ends; None for no limit.
        time_column: The timestamp column used to assign rows to windows.
    """

    size: timedelta = MINUTE
    lateness: timedelta | None = MINUTE
    time_column: str = "event_time"

    def __post_init__(self) -> None:
        if self.size <= timedelta(0) or (self.lateness or timedelta(0)) < timedelta(0):
            raise ValueError(f"size must be positive and lateness not negative: {self}")

    def time(self, df: DataFrame) -> Column:
        """Return the row's timestamp, or the epoch if it is null or absent (as for file input)."""
        if self.time_column == "event_time" and "event_time" not in df.columns:
            return lit(EPOCH)
        return coalesce(self.time_column, lit(EPOCH))

    def start(self, df: DataFrame) -> Column:
        return floor_time(self.time(df), self.size)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `window_start` and `window_end`. Unlike `F.window`, this never drops rows."""
        start = self.start(df)
        return df.withColumns(
            {"window_start": start, "window_end": shift_time(start, self.size)}
        )

    def can_expire(self, df: DataFrame) -> bool:
        return self.lateness is not None and "source_watermark" in df.columns

    def is_late(self, df: DataFrame) -> Column:
        """Return whether the watermark had reached the window end when the row arrived."""
        return self._watermark_reached(df, self.size)

    def is_expired(self, df: DataFrame) -> Column:
        """Return whether the window's allowed lateness had elapsed when the row arrived."""
        if not self.can_expire(df):
            return lit(False)
        return self._watermark_reached(df, self.size + self.lateness)

    def _watermark_reached(self, df: DataFrame, offset: timedelta) -> Column:
        reached = col("source_watermark") >= shift_time(self.start(df), offset)
        return coalesce(reached, lit(False))
