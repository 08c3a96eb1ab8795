"""Built-in row function that labels a review by its score and adds a processing timestamp."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from reviewdock.functions.base import ColumnFunction
from reviewdock.schema import HIGHEST_SCORE, LOWEST_SCORE

# Scores above the threshold are positive and all others are negative; there is no neutral label.
THRESHOLD = 5
POSITIVE = "positive"
NEGATIVE = "negative"


def is_positive(score: Column | None = None, threshold: int = THRESHOLD) -> Column:
    """Check whether `score` (the `page_score` column by default) exceeds the threshold."""
    return (col("page_score") if score is None else score) > threshold


def is_score_in_range() -> Column:
    """Check whether `page_score` is in the valid range. Averages exclude out-of-range scores."""
    return col("page_score").between(LOWEST_SCORE, HIGHEST_SCORE)


def sentiment_label(positive: Column) -> Column:
    """Map a boolean column to a positive or negative label, preserving nulls."""
    return when(positive, POSITIVE).when(~positive, NEGATIVE)


@dataclass(frozen=True)
class Sentiment(ColumnFunction):
    """Sets `sentiment` from `page_score`, and `processing_time` from the clock.

    Attributes:
        threshold: The highest score that is labelled negative.
        clock: A fixed timestamp for reproducible runs. If unset, the current time is evaluated once
            per load or micro-batch. Both are truncated to milliseconds.
        clock_per_row: Read the executor's system clock for each row instead of once per batch.
    """

    threshold: int = THRESHOLD
    clock: datetime | None = None
    clock_per_row: bool = False

    @property
    def is_repeatable(self) -> bool:
        return not self.clock_per_row

    def apply(self, row: dict[str, Column]) -> dict[str, Column]:
        return {
            **row,
            "sentiment": sentiment_label(
                is_positive(row["page_score"], self.threshold)
            ),
            "processing_time": timestamp_millis(self._milliseconds()),
        }

    def _milliseconds(self) -> Column:
        if self.clock is not None:
            return unix_millis(lit(self.clock))
        if self.clock_per_row:
            return expr("bigint(java_method('java.lang.System', 'currentTimeMillis'))")
        return unix_millis(current_timestamp())
