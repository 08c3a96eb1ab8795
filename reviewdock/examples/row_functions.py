"""Example `ColumnFunction` and `PythonFunction` implementations to use as templates."""

from __future__ import annotations

import re
from datetime import datetime, timezone
from pathlib import Path

from pyspark import SparkFiles, TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.functions import greatest, least, lit, when

from reviewdock import ColumnFunction, PythonFunction, python_function


class ThreeWaySentiment(ColumnFunction):
    """Labels scores below 4 as negative, 4 to 6 as neutral, and the rest as positive."""

    def apply(self, row):
        score = row["page_score"]
        label = (
            when(score < 4, "negative")
            .when(score <= 6, "neutral")
            .otherwise("positive")
        )
        return {**row, "sentiment": label}


class LimitToScale(ColumnFunction):
    """Clamps `page_score` to the range 0 to 10."""

    def apply(self, row):
        return {
            **row,
            "page_score": greatest(lit(0), least(row["page_score"], lit(10))),
        }


class StripUrl(PythonFunction):
    """Removes a URL's query string and fragment, then trims surrounding spaces."""

    def setup(self):
        self.tail = re.compile(r"[?#].*", re.DOTALL)

    def apply(self, row):
        if row["url"] is not None:
            row["url"] = self.tail.sub("", row["url"]).strip(" ")
        return row


class FlagListedPages(PythonFunction):
    """Flags pages listed in a file distributed with `--files`. Setup fails if it is missing."""

    def setup(self):
        flagged_pages_path = Path(SparkFiles.get("flagged-pages.txt"))
        self.listed = set(flagged_pages_path.read_text(encoding="utf-8").splitlines())

    def apply(self, row):
        return {**row, "sentiment": "flagged"} if row["url"] in self.listed else row


class TaskSentiment(PythonFunction):
    """Labels rows using a task-local threshold and timestamps each with the executor's clock.

    Setup must run on an executor, because `TaskContext` is only available inside a task.
    """

    def setup(self):
        self.threshold = int(
            TaskContext.get().getLocalProperty("reviews.threshold") or 5
        )

    def apply(self, row):
        label = "positive" if row["page_score"] > self.threshold else "negative"
        now = datetime.now(timezone.utc)
        processing_time = now.replace(microsecond=now.microsecond // 1000 * 1000)
        return {**row, "sentiment": label, "processing_time": processing_time}


class SessionSentiment(TaskSentiment):
    """Shows a common mistake: `setup` uses the SparkSession, which exists only on the driver."""

    def setup(self):
        self.threshold = int(SparkSession.active().conf.get("reviews.threshold", "5"))


@python_function
def label_or_refuse(row):
    """Label a review, raising `ValueError` if its URL is empty or its score is out of range."""
    if not row["url"]:
        raise ValueError("the url is empty")
    if not 0 <= row["page_score"] <= 10:
        raise ValueError(f"the score {row['page_score']} is off the scale")
    return {**row, "sentiment": "positive" if row["page_score"] > 5 else "negative"}
