"""Ingest JSON page reviews with Spark: from files or a stream, into a table or window folders."""

import sys

from pyspark import cloudpickle

from reviewdock.functions.base import ColumnFunction, PythonFunction, python_function
from reviewdock.functions.loading import load_function
from reviewdock.functions.sentiment import Sentiment
from reviewdock.jobs.ingest import Ingest
from reviewdock.jobs.launch import Launch, launch
from reviewdock.operators.windows import Windows
from reviewdock.schema import PAGE_REVIEW, RecordSchema
from reviewdock.sinks.table import Table
from reviewdock.sinks.window_folders import WindowFolders
from reviewdock.sources.subscription import read_subscription
from reviewdock.sources.text_files import read_lines, watch_lines

__all__ = [
    "PAGE_REVIEW",
    "ColumnFunction",
    "Ingest",
    "Launch",
    "PythonFunction",
    "RecordSchema",
    "Sentiment",
    "Table",
    "WindowFolders",
    "Windows",
    "launch",
    "load_function",
    "python_function",
    "read_lines",
    "read_subscription",
    "watch_lines",
]

# Pickle the small amount of executor-side code by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
