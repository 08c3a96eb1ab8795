"""Base classes for row functions, which map each input record to exactly one output record.

Both kinds receive a dict of the record's fields and return a dict with the same keys. Metadata
columns are never passed to the function.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame


class ColumnFunction:
    """A row function built from Spark expressions. Prefer this kind, as it runs in the JVM.

    Attributes:
        is_repeatable: Whether the function is deterministic, so that recomputing a row after
            executor loss gives the same result.
    """

    is_repeatable = True

    def lookups(
        self, row: dict[str, Column]
    ) -> list[tuple[DataFrame, dict[str, Column]]]:
        """Return lookup tables for `apply`, each with a map of join key columns to values to match.

        Join keys must be unique within each table. The tables are left-joined to the records, and
        their columns are dropped afterwards.
        """
        return []

    def apply(self, row: dict[str, Column]) -> dict[str, Column]:
        return row


class PythonFunction:
    """A row function that runs arbitrary Python on the executors, once per record.

    Attributes:
        is_optional: If true, a task whose `setup` fails logs the error and passes its rows through
            unchanged.
    """

    is_repeatable = False
    is_optional = False

    def setup(self) -> None:
        """Initialise clients, models or other resources. Called once per task, before any rows."""

    def apply(self, row: dict[str, Any]) -> dict[str, Any]:
        return row


RowFunction = ColumnFunction | PythonFunction


def python_function(
    apply: Callable[[dict[str, Any]], dict[str, Any]],
) -> PythonFunction:
    """Wrap a plain function that needs no setup in a `PythonFunction`. Use as a decorator."""
    function = PythonFunction()
    function.apply = apply
    return function


class SchemaViolation(TypeError):
    """Raised when a row function's output does not match the declared schema."""
