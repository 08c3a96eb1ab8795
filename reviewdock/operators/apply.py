"""Apply a row function and validate its output against the record schema."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, col, expr, lit, struct, when

from reviewdock.functions.base import (
    ColumnFunction,
    PythonFunction,
    RowFunction,
    SchemaViolation,
)
from reviewdock.functions.sql_text import identifier
from reviewdock.functions.times import EPOCH
from reviewdock.schema import PAGE_REVIEW, RecordSchema

log = logging.getLogger(__name__)

FUNCTION_ERROR = "function_error"

_PYTHON_TYPES = (
    (pa.types.is_integer, int),
    (pa.types.is_floating, float),
    (pa.types.is_boolean, bool),
    (pa.types.is_timestamp, datetime),
)


def apply_function(
    records: DataFrame,
    function: RowFunction | None,
    schema: RecordSchema = PAGE_REVIEW,
    *,
    isolate_errors: bool = False,
) -> DataFrame:
    """Apply `function` to each record, or return `records` unchanged if it is None.

    The function may change values. Returning None, adding or dropping a field, changing a field's
    type, or leaving a required field null raises an error; output is never cast or padded. Columns
    outside the schema and rows that already have a `reason` pass through unchanged.

    Args:
        records: A batch or streaming DataFrame with the schema's fields.
        function: The row function.
        schema: Defines the fields passed to the function and which of them are required.
        isolate_errors: If a Python function raises, keep the original row with `reason` set to
            `function_error` and the message in `error`, rather than failing the job.
    """
    if function is None:
        return records
    if isinstance(function, ColumnFunction):
        return _apply_columns(records, function, schema)
    if not isinstance(function, PythonFunction):
        raise TypeError(f"not a row function: {function!r}")
    if isolate_errors:
        missing = [name for name in ("reason", "error") if name not in records.columns]
        records = records.withColumns(
            {name: lit(None).cast("string") for name in missing}
        )
    runner = _PythonRunner(function, schema.names, schema.required, isolate_errors)
    return records.mapInArrow(runner.run, records.schema.toNullable())


def _apply_columns(
    records: DataFrame, function: ColumnFunction, schema: RecordSchema
) -> DataFrame:
    inputs = {name: col(identifier(name)) for name in schema.names}
    outputs = function.apply(dict(inputs))
    _check_fields(outputs, set(inputs))
    changed = {
        name: value for name, value in outputs.items() if value is not inputs[name]
    }
    if not changed:
        return records
    if not all(isinstance(value, Column) for value in changed.values()):
        raise SchemaViolation("a ColumnFunction must return a Column for every field")

    joined = records
    for table, join_keys in function.lookups(dict(inputs)):
        joined = _join_lookup_table(joined, table, join_keys)
    for field in joined.select(
        *(value.alias(name) for name, value in changed.items())
    ).schema:
        expected = records.schema[field.name].dataType
        if field.dataType != expected:
            raise _type_mismatch_error(
                field.name, expected.simpleString(), field.dataType.simpleString()
            )

    is_rejected = expr("reason IS NOT NULL" if "reason" in records.columns else "false")
    # Wrapping in `when` also makes Spark reject generators, which would change the row count.
    result = joined.withColumns(
        {
            name: when(is_rejected, inputs[name]).otherwise(value)
            for name, value in changed.items()
        }
    ).selectExpr(*map(identifier, records.columns))
    for name in schema.required:
        if name in changed:
            null_check = assert_true(
                is_rejected | inputs[name].isNotNull(), str(_null_field_error(name))
            )
            result = result.where(null_check.isNull())
    return result


def _join_lookup_table(
    records: DataFrame, table: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left-join a lookup table after a key uniqueness check that scans only that table."""
    if not isinstance(join_keys, Mapping) or not join_keys:
        raise SchemaViolation(
            "a lookup must give a value for each key column of its table"
        )
    key_cols = [identifier(name) for name in join_keys]
    counts = (
        table.dropna(subset=key_cols).groupBy(struct(*key_cols).alias("key")).count()
    )
    if duplicate := counts.where(col("count") > 1).first():
        raise SchemaViolation(
            f"a lookup table has {duplicate['count']} rows for {duplicate.key}"
        )
    conditions = [
        col(column) == value for column, value in zip(key_cols, join_keys.values())
    ]
    return records.join(table, conditions, "left")


@dataclass
class _PythonRunner:
    """Applies a Python function to the rows of Arrow batches. Metadata columns stay in Arrow."""

    function: PythonFunction
    names: list[str]
    required: list[str]
    isolate_errors: bool

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            self.function.setup()
        except Exception as error:
            if not self.function.is_optional:
                raise
            log.error(
                "%r could not be set up, so rows pass through: %r", self.function, error
            )
            yield from batches
            return
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            yield pa.RecordBatch.from_pydict(
                columns | self._new_columns(columns, batch.num_rows)
            )

    def _new_columns(
        self, columns: dict[str, pa.Array], n_rows: int
    ) -> dict[str, pa.Array]:
        names, fields = self.names, set(self.names)
        reasons, errors = (
            _to_python(columns[name]) if name in columns else [None] * n_rows
            for name in ("reason", "error")
        )
        rows = []
        for i, values in enumerate(zip(*(_to_python(columns[name]) for name in names))):
            row = dict(zip(names, values))
            if reasons[i] is None:
                try:
                    row = self.function.apply(row)
                except Exception as error:
                    if not self.isolate_errors:
                        raise
                    row = dict(zip(names, values))
                    reasons[i], errors[i] = (
                        FUNCTION_ERROR,
                        f"{type(error).__name__}: {error}",
                    )
                else:
                    self._check(row, fields)
            rows.append(row)

        values = {name: [row[name] for row in rows] for name in names}
        if self.isolate_errors:
            values |= {"reason": reasons, "error": errors}
        return {
            name: _to_arrow(name, values[name], columns[name].type) for name in values
        }

    def _check(self, row: Any, fields: set[str]) -> None:
        _check_fields(row, fields)
        for name in self.required:
            if row[name] is None:
                raise _null_field_error(name)


def _to_python(column: pa.Array) -> list[Any]:
    """Convert to a list, about ten times as fast as `to_pylist`. Timestamps are in UTC."""
    if pa.types.is_timestamp(column.type):
        deltas = column.view(pa.duration("us")).to_numpy(zero_copy_only=False).tolist()
        return [None if delta is None else EPOCH + delta for delta in deltas]
    if pa.types.is_floating(column.type):
        return column.to_pylist()
    return column.to_pandas(integer_object_nulls=True).tolist()


def _to_arrow(name: str, values: list[Any], arrow_type: pa.DataType) -> pa.Array:
    """Convert to an Arrow array, validating types first to prevent silent casts like 7.9 to 7."""
    expected = next(
        (py_type for matches, py_type in _PYTHON_TYPES if matches(arrow_type)), str
    )
    for actual in set(map(type, values)) - {type(None)}:
        if not issubclass(actual, expected) or (actual is bool and expected is int):
            raise _type_mismatch_error(name, expected.__name__, actual.__name__)
    try:
        return pa.array(values, arrow_type)
    except (pa.ArrowInvalid, OverflowError) as error:
        raise SchemaViolation(
            f"the row function's {name} does not fit {arrow_type}"
        ) from error


def _check_fields(row: Any, fields: set[str]) -> None:
    if not isinstance(row, (dict, Mapping)):
        raise SchemaViolation(
            f"the row function returned {type(row).__name__}, not a record"
        )
    if row.keys() != fields:
        added = sorted(row.keys() - fields)
        dropped = sorted(fields - row.keys())
        raise SchemaViolation(f"the row function added {added} and dropped {dropped}")


def _type_mismatch_error(name: str, expected: str, actual: str) -> SchemaViolation:
    return SchemaViolation(
        f"the row function retyped {name} from {expected} to {actual}"
    )


def _null_field_error(name: str) -> SchemaViolation:
    return SchemaViolation(f"the row function left the required field {name} null")
