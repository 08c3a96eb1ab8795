"""Ingestion job that parses, validates, transforms and writes records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reviewdock.functions.base import ColumnFunction, RowFunction
from reviewdock.functions.sql_text import identifier
from reviewdock.operators.apply import FUNCTION_ERROR, apply_function
from reviewdock.operators.parse import parse_records, require_valid
from reviewdock.schema import PAGE_REVIEW, RecordSchema
from reviewdock.sinks.carried_rows import (
    PACKED_ROW_COLUMN,
    can_pack,
    pack_row,
    unpack_rows,
)
from reviewdock.sinks.load import Load
from reviewdock.sinks.table import Table
from reviewdock.sinks.window_folders import WindowFolders
from reviewdock.storage import Location
from reviewdock.streaming.runner import configure_stream_writer


class Sink(Protocol):
    """A destination for records."""

    metadata: Sequence[str]
    """Metadata columns to write alongside the record fields, if the source provides them."""

    def create(self, schema: StructType) -> None:
        """Initialise the sink for `schema`, raising an error if the schema is incompatible."""

    def write(self, rows: DataFrame, load: Load) -> None:
        """Append `rows` as part of `load`."""

    def write_carrying(self, rows: DataFrame, load: Load) -> DataFrame | None:
        """Eagerly stage rows whose `PACKED_ROW_COLUMN` is null and return the rest in packed form.

        Write metrics count both kinds of row. Sinks that do not support this write nothing and
        return None.
        """


class Ingest:
    """Ingestion job that produces the same rows in batch and streaming mode.

    The input is read and parsed once regardless of the number of outputs, and table writes need no
    shuffle. A batch with a single sink uses one write, split by outcome, and is never cached.
    """

    def __init__(
        self,
        *sinks: Sink,
        function: RowFunction | None = None,
        schema: RecordSchema = PAGE_REVIEW,
        rejects: Table | None = None,
        errors: Table | None = None,
        read_derived: bool = False,
    ) -> None:
        """
        Args:
            sinks: Destinations that each receive every valid record.
            function: Row function to apply, or None to pass records through unchanged.
            schema: Record schema.
            rejects: Side output for invalid input, with its metadata, `payload` and `reason`.
                If omitted, invalid input fails the load and nothing is published.
            errors: Side output for records on which a `PythonFunction` raises, with the message
                in `error`. If omitted, such an error fails the load.
            read_derived: Also read derived fields from the input, e.g. to reload earlier output.
        """
        if not sinks:
            raise ValueError("a job needs at least one sink")
        if errors is not None and isinstance(function, ColumnFunction):
            raise ValueError(
                "only the errors of a PythonFunction can be told apart by row"
            )
        self.sinks = sinks
        self.function = function
        self.schema = schema
        self.rejects = rejects
        self.errors = None if function is None else errors
        self.read_derived = read_derived
        self._expiring = [
            sink
            for sink in sinks
            if isinstance(sink, WindowFolders) and sink.windows.lateness is not None
        ]

    def run(self, raw_df: DataFrame) -> dict[str, Any]:
        """Load a batch of `payload` rows, block until it is published, and return its metrics."""
        with Load(raw_df.sparkSession) as load:
            self.write(self._parse(raw_df), load)
        return load.figures

    def start(
        self,
        raw_df: DataFrame,
        checkpoint: str | Location,
        trigger_interval: timedelta | None = None,
        *,
        derive_watermark: bool = False,
    ) -> StreamingQuery:
        """Start loading a stream of `payload` rows.

        See `configure_stream_writer` for the checkpoint and trigger arguments. Outputs are created
        or validated immediately, before the first message arrives.

        If `derive_watermark` is set or the source has no watermark, the watermark is the maximum
        event time of valid records in earlier batches, with each event time capped at its delivery
        time. Expiry then depends on micro-batch boundaries, so expired rows are always retained.
        See `WindowFolders.keep_expired`.
        """
        needs_watermark = derive_watermark or "source_watermark" not in raw_df.columns
        time_columns, watermark_from = [], None
        if self._expiring and needs_watermark and "event_time" in raw_df.columns:
            raw_df = raw_df.withColumn("source_watermark", lit(None).cast("timestamp"))
            time_columns = [
                name
                for name in ("event_time", "delivery_time")
                if name in raw_df.columns
            ]
            is_valid_event = isnull("reason") & isnotnull("event_time")
            watermark_from = when(is_valid_event, array_min(array(*time_columns)))
            for sink in self._expiring:
                sink.keep_expired()
        rows = self._transform(self._parse(raw_df), time_columns)
        for output, _, names in self._outputs(rows.columns):
            output.create(StructType([rows.schema[name] for name in names]))
        return configure_stream_writer(
            rows,
            self._distribute,
            checkpoint,
            trigger_interval,
            watermark_from=watermark_from,
        )

    def write(self, parsed_df: DataFrame, load: Load) -> None:
        """Write `parse_records` output to `load`, dropping invalid rows if `rejects` is unset."""
        self._distribute(self._transform(parsed_df), load)

    def _parse(self, raw_df: DataFrame) -> DataFrame:
        parsed_df = parse_records(raw_df, self.schema, read_derived=self.read_derived)
        return parsed_df if self.rejects is not None else require_valid(parsed_df)

    def _transform(
        self, parsed_df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Apply the row function, then null out unused columns (notably `payload`) in valid rows."""
        isolate_errors = self.errors is not None
        rows = apply_function(
            parsed_df, self.function, self.schema, isolate_errors=isolate_errors
        )
        required_columns = {"reason", *self.schema.names, *extra_columns}
        required_columns.update(*(sink.metadata for sink in self.sinks))
        return rows.withColumns(
            {
                name: expr(f"IF(reason IS NULL, NULL, {identifier(name)})")
                for name in rows.columns
                if name not in required_columns
            }
        )

    def _distribute(self, rows: DataFrame, load: Load) -> None:
        outputs = list(self._outputs(rows.columns))
        has_side_outputs = len(outputs) > len(self.sinks)
        metric_exprs = {"received": count("*"), "set_aside": count("reason")}
        side_output_df = (
            self._write_in_one_pass(rows, load) if has_side_outputs else None
        )
        if side_output_df is not None:
            rows, outputs = side_output_df, outputs[1:]
        elif self._can_start_with_rejects(load):
            write_rejects = partial(_write_filtered_rows, *outputs.pop())
            rows, metrics = load.write_and_keep(rows, write_rejects, **metric_exprs)
            load.figures.update(metrics)
        else:
            rows = self._computed_once(rows, load)
            if has_side_outputs:
                load.measure(rows, **metric_exprs)
        for output, condition, names in outputs:
            _write_filtered_rows(output, condition, names, rows, load)

    def _can_start_with_rejects(self, load: Load) -> bool:
        """Return whether writing the rejects can also cache and count the micro-batch."""
        if not load.is_micro_batch or self.rejects is None or self._must_pin:
            return False
        return self.rejects.stages_in_one_pass

    def _write_in_one_pass(self, rows: DataFrame, load: Load) -> DataFrame | None:
        """Write a single-sink batch and return its side-output rows, or None if unsupported."""
        if load.is_micro_batch or len(self.sinks) > 1 or not can_pack(rows.schema):
            return None
        sink, sink_condition, names = next(self._outputs(rows.columns))
        packed_col = when(~expr(sink_condition), pack_row(rows.schema)).alias(
            PACKED_ROW_COLUMN
        )
        packed_df = sink.write_carrying(
            rows.select(*map(identifier, names), packed_col), load
        )
        return None if packed_df is None else unpack_rows(packed_df, rows.schema)

    def _outputs(self, columns: list[str]) -> Iterator[tuple[Sink, str, list[str]]]:
        """Yield (sink, filter condition, column names) for each output, with rejects last."""
        fields = self.schema.names
        for sink in self.sinks:
            metadata = [
                name for name in sink.metadata if name in columns and name not in fields
            ]
            yield sink, "reason IS NULL", metadata + fields
        if self.errors is not None:
            output_columns = [
                name for name in columns if name not in ("payload", "reason")
            ]
            yield self.errors, f"reason = '{FUNCTION_ERROR}'", output_columns
        if self.rejects is not None:
            output_columns = [
                name for name in columns if name not in (*fields, "error")
            ]
            yield self.rejects, f"reason != '{FUNCTION_ERROR}'", output_columns

    def _computed_once(self, rows: DataFrame, load: Load) -> DataFrame:
        """Cache or materialise `rows` if more than one Spark job will read them."""
        if self._must_pin:
            return load.pin(rows)
        counts_expired = self._expiring and "source_watermark" in rows.columns
        if self._shares_records or counts_expired or self.rejects is not None:
            return load.keep(rows)
        return rows

    @property
    def _shares_records(self) -> bool:
        return self.errors is not None or len(self.sinks) > 1

    @property
    def _must_pin(self) -> bool:
        """Whether rows must be materialised to keep the outputs consistent.

        Non-deterministic user code may fail on one attempt and succeed on the next.
        """
        is_deterministic = self.function is None or self.function.is_repeatable
        return self._shares_records and not is_deterministic


def _write_filtered_rows(
    sink: Sink, condition: str, names: list[str], rows: DataFrame, load: Load
) -> None:
    sink.write(rows.filter(condition).selectExpr(*map(identifier, names)), load)
