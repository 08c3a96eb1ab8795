"""Jobs that reprocess rows from side outputs.

A side output acts as a queue: a single load appends the recovered rows to their destination and
removes their source files. Reruns are therefore idempotent, and rows that arrive during a run are
handled by the next one. Do not run these jobs concurrently on the same side output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.functions import col, expr, struct

from reviewdock.functions.base import RowFunction
from reviewdock.jobs.ingest import Ingest, Sink
from reviewdock.operators.apply import apply_function
from reviewdock.operators.repair import MISSPELLED_KEYS, repair_candidates
from reviewdock.schema import PAGE_REVIEW, RecordSchema
from reviewdock.sinks.load import Load
from reviewdock.sinks.table import Table
from reviewdock.sinks.window_folders import WindowFolders

PARTLY_REPAIRED = "partly_repaired"


def restore_expired(
    sink: WindowFolders,
    function: RowFunction | None = None,
    schema: RecordSchema = PAGE_REVIEW,
) -> None:
    """Move expired rows into their window folders as an additional pane.

    If given, `function` is reapplied to the rows, e.g. to update their processing time.
    """
    expired_table = sink.keep_expired()
    journal = expired_table.recover()
    parts = expired_table.parts()
    if not parts:
        return
    schema_casts = {
        field.name: col(field.name).cast(field.dataType) for field in schema.fields
    }
    expired_df = expired_table.read_parts(parts).withColumns(schema_casts)
    with Load(sink.spark, journal) as load:
        sink.write(apply_function(expired_df, function, schema), load)
        expired_table.retire(parts, load)


def repair_rejects(
    rejects: Table,
    sink: Sink,
    function: RowFunction | None = None,
    schema: RecordSchema = PAGE_REVIEW,
    key_aliases: Mapping[str, str] = MISSPELLED_KEYS,
) -> None:
    """Load the records that `repair_candidates` recovers from rejected input.

    Fully recovered payloads are removed from the side output; all others are preserved byte for
    byte. Partially recovered payloads get the reason `partly_repaired`, and later runs skip them.
    """
    journal = rejects.recover()
    parts = rejects.parts()
    if not parts:
        return
    rejects_df = rejects.read_parts(parts)
    keyed_df = rejects_df.withColumn(
        "_row", struct("_metadata.file_name", "_metadata.row_index")
    )
    pending_df = keyed_df.filter(col("reason") != PARTLY_REPAIRED).drop("reason")
    with Load(rejects.spark, journal) as load:
        candidates_df = load.pin(
            repair_candidates(pending_df, schema, key_aliases).drop("payload")
        )
        Ingest(sink, function=function, schema=schema).write(candidates_df, load)

        repair_status_df = candidates_df.groupBy("_row").agg(
            expr("bool_or(reason IS NULL) AS some_won"),
            expr("bool_and(reason IS NULL) AS all_won"),
        )
        remaining_df = (
            keyed_df.join(repair_status_df, "_row", "left")
            .filter("all_won IS NOT TRUE")
            .withColumn("reason", expr(f"IF(some_won, '{PARTLY_REPAIRED}', reason)"))
        )
        rejects.write(remaining_df.select(*rejects_df.columns), load)
        rejects.retire(parts, load)
