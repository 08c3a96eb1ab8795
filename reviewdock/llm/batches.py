"""Helpers for passing text to Python workers in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MAX_CHUNK_BYTES = 1 << 20


def select_id_and_binary_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, casting the text to binary since it may not be valid UTF-8."""
    return docs_df.select(
        col("doc_id").cast("long"), col("text").cast("string").cast("binary")
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode a binary column as UTF-8, mapping nulls to "" and invalid bytes to U+FFFD."""
    return [text.decode(errors="replace") if text else "" for text in texts.to_pylist()]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most `max_bytes` of `text`, not counting each first row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from split_batch_by_cost(batch, sizes, max_bytes)


def split_batch_by_cost(
    batch: pa.RecordBatch, costs: np.ndarray, budget: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch wherever the cumulative row cost crosses a multiple of `budget`."""
    split_indices = (
        np.flatnonzero(np.diff(np.cumsum(costs, dtype=np.int64) // budget)) + 1
    )
    for start, end in pairwise([0, *split_indices, len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def group_values_by_row(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group `values` into one list per row. `row_indices` must be sorted in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
