"""Text column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def words_of(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate it for each array element in any lambda that references it.
    """
    return transform(array(value), lambda x: func(x))[0]


def total(values: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def assign_fold(id_column: str, n_folds: int) -> Column:
    """Assign each id to one of `n_folds` folds by CRC32, so other tools can reproduce the split."""
    return crc32(col(id_column).cast("string").cast("binary")) % n_folds
