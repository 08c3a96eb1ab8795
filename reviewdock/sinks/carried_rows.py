"""Serialise side output rows as text into a dedicated partition of another output's write.

A Spark write has a single schema and format. Packing the few side output rows into it avoids both
a second pass over the input and caching it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from reviewdock.functions.sql_text import identifier
from reviewdock.sinks.load import Load

# Column holding a packed side output row. It is null for main output rows.
PACKED_ROW_COLUMN = "_carried"

_NULL_MARKER = "-"
_LOSSLESS_STRING_TYPES = (StringType, NumericType, BooleanType, DateType, TimestampType)


def can_pack(schema: StructType) -> bool:
    return all(isinstance(field.dataType, _LOSSLESS_STRING_TYPES) for field in schema)


def pack_row(schema: StructType) -> Column:
    """Encode a row as comma-separated hex fields, preserving even invalid UTF-8 byte for byte."""

    def encode_field(field: StructField) -> str:
        expr = identifier(field.name)
        if isinstance(field.dataType, TimestampType):
            expr = f"unix_micros({expr})"
        return f"coalesce(hex(string({expr})), '{_NULL_MARKER}')"

    return F.expr(f"concat_ws(',', {', '.join(map(encode_field, schema))})")


def unpack_rows(packed_df: DataFrame, schema: StructType) -> DataFrame:
    """Decode a single-column DataFrame of `pack_row` output into rows with the given schema."""

    def decode_field(index: int, field: StructField) -> str:
        expr = f"string(unhex(nullif(fields[{index}], '{_NULL_MARKER}')))"
        if isinstance(field.dataType, TimestampType):
            expr = f"timestamp_micros(bigint({expr}))"
        return f"CAST({expr} AS {field.dataType.simpleString()}) AS {identifier(field.name)}"

    fields_df = packed_df.toDF("line").selectExpr("split(line, ',') AS fields")
    return fields_df.selectExpr(
        *(decode_field(index, field) for index, field in enumerate(schema))
    )


@contextmanager
def counting(df: DataFrame, load: Load) -> Iterator[DataFrame]:
    """Record total and packed row counts on `load` when the block writes the yielded DataFrame.

    Use after the last shuffle: only the final stage is guaranteed to count each row exactly once.
    """
    observation = Observation()
    yield df.observe(
        observation,
        count("*").alias("received"),
        count(PACKED_ROW_COLUMN).alias("set_aside"),
    )
    load.figures.update(observation.get)
