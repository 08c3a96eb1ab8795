"""Schemas for records and their delivery metadata."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One delivery of a message. `event_time` is the publish time; `source_watermark` is the source's
# estimate of the event time up to which all messages had been delivered.
DELIVERY_SCHEMA = (
    StructType()
    .add("message_id", LongType())
    .add("event_time", TimestampType())
    .add("payload", StringType())
    .add("publisher_id", LongType())
    .add("delivery_time", TimestampType())
    .add("source_watermark", TimestampType())
)


@dataclass(frozen=True)
class RecordSchema:
    """Single source of truth for a record's parsing, validation and table columns.

    Attributes:
        parsed: Fields parsed from the JSON payload. Non-nullable fields are required.
        derived: Fields initialised to null regardless of the payload, for a row function to set.
        reasons: Overrides for the rejection reasons `missing_<field>` and `bad_<field>`.
    """

    parsed: StructType
    derived: StructType = field(default_factory=StructType)
    reasons: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.parsed.fields:
            raise ValueError("a record needs at least one parsed field")
        if len({name.lower() for name in self.names}) < len(self.names):
            raise ValueError(
                f"field names must differ, even ignoring case: {self.names}"
            )
        if not all(f.nullable for f in self.derived):
            raise ValueError("derived fields start as null, so they must be nullable")

    @classmethod
    def from_ddl(cls, parsed: str, derived: str | None = None) -> RecordSchema:
        """Declare a schema as DDL, such as `url STRING NOT NULL, lang STRING`."""
        return cls(
            StructType.fromDDL(parsed),
            StructType.fromDDL(derived) if derived else StructType(),
        )

    @property
    def fields(self) -> list[StructField]:
        return [*self.parsed, *self.derived]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.parsed if not f.nullable]


PAGE_REVIEW = RecordSchema(
    parsed=StructType()
    .add("url", StringType(), False)
    .add("page_score", IntegerType(), False),
    derived=StructType()
    .add("sentiment", StringType())
    .add("processing_time", TimestampType()),
    reasons={
        "missing_url": "bad_url",
        "missing_page_score": "missing_score",
        "bad_page_score": "bad_score",
    },
)

# Table schema for stored reviews: scores are 64-bit and every field is nullable.
STORED_REVIEW = RecordSchema(
    parsed=StructType().add("url", StringType()).add("page_score", LongType()),
    derived=PAGE_REVIEW.derived,
)

# Expected range of page scores. Out-of-range scores still pass validation.
LOWEST_SCORE = 0
HIGHEST_SCORE = 10
