"""Serialise typed rows as JSON lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import struct, to_json

from reviewdock.functions.sql_text import identifier

# Write explicit nulls, and UTC timestamps with exactly three fractional digits.
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timeZone": "UTC",
}


def to_json_line(columns: Sequence[str]) -> Column:
    """Serialise the columns, in order, as a compact single-line JSON object."""
    return to_json(struct(*map(identifier, columns)), _JSON_WRITE_OPTIONS)
