"""Reparse rejected payloads with more lenient rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reviewdock.functions import json_text
from reviewdock.functions.sql_text import identifier
from reviewdock.operators.parse import parse_records
from reviewdock.schema import PAGE_REVIEW, RecordSchema

# Maps each field name to the misspelling that publishers are known to use.
MISSPELLED_KEYS = {"url": "URL", "page_score": "pageScore"}


def repair_candidates(
    rejected_df: DataFrame,
    schema: RecordSchema = PAGE_REVIEW,
    fallback_keys: Mapping[str, str] = MISSPELLED_KEYS,
) -> DataFrame:
    """Explode arrays and reparse, falling back to misspelled keys for missing or null fields.

    A payload that is exactly one array yields a row per element, with a 1-based `item_no`. Any
    other payload yields one row. As with `parse_records`, a row is valid if `reason` is null.
    """
    passthrough_cols = [
        identifier(name)
        for name in rejected_df.columns
        if name not in ("payload", "item_no")
    ]
    array_body = f"IF({json_text.is_enclosed('_text', '[]')}, substr(_text, 2, len(_text) - 2), NULL)"
    envelope_expr = json_text.parse_with_envelope(
        json_text.mask_bracket_strings(array_body), "STRING"
    )
    elements_expr = json_text.parse_as(
        json_text.quote_numbers("_text"), "ARRAY<STRING>"
    )
    is_object = "_masked IS NULL OR startswith(_masked[_index], '{')"
    items_df = (
        rejected_df.selectExpr("*", f"{json_text.trim_json('payload')} AS _text")
        .selectExpr("*", f"{envelope_expr} AS _envelope")
        .selectExpr("*", f"{json_text.extract_string_values('_envelope')} AS _masked")
        .selectExpr(
            "*",
            f"posexplode(nvl2(_masked, {elements_expr}, array(_text))) AS (_index, _item)",
        )
        .selectExpr(
            *passthrough_cols,
            "_index + 1 AS item_no",
            f"IF({is_object}, _item, NULL) AS payload",
        )
    )
    return parse_records(items_df, schema, stand_ins=fallback_keys)
