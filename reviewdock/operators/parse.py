"""Parse the JSON text in a `payload` column into typed records.

A payload is valid if it is exactly one JSON object whose declared fields all match the schema. Keys
are case-sensitive, unknown keys are ignored, and the last value of a duplicate key is used. A
string field accepts a string, or the literal text of a number or boolean. An integer field accepts
a number or numeric string that is whole and in range. A required field must not be missing or null.

Invalid rows are tagged with a `reason` instead of being dropped during parsing, so that one pass
over the input can feed both the destination and a side output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from reviewdock.functions import json_text
from reviewdock.functions.sql_text import identifier, literal
from reviewdock.schema import PAGE_REVIEW, RecordSchema

INVALID_INPUT = "Invalid input"


def parse_records(
    raw: DataFrame,
    schema: RecordSchema = PAGE_REVIEW,
    *,
    read_derived: bool = False,
    stand_ins: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each payload, adding the schema's fields and a `reason` column.

    `reason` is null for a valid payload. Otherwise the fields are null and `reason` names the first
    failed check: `empty`, `malformed`, then `missing_<field>` or `bad_<field>` in field order.

    Args:
        raw: DataFrame with a `payload` column. All input columns are preserved.
        schema: The fields to parse.
        read_derived: Also parse the derived fields, e.g. when reloading earlier output. An invalid
            derived value becomes null and does not invalidate the record.
        stand_ins: Maps a field name to a fallback key, used when the field is missing or null.
    """
    reserved_names = {name.lower() for name in [*raw.columns, "reason", "error"]}
    if conflicts := [name for name in schema.names if name.lower() in reserved_names]:
        raise ValueError(f"the field names {conflicts} are taken by metadata")

    fields = schema.fields if read_derived else schema.parsed.fields
    passthrough_cols = [identifier(name) for name in raw.columns]
    field_exprs = [
        (
            f"IF(_reason IS NULL, _value{i}, NULL) AS {identifier(field.name)}"
            if field in fields
            else f"CAST(NULL AS {field.dataType.simpleString()}) AS {identifier(field.name)}"
        )
        for i, field in enumerate(schema.fields)
    ]
    # Catalyst pushes a filter below a projection by copying its expressions, which would parse each
    # payload several times. The `inline` generator blocks that predicate pushdown.
    return (
        _parse_field_values(raw, fields, stand_ins or {})
        .selectExpr("*", f"{_reject_reason_sql(schema)} AS _reason")
        .selectExpr(
            *passthrough_cols,
            f"inline(array(struct({', '.join(field_exprs)}, _reason AS reason)))",
        )
    )


def valid_records(raw: DataFrame, schema: RecordSchema = PAGE_REVIEW) -> DataFrame:
    """Return only the valid parsed records, with their metadata. Intended for read-only reports."""
    return parse_records(raw, schema).filter("reason IS NULL").drop("payload", "reason")


def require_valid(parsed_df: DataFrame) -> DataFrame:
    """Fail the query on the first invalid row, including that row in the error message.

    The check is a filter, so it runs even if the query selects none of the parsed fields.
    """
    error_expr = f"concat('{INVALID_INPUT} (', reason, '): ', to_json(struct(* EXCEPT (reason))))"
    return parsed_df.filter(f"assert_true(reason IS NULL, {error_expr}) IS NULL")


def object_keys(raw: DataFrame) -> DataFrame:
    """Explode each single-object payload into one row per distinct top-level key (`key_name`)."""
    passthrough_cols = [identifier(name) for name in raw.columns]
    return _parse_object(raw, "payload", "MAP<STRING, STRING>").selectExpr(
        *passthrough_cols, "explode(array_distinct(map_keys(_object))) AS key_name"
    )


def _parse_object(raw: DataFrame, text: str, object_type: str) -> DataFrame:
    """Add trimmed `text` as `_text`, and parse it as `_object` if it is exactly one JSON object."""
    is_enclosed = json_text.is_enclosed("_text", "{}")
    envelope_expr = json_text.parse_with_envelope(
        f"IF({is_enclosed}, _text, NULL)", object_type
    )
    return (
        raw.selectExpr("*", f"{json_text.trim_json(text)} AS _text")
        .selectExpr("*", f"{envelope_expr} AS _envelope")
        .selectExpr("*", f"{json_text.extract_single_object('_envelope')} AS _object")
    )


def _parse_field_values(
    raw: DataFrame, fields: list[StructField], stand_ins: Mapping[str, str]
) -> DataFrame:
    """Add the i-th field as `_value<i>`, which is null if the value is missing or invalid.

    Each row uses the cheapest lossless parser. Flat objects take a fast path. The rest, as `_text`,
    are parsed by `from_json` into `_sent<i>`, and reparsed if a value is ambiguous.
    """
    key_types = {field.name: field.dataType for field in fields}
    key_types |= {
        fallback_key: key_types[name] for name, fallback_key in stand_ins.items()
    }
    field_ddls = [
        f"{identifier(key)}: STRING" for key in [*key_types, json_text.SENTINEL_KEY]
    ]
    named_schema = f"STRUCT<{', '.join(field_ddls)}>"
    # JSON keys are case-sensitive but Spark field names are not, so access fields by position.
    positional_schema = (
        f"STRUCT<{', '.join(f'_{i}: STRING' for i in range(len(field_ddls)))}>"
    )

    def get_field_expr(struct_col: str, key: str) -> str:
        return (
            f"CAST({struct_col} AS {positional_schema})._{list(key_types).index(key)}"
        )

    raw_exprs = []
    reparse_checks = []
    scalar_exprs = []
    value_exprs = []
    for i, field in enumerate(fields):
        lookup_keys = [key for key in (field.name, stand_ins.get(field.name)) if key]
        fast_path = ", ".join(
            json_text.get_flat_value("_flat", key_types, key) for key in lookup_keys
        )
        first_pass = ", ".join(get_field_expr("_object", key) for key in lookup_keys)
        second_pass = ", ".join(get_field_expr("_second", key) for key in lookup_keys)
        raw_exprs.append(f"coalesce({first_pass}) AS _sent{i}")
        reparse_checks.append(json_text.needs_reparse(f"_sent{i}", field.dataType))
        scalar_exprs.append(
            f"{json_text.resolve_scalar(f'_sent{i}', f'coalesce({second_pass})')} AS _scalar{i}"
        )
        cast_expr = json_text.cast_lossless(f"_scalar{i}", field.dataType)
        value_exprs.append(f"coalesce({fast_path}, {cast_expr}) AS _value{i}")

    lossless_text = json_text.mask_bracket_strings(json_text.quote_numbers("_text"))
    reparse_expr = json_text.parse_as(
        f"IF({' OR '.join(reparse_checks)}, {lossless_text}, NULL)", named_schema
    )
    return (
        raw.selectExpr(
            "*", f"{json_text.extract_flat_values('payload', key_types)} AS _flat"
        )
        .transform(_parse_object, "IF(_flat IS NULL, payload, NULL)", named_schema)
        .selectExpr("*", *raw_exprs)
        .selectExpr("*", f"{reparse_expr} AS _second")
        .selectExpr("*", *scalar_exprs)
        .selectExpr("*", *value_exprs)
    )


def _reject_reason_sql(schema: RecordSchema) -> str:
    checks = {
        "empty": "payload IS NULL OR _text = ''",
        "malformed": "_text IS NOT NULL AND _object IS NULL",
    }
    for i, field in enumerate(schema.parsed):
        if not field.nullable:
            checks[f"missing_{field.name}"] = f"_sent{i} IS NULL AND _value{i} IS NULL"
        checks[f"bad_{field.name}"] = f"_sent{i} IS NOT NULL AND _value{i} IS NULL"
    when_clauses = [
        f"WHEN {check} THEN {literal(schema.reasons.get(reason, reason))}"
        for reason, check in checks.items()
    ]
    return f"CASE {' '.join(when_clauses)} END"
