"""Shared DuckDB SQL for the plans' expected results: parsing, labelling and windowing.

It shares no logic with the Spark code. Each payload is tokenized, normalized to standard JSON with
every number quoted, and then parsed by DuckDB. Timestamps are returned as timezone-naive UTC.
"""

from __future__ import annotations

_TOKEN = (
    r"""(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|/\*.*?\*/|//[^\r\n]*"""
    r"|\w+\s*:|,\s*[\]}]|[-+.\w]+|."
)
_JSON_NUMBER = r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?"

_STANDARD_STRING = r"""'"' || coalesce(array_to_string(list_transform(
    regexp_extract_all(t[2:-2], '(?s)\\.|[^\\"\x00-\x1f]+|.'),
    lambda c: CASE WHEN c = '\''' THEN '''' WHEN c[1] = '\' THEN c
                   ELSE (to_json(c)::VARCHAR)[2:-2] END), ''), '') || '"'"""


def normalize_json(text: str) -> str:
    """Build SQL that normalizes `text` to standard JSON with quoted numbers.

    The result is null unless `text` is a single well-formed value.
    """
    tokens = rf"regexp_extract_all(trim({text}, e' \t\r\n'), '{_TOKEN}')"
    return rf"""try_cast(ltrim(array_to_string(list_transform(
        if({tokens}[-1] LIKE '/%', NULL, {tokens}),
        lambda t: CASE
            WHEN length(t) > 1 AND t[1] IN ('"', '''') THEN {_STANDARD_STRING}
            WHEN length(t) > 1 AND t[1] = '/' THEN ' '
            WHEN length(t) > 1 AND t[1] = ',' THEN '!'
            WHEN length(t) > 1 AND t[-1] = ':' THEN '"' || regexp_extract(t, '\w+') || '":'
            WHEN regexp_full_match(t, '{_JSON_NUMBER}') THEN '"' || t || '"'
            ELSE t END), '')) AS JSON)"""


def extract_json_field(document: str, key: str) -> str:
    """Build SQL that extracts the last value of `key` as JSON; null if missing or JSON null."""
    position = f"list_position(list_reverse(json_keys({document})), '{key}')"
    return f"nullif(json_extract({document}, '$.*')[-{position}], 'null')"


def as_text(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('VARCHAR', 'BOOLEAN') THEN {value} ->> '$' END"


def as_int(value: str) -> str:
    number = f"try_cast({as_text(value)} AS DOUBLE)"
    return (
        f"CASE WHEN {number} = floor({number}) THEN try_cast({number} AS INTEGER) END"
    )


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def _parse_reviews_sql(relation: str, payload_col: str) -> str:
    """Build a query that adds the parsed review fields and label to `relation`.

    The added `doc` column holds the payload if it is a single JSON object.
    """
    return f"""
        SELECT *, CASE WHEN is_valid THEN fit_url END AS url,
               CASE WHEN is_valid THEN fit_score END AS page_score,
               CASE WHEN page_score > 5 THEN 'positive'
                    WHEN is_valid THEN 'negative' END AS sentiment
        FROM (SELECT *, {as_text("sent_url")} AS fit_url, {as_int("sent_score")} AS fit_score,
                     fit_url IS NOT NULL AND fit_score IS NOT NULL AS is_valid
              FROM (SELECT *, CASE WHEN json LIKE '{{%}}' THEN json::JSON END AS doc,
                           {extract_json_field("doc", "url")} AS sent_url,
                           {extract_json_field("doc", "page_score")} AS sent_score
                    FROM (SELECT *, {normalize_json(payload_col)}::VARCHAR AS json FROM {relation})))"""


CLOCK_SQL = "TIMESTAMP '2024-02-01 00:00:00'"
EPOCH_SQL = "TIMESTAMP '1970-01-01 00:00:00'"

# The first three columns of the review table.
LABELLED_SQL = "url, page_score::BIGINT AS page_score, sentiment"

# Null derived columns, for records that no row function has populated.
UNLABELLED_SQL = "NULL::VARCHAR AS sentiment, NULL::TIMESTAMP AS processing_time"

DELIVERIES_SQL = f"""(
    SELECT *, date_trunc('minute', event_time) AS window_start,
           coalesce(source_watermark >= window_start + INTERVAL 2 MINUTE, false) AS is_expired
    FROM (SELECT message_id, payload, publisher_id, {to_utc("event_time")} AS event_time,
                 {to_utc("delivery_time")} AS delivery_time,
                 {to_utc("source_watermark")} AS source_watermark
          FROM review_messages))"""

STORED_SQL = f"(SELECT * REPLACE ({to_utc('processing_time')} AS processing_time) FROM stored_reviews)"
ARCHIVE_SQL = (
    f"(SELECT * REPLACE ({to_utc('window_start')} AS window_start) FROM archived_lines)"
)

PARSED_DELIVERIES_SQL = f"({_parse_reviews_sql(DELIVERIES_SQL, 'payload')})"
PARSED_LINES_SQL = f"({_parse_reviews_sql('review_lines', 'line_text')})"
PARSED_ARCHIVE_SQL = f"({_parse_reviews_sql(ARCHIVE_SQL, 'line_text')})"

VALID_DELIVERIES_SQL = f"(FROM {PARSED_DELIVERIES_SQL} WHERE is_valid)"
VALID_LINES_SQL = f"(FROM {PARSED_LINES_SQL} WHERE is_valid)"


def json_line(processing_time: str) -> str:
    """Build SQL that serializes a review with `processing_time` in the file sink's JSON format."""
    return f"""json_object('url', url, 'page_score', page_score, 'sentiment', sentiment,
        'processing_time', strftime({processing_time}, '%Y-%m-%dT%H:%M:%S.%gZ'))::VARCHAR"""
