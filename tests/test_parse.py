"""Tests for parsing and validation. The corrupt payloads are synthetic."""

import json
from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from reviewdock import PAGE_REVIEW, RecordSchema
from reviewdock.functions.json_text import extract_flat_values
from reviewdock.operators.parse import (
    object_keys,
    parse_records,
    require_valid,
    valid_records,
)
from reviewdock.operators.render import to_json_line
from reviewdock.operators.repair import repair_candidates
from tests.helpers import (
    STORED_SCHEMA,
    at,
    make_df,
    make_payloads_df,
    get_executed_plan,
    review,
    collect_sorted_rows,
)
from tests.plain_parser import parse_review

VALID_PAYLOADS = {
    '{"url":"a","page_score":6}': ("a", 6),
    '{\n  "page_score": 0,\r\n  "url": " A b "\n}': (" A b ", 0),
    ' \t{"url":"","page_score":-3}\r\n': ("", -3),
    '{"url":"a","page_score":2147483647}': ("a", 2147483647),
    '{"url":"a","page_score":-2147483648}': ("a", -2147483648),
    '{"url":"a","page_score":"7"}': ("a", 7),
    '{"url":"a","page_score":7.0}': ("a", 7),
    '{"url":"a","page_score":1e1}': ("a", 10),
    '{"url":"a","page_score":"700e-2"}': ("a", 7),
    '{"url":"a","page_score":-0.0e50}': ("a", 0),
    '{"url":"a","page_score":0e99999}': ("a", 0),
    '{"url":"a","page_score":"0e-99999999999"}': ("a", 0),
    '/* {"url":"b"} */ // c\n {"url":"a","page_score":1}': ("a", 1),
    '{"url":12,"page_score":1}': ("12", 1),
    '{"url":1.50,"page_score":1}': ("1.50", 1),
    '{"url":1E400,"page_score":1}': ("1E400", 1),
    '{"url":false,"page_score":1}': ("false", 1),
    '{"url":"{\\"x\\":\\"[1]\\"}","page_score":1}': ('{"x":"[1]"}', 1),
    '{"url":"\\u005b1]","page_score":1}': ("[1]", 1),
    '{"url":"a\\/\\u00e9\\ud83d\\ude00\\\\","page_score":1}': ("a/é\U0001f600\\", 1),
    '{"url":"$1 //a /*b*/","page_score":1}': ("$1 //a /*b*/", 1),
    "{'url':'it\\'s','page_score':1}": ("it's", 1),
    '{url:"a",x1:2.5,page_score:1.0}': ("a", 1),
    '{"url":"a",/* " */"page_score":1.0 // 2\n}': ("a", 1),
    '{"url":"a","page_score":1,"page_score":9}': ("a", 9),
    '{"url":[],"page_score":"x","url":"b","page_score":9}': ("b", 9),
    '{"url":"a","page_score":1,"old":{"url":"b","page_score":2}}': ("a", 1),
    '{"url":"a","page_score":1,"urls":"b","page_score2":2,"x":null}': ("a", 1),
    '{"url":"a","page_score":1,"\\u0075rl":"b"}': ("b", 1),
    r'{"url":"a:\/\/b/\/","page_score":1}': ("a://b//", 1),
    r'{"url":"a\\/b","page_score":1}': (r"a\/b", 1),
    r'{"url":"a\\\/b","page_score":1}': (r"a\/b", 1),
    r'{"url":"a\/","page_score":"1"}': ("a/", 1),
}

INVALID_PAYLOADS = {
    "empty": [None, "", " \t\r\n"],
    "malformed": [
        "null",
        "plain text",
        '"{\\"url\\":\\"a\\",\\"page_score\\":1}"',
        '[{"url":"a","page_score":1}]',
        '{"url":"a",',
        '{"url":"a","page_score":1,}',
        '{"url":"a","page_score":01}',
        '{"url":"a","page_score":NaN}',
        '{"url":"a","page_score":1} junk',
        '{"url":"a","page_score":1}//{"url":"b","page_score":2}',
        '{"url":"a","page_score":1} // x }',
        '{"url":"a","page_score":1} /* x */',
        '// {"url":"a","page_score":1}',
        '/* a */ b */ {"url":"a","page_score":1}',
        "/* nothing else */",
        '{"url":"a","page_score":1}}',
        '{"url":"a","page_score":1}] junk}',
        '{"url":"a","page_score":1},{}]}',
        '{"url":"a","page_score":1}],"x":[{}',
        '{"url":"a","page_score":1}{"url":"b","page_score":2}',
        '{"url":"a","page_score":1},{"url":"b","page_score":2}',
        '{"url":"\\q,"url":"a","page_score":1}',
        '{"url":"a","page_score":1,"old":{"url":"b"}',
        r'{"url":"a",\/* x *\/"page_score":1}',
        r'{"url":"a\/","page_score":1, ',
        r'{"url":"a\/","page_score":1} \/',
        '{"url":"a","page_score":1,"x":truer}',
    ],
    "bad_url": [
        "{}",
        '{"URL":"a","page_score":1}',
        '{"url":"a","url":null,"page_score":1}',
        '{"url":{"x":1},"page_score":1}',
        '{"url":["a"],"page_score":"x"}',
    ],
    "missing_score": [
        '{"url":"a"}',
        '{"url":"a","page_score":null}',
        '{"url":"a","pageScore":1}',
    ],
    "bad_score": [
        f'{{"url":"a","page_score":{score}}}'
        for score in (
            *("7.5", "7.00000000000000000001", "1e-400", "1e999999999", "2147483648"),
            "1e-999999999",
            *(
                "100000000000000000000",
                "true",
                '"x"',
                '""',
                '"7d"',
                '"0x7"',
                "[7]",
                "{}",
            ),
        )
    ],
}


def parsed(spark, payloads, *columns, **options):
    columns = columns or ("url", "page_score", "reason")
    parsed_df = parse_records(make_payloads_df(spark, *payloads), **options)
    return [row[1:] for row in collect_sorted_rows(parsed_df, "line_no", *columns)]


def test_parses_valid_payloads(spark):
    assert parsed(spark, VALID_PAYLOADS) == [
        (*fields, None) for fields in VALID_PAYLOADS.values()
    ]


@pytest.mark.parametrize("reason", INVALID_PAYLOADS)
def test_invalid_payloads_return_first_rejection_reason_and_null_fields(spark, reason):
    payloads = INVALID_PAYLOADS[reason]
    assert dict(zip(payloads, parsed(spark, payloads))) == dict.fromkeys(
        payloads, (None, None, reason)
    )


def test_typical_payloads_use_fast_path(spark):
    payloads = [
        r'{"url":"https:\/\/a\/b","page_score":7}',
        '\t{"page_score": 7, "url": "https://a/b", "seen": true} \r\n',
        r'{"url":"https:\\/","page_score":7}',
    ]
    field_types = {field.name: field.dataType for field in PAGE_REVIEW.parsed}
    flat_df = make_payloads_df(spark, *payloads).selectExpr(
        "line_no", f"{extract_flat_values('payload', field_types)} AS flat"
    )
    assert [packed for _, packed in collect_sorted_rows(flat_df)] == [
        r"https://a/b\7",
        r"https://a/b\7",
        None,
    ]


def test_parses_large_payloads_without_truncation(spark):
    url = "é/" * 100_000
    extra_fields = "".join(f'"k{i}":{i},' for i in range(30_000))
    escaped_string = json.dumps('"\n' * 100_000)
    payloads = [
        f'{{{extra_fields}"url":"{url}","page_score":1}}',
        f'{{{extra_fields}"comment":{escaped_string},"url":"{url}","page_score":1.0}}',
    ]
    assert parsed(spark, payloads) == [(url, 1, None)] * 2


_strings = st.text("a1.e-[{\"'\\/*: \n\té", max_size=4)
_values = st.one_of(
    st.integers(-12, 12).map(str),
    st.from_regex(
        r'("?)-?(0|[1-9][0-9]{0,10})(\.[05]{1,2})?([eE]-?[0-2])?\1', fullmatch=True
    ),
    _strings.map(json.dumps),
    _strings.map(lambda text: json.dumps(f"{text}/").replace("/", r"\/")),
    st.sampled_from(["null", "true", "'x'", "[1.5]", '{"url":"n"}', "[]"]),
)
_keys = st.sampled_from(
    ['"url"', '"page_score"', "url", "'page_score'", '"x"', '"URL"']
)
_gaps = st.sampled_from(["", "", "", " ", "\n", "/*'*/"])


@st.composite
def _review_like_payloads(draw):
    members = [('"url"', draw(_values)), ('"page_score"', draw(_values))]
    members = draw(
        st.permutations(members + draw(st.lists(st.tuples(_keys, _values), max_size=2)))
    )
    serialized_members = [
        f"{draw(_gaps)}{key}:{draw(_gaps)}{value}" for key, value in members
    ]
    suffix = draw(st.sampled_from([""] * 8 + ["//}", " /*}*/"]))
    payload = draw(_gaps) + "{" + ",".join(serialized_members) + "}" + suffix
    if draw(st.integers(0, 2)) == 2:
        position = draw(st.integers(0, len(payload)))
        payload = (
            payload[:position]
            + draw(st.sampled_from(["", *'{}[],:"\\ ']))
            + payload[position + 1 :]
        )
    return payload


@settings(
    max_examples=30,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_review_like_payloads(), min_size=40, max_size=60))
def test_matches_reference_parser(spark, payloads):
    assert dict(zip(payloads, parsed(spark, payloads))) == {
        payload: parse_review(payload) for payload in payloads
    }


def test_reads_derived_fields_only_when_enabled(spark):
    payloads = [
        '{"url":"a","page_score":1,"sentiment":"X","processing_time":"2024-01-31T00:00:07.179Z"}',
        '{"url":"a","page_score":1,"sentiment":"","processing_time":"2024"}',
        '{"url":"a","page_score":1,"processing_time":"2023-02-29T00:00:00Z"}',
    ]
    columns = ("sentiment", "processing_time", "reason")
    assert parsed(spark, payloads, *columns) == [(None, None, None)] * 3
    assert parsed(spark, payloads, *columns, read_derived=True) == [
        ("X", at(7.179), None),
        ("", None, None),
        (None, None, None),
    ]


def test_parses_with_custom_schema(spark):
    schema = RecordSchema.from_ddl(
        "`user.id` BIGINT NOT NULL, ratio DOUBLE, ok BOOLEAN, n TINYINT"
    )
    payloads = [
        '{"user.id":9007199254740993,"ratio":"0.5","ok":true,"n":127}',
        '{"user.id":9007199254740993.0,"ratio":null}',
        '{"user-id":1}',
        '{"user.id":1,"ok":1}',
        '{"user.id":1,"n":128}',
    ]
    assert parsed(
        spark, payloads, "`user.id`", "ratio", "ok", "n", "reason", schema=schema
    ) == [
        (2**53 + 1, 0.5, True, 127, None),
        (2**53 + 1, None, None, None, None),
        (None, None, None, None, "missing_user.id"),
        (None, None, None, None, "bad_ok"),
        (None, None, None, None, "bad_n"),
    ]


def test_timestamp_field_rejects_invalid_calendar_dates(spark):
    dates = [(month, day) for month in range(14) for day in (0, 1, 28, 29, 30, 31, 32)]
    payloads = [
        f'{{"at":"2024-{month:02d}-{day:02d}T23:59:59.5Z"}}' for month, day in dates
    ]

    def get_expected_row(month, day):
        try:
            return datetime(2024, month, day, 23, 59, 59, 500_000, timezone.utc), None
        except ValueError:
            return None, "bad_at"

    actual = parsed(
        spark, payloads, "at", "reason", schema=RecordSchema.from_ddl("at TIMESTAMP")
    )
    assert actual == [get_expected_row(*date) for date in dates]


@pytest.mark.parametrize(
    "ddl", ["a ARRAY<INT>", "line_no INT", "reason STRING", "a INT, A INT"]
)
def test_rejects_invalid_schema(spark, ddl):
    with pytest.raises(ValueError):
        parse_records(make_payloads_df(spark), RecordSchema.from_ddl(ddl))


def test_strict_parsing_reports_invalid_row_even_if_no_field_is_used(spark):
    assert require_valid(parse_records(make_payloads_df(spark, review()))).count() == 1
    with pytest.raises(
        SparkRuntimeException, match=r'Invalid input \(bad_url\).*"line_no":2'
    ):
        require_valid(parse_records(make_payloads_df(spark, review(), "{}"))).count()


def test_filter_does_not_duplicate_parse_expressions(spark):
    raw_df = spark.range(9).selectExpr("string(id) AS payload")
    base_plan = get_executed_plan(parse_records(raw_df))
    filtered_plan = get_executed_plan(valid_records(raw_df).filter("url > 'a'"))
    for function_name in ("from_json", "regexp_replace"):
        assert filtered_plan.count(function_name) == base_plan.count(function_name)
    assert "Exchange" not in filtered_plan and "Python" not in filtered_plan


def test_object_keys_are_top_level_decoded_and_deduplicated(spark):
    raw_df = make_payloads_df(
        spark, '{"a":null,"\\u0061":{"b":1},A:2}', "{}", '{"c":1} junk', '[{"d":1}]'
    )
    assert collect_sorted_rows(object_keys(raw_df), "line_no", "key_name") == [
        (1, "A"),
        (1, "a"),
    ]


def test_repair_indexes_all_array_elements_but_keeps_only_objects(spark):
    misspelled_payload = "{URL: 1.0, url: null, pageScore: 2}"
    array_payload = (
        f"[1, {json.dumps(review())}, [{review()}], {misspelled_payload}, {{}}]"
    )
    raw_df = make_payloads_df(
        spark, array_payload, '{"url":[],"URL":"a","page_score":1}', f"[{review()}],[]"
    )
    repaired_df = repair_candidates(raw_df).filter("reason IS NULL")
    assert collect_sorted_rows(
        repaired_df, "line_no", "item_no", "url", "page_score"
    ) == [(1, 4, "1.0", 2)]


def test_json_lines_have_explicit_nulls_minimal_escapes_and_utc_milliseconds(spark):
    stored_df = make_df(
        spark,
        [('"\\/\n\x1f\x7fé\U0001f600', 2**40, "", at(7.0009)), (None,) * 4],
        STORED_SCHEMA,
    )
    assert collect_sorted_rows(stored_df.select(to_json_line(stored_df.columns))) == [
        (
            '{"url":"\\"\\\\/\\n\\u001F\x7fé\U0001f600","page_score":1099511627776,"sentiment":"",'
            '"processing_time":"2024-01-31T00:00:07.000Z"}',
        ),
        ('{"url":null,"page_score":null,"sentiment":null,"processing_time":null}',),
    ]
