"""Generate an edge-case capture. All payloads, including the corrupt ones, are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import at, make_deliveries_table, make_delivery, review

SECONDS_PER_DAY = 86400
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

URLS = [
    "https://a.example/docs/1",
    "https://A.example:8080/docs/1?q=1#top",
    " https://a.example/docs/1 ",
    "https://b.example/café",
    "https://b.example/café",
    "https://b.example/\U0001f600",
    "https://b.example/～",
    'quote " backslash \\ tab \t unit \x01',
    "no-scheme",
    "http://Load.TEST:80/x",
    "",
]

EDGE_CASE_PAYLOADS = [
    "{'url': 'single \"quoted\"', 'page_score': '7'}",
    '{url:"bare",/* a "comment" 1.5 */page_score:1e1}',
    '\t{"page_score":2.00,"url":1.50} ',
    '{"url":true,"page_score":-2147483648,"lang":12,"dwell_ms":"40"}',
    '{"url":"[a]","page_score":1,"page_score":2147483647,"lang":null}',
    '{"url":"a","page_score":3,"dwell_ms":12.5,"previous":{"url":"b","page_score":9}}',
    '{"url":"a","page_score":3,"lang":["en"],"sentiment":"positive"}',
    '{"url":{"a":1},"page_score":1}',
    '{"url":"a","page_score":2147483648}',
    '{"url":"a","page_score":7.5}',
    '{"url":null,"URL":"upper","page_score":8}',
    '{"url":"camel","pageScore":"4"}',
    '{"url":"a","page_score":"x","pageScore":4}',
    '[{"url":"first","page_score":1},7,"{\\"url\\":\\"s\\",\\"page_score\\":1}",'
    '{"URL":2.50,"pageScore":9}]',
    '[{"url":"only","page_score":6}]',
    '[{"url":"a","page_score":6}] trailing',
    '{"url":"a","page_score":1}{"url":"b","page_score":2}',
    '{"url":"a","page_score":1}//{"url":"b","page_score":2}',
    '/* first */ {"url":"commented","page_score":0e99999}',
    '{"url":"torn',
    "{}",
    "[]",
    "null",
    " ",
    "",
]


def write_edge_case_capture(output_dir: Path) -> None:
    rng = random.Random(7)

    def generate_payload() -> str:
        if rng.random() < 0.25:
            return rng.choice(EDGE_CASE_PAYLOADS)
        return review(
            URLS[0] if rng.random() < 0.4 else rng.choice(URLS), rng.randint(-1, 11)
        )

    def write_shuffled_table(
        name: str, columns: dict[str, pa.DataType], rows: list[tuple]
    ) -> None:
        records = [dict(zip(columns, row)) for row in rng.sample(rows, len(rows))]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")

    # Ten-second steps produce frequent ties and hit every boundary. IDs recur with different content.
    deliveries = []
    for payload in [
        *EDGE_CASE_PAYLOADS,
        None,
        '{\n "url": "a",\r\n "page_score": 5\n}',
    ] + [generate_payload() for _ in range(300)]:
        event_time = 10 * rng.choice(
            [rng.randint(-30, 20), rng.randint(-6, 6), rng.randint(85, 95)]
        )
        deliveries.append(
            make_delivery(
                rng.randint(-5, 250),
                event_time - rng.choice([0, 0, 0.001]),
                payload,
                received=event_time + rng.choice([0, 0.5, 60, 700, -70]),
                watermark=rng.choice(
                    [
                        None,
                        event_time - 10,
                        event_time + 10 * rng.randint(0, 14),
                        event_time + 4000,
                    ]
                ),
                publisher=rng.choice([1, 1, 1, 2, 3, 99, None, rng.randint(100, 110)]),
            )
        )
    # As in real captures, rows with the same message ID and delivery time are exact duplicates.
    first_by_key = {}
    deliveries = [
        first_by_key.setdefault((d["message_id"], d["delivery_time"]), d)
        for d in deliveries
    ]
    deliveries += deliveries[::9] + [
        make_delivery(999, -2 * SECONDS_PER_DAY, received=30)
    ]
    pq.write_table(
        make_deliveries_table(deliveries), output_dir / "review_messages.parquet"
    )

    valid_payloads = [review(url, score) for score, url in enumerate(URLS)]
    mixed_payloads = [generate_payload() for _ in range(40)]
    # Each entry is (path, upload time in days, lines, line number increment).
    uploads = [
        ("landing/web/d1/é b+c%20.json", -3, valid_payloads, 1),
        ("landing/web/d1/copy.json.gz", -3, valid_payloads, 50_000),
        ("landing/web/d2/reversed.json.bz2", -2, valid_payloads[::-1], 5000),
        ("landing/webby/d2/odd [1].jsonl", -1, EDGE_CASE_PAYLOADS, 1),
        ("landing/app/d1/mixed.JSON", -2.5, mixed_payloads, 1),
        ("landing/app/d1/deeper/mixed.json", -4, mixed_payloads, 1),
        ("landing/app/d3/blank.json", -0.5, [""], 1),
        ("landing/app/d3/empty.json.gz", -0.5, [], 1),
        ("landing/void/d3/empty.json.bz2", -0.5, [], 1),
        ("landing/void/d3/empty.json", -0.5, [], 1),
        ("landing/web/d1/_a b.json", -3, mixed_payloads, 1),
        ("landing/web/d1/.b.json.gz", -3, EDGE_CASE_PAYLOADS, 5000),
        ("landing/_feed/d1/x.json", -2, mixed_payloads, 1),
        ("landing/web/.d3/_c.json.bz2", -2, valid_payloads, 5000),
        ("landing/web/d1/x.json.d/deep.csv", -1, mixed_payloads, 1),
    ]
    write_shuffled_table(
        "review_files",
        {
            "file_id": pa.int64(),
            "file_path": pa.string(),
            "uploaded_at": TIMESTAMP_TYPE,
            "has_crlf": pa.bool_(),
            "has_bom": pa.bool_(),
        },
        [
            (-i, path, at(days * SECONDS_PER_DAY), i % 2 == 0, i != 4)
            for i, (path, days, *_) in enumerate(uploads)
        ],
    )
    write_shuffled_table(
        "review_lines",
        {"file_id": pa.int64(), "line_no": pa.int64(), "line_text": pa.string()},
        [
            (-i, line_no * step, line)
            for i, (*_, lines, step) in enumerate(uploads)
            for line_no, line in enumerate(lines, 1)
        ]
        + [(77, 1, review("unlisted"))],
    )

    stored_reviews = [
        (
            rng.choice([*URLS, URLS[0], None]),
            rng.choice([*range(11), None, -3, 2**40]),
            rng.choice(["positive", "negative", "POSITIVE", "neutral", "", None]),
            rng.choice(
                [
                    None,
                    at(
                        -SECONDS_PER_DAY * rng.randint(1, 12)
                        - rng.choice([0, 0.001, 7])
                    ),
                ]
            ),
        )
        for _ in range(200)
    ]
    write_shuffled_table(
        "stored_reviews",
        {
            "url": pa.string(),
            "page_score": pa.int64(),
            "sentiment": pa.string(),
            "processing_time": TIMESTAMP_TYPE,
        },
        stored_reviews + stored_reviews[::5] + [(None, None, None, None)] * 2,
    )

    labelled_payload = '{"url":"a","page_score":9,"sentiment":"NEG","processing_time":"2024-01-29T12:00:07.179Z"}'
    lines_by_window = [
        [
            labelled_payload,
            labelled_payload,
            '{"url":"torn',
            "",
            '{"page_score":1,"sentiment":null}',
        ],
        [
            labelled_payload,
            '{"url":"b","page_score":1,"sentiment":null,"processing_time":"soon"}',
            "",
        ],
        [
            '{"url":"c","page_score":1,"sentiment":"","processing_time":"2024-13-01T00:00:00.000Z"}'
        ],
        EDGE_CASE_PAYLOADS + valid_payloads,
        [""],
    ]
    write_shuffled_table(
        "archived_lines",
        {
            "shard_id": pa.int64(),
            "line_no": pa.int64(),
            "window_start": TIMESTAMP_TYPE,
            "pane_no": pa.int32(),
            "line_text": pa.string(),
        },
        [
            (
                line_no % 3,
                100 * window_no + line_no,
                at(60 * window_no),
                line_no % 2,
                line,
            )
            for window_no, lines in enumerate(lines_by_window)
            for line_no, line in enumerate(lines)
        ],
    )

    write_shuffled_table(
        "publishers",
        {
            "publisher_id": pa.int64(),
            "publisher_name": pa.string(),
            "region_name": pa.string(),
        },
        [
            (1, "x", "east"),
            (2, "x", "East"),
            (3, None, None),
            (100, "y", "unknown"),
            (5, "z", ""),
        ],
    )
    option_columns = [
        "source_kind",
        "input_url",
        "function_name",
        "destination_kind",
        "output_url",
    ]
    write_shuffled_table(
        "launches",
        {"launch_id": pa.int64()} | dict.fromkeys(option_columns, pa.string()),
        [
            (-1, "files", "landing/web", "sentiment", "table", "same"),
            (2, "files", "", "os.getcwd", "files", "same"),
            (3, "files", "landing/void/", "sentiment", "files", ""),
            (4, "files", "landing/*", "sentiment", "table", "t"),
            (5, "stream", "s", " sentiment", "files", "out/"),
            (6, "Stream", "s", None, "table", "t"),
            (7, None, None, None, None, None),
        ],
    )
