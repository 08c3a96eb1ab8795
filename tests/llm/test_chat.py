"""Tests for chat formatting. All turns and attachments are synthetic."""

import random

from pyspark.sql.functions import col

from reviewdock.llm.chat import (
    PARTS_TYPE,
    format_conversations,
    extract_loss_texts,
    text_parts,
    parse_turns,
)
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.odd_rows import with_conflicting_columns

PLAIN_TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def decode_segments(spark, turns, **options):
    """Format the turns and return (conv_id, parsed turns, loss texts) for each segment in order."""
    turns_df = with_conflicting_columns(
        make_df(spark, turns, PLAIN_TURN_SCHEMA)
    ).withColumn("parts", text_parts("text"))
    formatted_df = format_conversations(turns_df, **options).orderBy(
        "conv_id", "block", "segment"
    )
    text_col = col("text")
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(text_col),
        extract_loss_texts(text_col, col("loss_spans")),
    )
    return [
        (conv_id, list(map(tuple, parsed_turns)), loss_texts)
        for conv_id, parsed_turns, loss_texts in parsed_df.collect()
    ]


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "What is "},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "meow.wav", "seconds": 1.5},
        None,
        {"type": "image", "uri": "unsized.png", "width": 10},
    ]
    answer = [
        {"type": "text", "text": "\U0001f600 <"},
        {"text": "|image_1|> see"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"type": "video"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "text", "text": "."},
    ]
    turns = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", None),
    ]
    turns_df = make_df(
        spark, turns, f"conv_id BIGINT, turn BIGINT, role STRING, parts {PARTS_TYPE}"
    )
    [row] = format_conversations(turns_df).collect()
    assert row.text == (
        "<|im_start|>user\nWhat is <|image_1|><|audio_2|><|image_3|><|im_end|>\n"
        "<|im_start|>assistant\n\U0001f600 <\\|image_1|> see<|document_4|><|file_5|><|audio_6|>."
        "<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    assert [(part.type, part.uri, part.n_tokens) for part in row.attachments] == [
        ("image", "cat.png", 3),
        ("audio", "meow.wav", 38),
        ("image", "unsized.png", 256),
        ("document", "cats.pdf", 512),
        ("video", None, 256),
        ("audio", None, 256),
    ]
    for part in row.attachments:
        assert row.text[part.offset :].partition("|>")[0].endswith(f"_{part.number}")
    assert (row.n_turns, row.n_tokens) == (3, 3 * 3 + 6 + 1321)
    loss_texts = [row.text[span.start : span.end] for span in row.loss_spans]
    assert loss_texts == ["\U0001f600 <\\|image_1|> see", "."]


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(3)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>",
        "%41+",
        " ",
        "é\U0001f600",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    messages = [
        (
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(900)
    ]
    messages.append(("assistant", "<" + "\\" * 200_000 + "|"))
    turns = [
        (1, turn_index, role, text) for turn_index, (role, text) in enumerate(messages)
    ]
    loss_texts = [text for role, text in messages if role == "assistant" and text]
    assert decode_segments(spark, rng.sample(turns, len(turns))) == [
        (1, messages, loss_texts)
    ]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    turns = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 1, "assistant", "c")] * 2,
        (1, None, None, None),
        (None, -3, "assistant", None),
    ]
    assert decode_segments(spark, turns) == [
        (None, [("assistant", "")], []),
        (
            1,
            [("", ""), ("user", "a"), ("user", "b"), *[("assistant", "c")] * 2],
            ["c", "c"],
        ),
    ]
    assert decode_segments(spark, []) == []


def test_splits_long_conversation_into_segments_without_dropping_turns(spark):
    turns = [
        (1, turn_index, "assistant", f"{turn_index:03}") for turn_index in range(100)
    ]
    segments = decode_segments(spark, turns, block_turns=10, segment_chars=140)
    assert [len(messages) for _, messages, _ in segments] == [4, 4, 2] * 10
    assert [text for *_, loss_texts in segments for text in loss_texts] == [
        turn[3] for turn in turns
    ]


def test_replaces_invalid_utf8_without_failing(spark):
    turn_df = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, string(X'FF') AS text"
    )
    formatted_df = format_conversations(turn_df.withColumn("parts", text_parts("text")))
    assert collect_sorted_rows(formatted_df, "text") == [
        ("<|im_start|>user\n\ufffd<|im_end|>\n",)
    ]
