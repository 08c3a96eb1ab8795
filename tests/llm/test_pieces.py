"""Test SentencePiece encoding and decoding against the `sentencepiece` library on full texts."""

import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from reviewdock.llm import piece_model
from reviewdock.llm.piece_model import build_tokenizer, parse_model
from reviewdock.llm.pieces import decode_documents, encode_documents
from reviewdock.llm.plans import piece_encodings
from tests.helpers import make_df, sort_rows, collect_sorted_rows
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, make_documents_df, read_table_rows


def field(field_number, value):
    """Serialise an integer, float or bytes value as a protobuf field."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def unigram_model(*, byte_fallback=True, normaliser=field(3, field(4, 0)), more=()):
    """Build a serialised unigram model with synthetic pieces and scores."""
    rng = random.Random(1)
    normal_pieces = [
        *"▁abc<>s",
        "▁▁",
        "▁a",
        "▁ab",
        "ab",
        "bc",
        "abc",
        "ca",
        "fi",
        *more,
    ]
    pieces = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    pieces += [("[x]", 0.0, piece_model.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (text, -rng.randint(64, 640) / 64, piece_model.NORMAL) for text in normal_pieces
    ]
    serialised_pieces = (
        field(1, text.encode()) + field(2, score) + field(3, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = field(3, piece_model.UNIGRAM) + field(35, int(byte_fallback))
    return (
        b"".join(field(1, piece) for piece in serialised_pieces)
        + field(2, trainer_spec)
        + normaliser
    )


def public_model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def folding_model():
    normaliser = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return unigram_model(
        byte_fallback=False, normaliser=normaliser.serialized_model_proto()
    )


MODELS = {
    "bpe": public_model,
    "unigram": unigram_model,
    "folding": folding_model,
    "spanning_words": lambda: unigram_model(more=["a▁b", "c▁"]),
    "no_prefix": lambda: unigram_model(normaliser=field(3, field(3, 0) + field(4, 0))),
}


def generate_edge_case_texts():
    rng = random.Random(2)
    fragments = [
        *"abc    \n\t▁é終\U0001f600ﬁ",
        "abc",
        "<s>",
        "<unk>",
        "<0x41>",
        "[x]",
        " " * 20,
        "=====",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1500)]


@pytest.mark.parametrize("kind", MODELS)
def test_token_ids_and_round_trip_match_sentencepiece(spark, kind):
    model = MODELS[kind]()
    texts = generate_edge_case_texts()
    processor = SentencePieceProcessor(model_proto=model)
    encoded_df = encode_documents(make_documents_df(spark, enumerate(texts)), model)
    expected = [
        (doc_id, ids, len(ids), True, processor.decode(ids) == texts[doc_id])
        for doc_id, ids in enumerate(processor.encode(texts))
    ]
    assert collect_sorted_rows(encoded_df) == expected


@pytest.mark.parametrize("kind", MODELS)
def test_rebuilt_tokenizer_matches_sentencepiece(kind):
    model = MODELS[kind]()
    texts = generate_edge_case_texts()
    encodings = build_tokenizer(parse_model(model)).encode_batch(texts)
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert [
        text
        for text, encoding, ids in zip(texts, encodings, expected)
        if encoding.ids != ids
    ] == []


def test_rebuilt_tokenizer_round_trips():
    tokenizer = build_tokenizer(parse_model(public_model()))
    texts = generate_edge_case_texts()
    decoded = tokenizer.decode_batch(
        [encoding.ids for encoding in tokenizer.encode_batch(texts)]
    )
    assert decoded == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("kind", ["bpe", "folding"])
def test_decoding_arbitrary_ids_matches_sentencepiece(spark, kind):
    model, rng = MODELS[kind](), random.Random(3)
    processor = SentencePieceProcessor(model_proto=model)
    candidate_ids = [
        0,
        1,
        processor.piece_to_id("▁"),
        *rng.sample(range(min(len(processor), 400)), 15),
    ]
    id_sequences = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(500)]
    rows = [*enumerate(id_sequences), (500, None), (501, [None, -1, 10**6])]
    encoded_df = make_df(spark, rows, "doc_id BIGINT, token_ids ARRAY<INT>").coalesce(1)
    expected = [*map(processor.decode, id_sequences), "", processor.decode([0, 0, 0])]
    assert collect_sorted_rows(decode_documents(encoded_df, model)) == list(
        enumerate(expected)
    )


def test_edge_case_documents_round_trip(spark):
    encoded_df = encode_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), public_model()
    )
    expected = sort_rows(
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    verified_df = encoded_df.filter("parity AND round_trip")
    assert (
        collect_sorted_rows(decode_documents(verified_df, public_model())) == expected
    )
    assert (
        collect_sorted_rows(
            encode_documents(make_documents_df(spark, []), unigram_model())
        )
        == []
    )


def test_corpus_encodings_match_sentencepiece(spark, recorded):
    processor = SentencePieceProcessor(model_proto=public_model())
    docs = read_table_rows(recorded, "documents", "doc_id", "text")
    expected = sorted(
        (doc_id, processor.encode(text), True, True) for doc_id, text in docs
    )
    encoded_df = piece_encodings(spark, recorded)
    assert (
        collect_sorted_rows(encoded_df, "doc_id", "token_ids", "parity", "round_trip")
        == expected
    )


def test_flags_parity_mismatch_and_uses_sentencepiece_ids(spark):
    model = unigram_model(more=["<0"])
    expected = SentencePieceProcessor(model_proto=model).encode("a <0x41>")
    encoded_df = encode_documents(
        make_documents_df(spark, [(1, "a <0x41>", None), (2, "a", None)]), model
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "parity") == [
        (1, False),
        (2, True),
    ]
    assert collect_sorted_rows(encoded_df.filter("doc_id = 1"), "token_ids") == [
        (expected,)
    ]


@pytest.mark.parametrize("content", [b"", b"not a model", unigram_model()[:-3]])
def test_rejects_invalid_model_files(content):
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        parse_model(content)
