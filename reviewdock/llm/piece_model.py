"""Reading a SentencePiece model file, and rebuilding it as a `tokenizers` pipeline."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Piece type and model type enum values from the public SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    type: int


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and settings for encoding and decoding. A piece's id is its index in `pieces`."""

    pieces: list[Piece]
    model_type: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool

    @property
    def unknown_id(self) -> int:
        return [piece.type for piece in self.pieces].index(UNKNOWN)

    @property
    def words_are_independent(self) -> bool:
        """Whether encoding each word separately gives the same ids as encoding the full text."""
        if not self.add_dummy_prefix or (
            self.character_map and not self.remove_extra_whitespace
        ):
            return False
        vocab = {
            piece.text for piece in self.pieces if piece.type in (NORMAL, USER_DEFINED)
        }
        return SPACE_MARKER in vocab and not any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in vocab
        )


def parse_model(model_proto: bytes) -> PieceModel:
    """Parse a serialised unigram or BPE model.

    Fields are looked up by protobuf field number and fall back to their schema defaults.
    """
    try:
        model = _parse_protobuf_fields(model_proto)
        trainer, normaliser = (
            _parse_last_field_values(b"".join(model[number])) for number in (2, 3)
        )
        pieces = [
            Piece(piece[1].decode(), piece.get(2, 0.0), piece.get(3, NORMAL))
            for piece in map(_parse_last_field_values, model[1])
        ]
    except (LookupError, TypeError, struct.error) as error:
        raise ValueError("not a SentencePiece model") from error
    if not any(piece.type == UNKNOWN for piece in pieces):
        raise ValueError("not a SentencePiece model: it has no unknown piece")
    if (
        trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE)
        or trainer.get(24)
        or not normaliser.get(5, 1)
    ):
        raise ValueError(
            "only unigram and BPE models with a marker before each word are supported"
        )
    return PieceModel(
        pieces=pieces,
        model_type=trainer.get(3, UNIGRAM),
        byte_fallback=bool(trainer.get(35, False)),
        unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        character_map=normaliser.get(2, b""),
        add_dummy_prefix=bool(normaliser.get(3, True)),
        remove_extra_whitespace=bool(normaliser.get(4, True)),
    )


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer with the model's ids that treats control piece names as plain text."""
    # Normalised text never contains a space, so a leading space prevents a piece from matching.
    names = [
        f" {piece.text}" if piece.type in (UNKNOWN, CONTROL, UNUSED) else piece.text
        for piece in model.pieces
    ]
    build_model = (
        _build_unigram_model if model.model_type == UNIGRAM else _build_bpe_model
    )
    tokenizer = Tokenizer(build_model(model, names))
    tokenizer.normalizer = _build_normaliser(model)
    tokenizer.pre_tokenizer = _build_pre_tokenizer(model)
    steps = [
        decoders.Replace(SPACE_MARKER, " "),
        decoders.ByteFallback(),
        decoders.Fuse(),
    ]
    strip_prefix = decoders.Strip(" ", int(model.add_dummy_prefix))
    tokenizer.decoder = decoders.Sequence([*steps, strip_prefix])
    return tokenizer


def _build_normaliser(model: PieceModel) -> normalizers.Normalizer:
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.remove_extra_whitespace:
        steps.append(normalizers.Replace(Regex(r"\A +|(?<= ) +|(?<![ ▁])[ ▁]+\z"), ""))
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    return normalizers.Sequence(steps)


def _build_pre_tokenizer(model: PieceModel) -> pre_tokenizers.PreTokenizer:
    # The normaliser adds the dummy prefix because Metaspace would omit it before a leading space.
    steps = [
        pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
    ]
    if symbols := [piece.text for piece in model.pieces if piece.type == USER_DEFINED]:
        longest_first = sorted(symbols, key=len, reverse=True)
        escaped = (
            "".join(rf"\x{{{ord(char):x}}}" for char in text) for text in longest_first
        )
        steps.append(pre_tokenizers.Split(Regex("|".join(escaped)), "isolated"))
    if model.model_type == UNIGRAM and model.byte_fallback:
        # Split literals such as `<0x41>`, which the unigram search would match as byte pieces.
        steps.append(
            pre_tokenizers.Split(Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous")
        )
    return pre_tokenizers.Sequence(steps)


def _build_unigram_model(model: PieceModel, names: list[str]) -> models.Model:
    scores = [piece.score for piece in model.pieces]
    return models.Unigram(
        list(zip(names, scores)), model.unknown_id, model.byte_fallback
    )


def _build_bpe_model(model: PieceModel, names: list[str]) -> models.Model:
    """Build a BPE model, deriving merges from the vocabulary since the file does not store them.

    Any two pieces that concatenate to a third form a merge, ranked by its score, highest first.
    """
    scores = {piece.text: piece.score for piece in model.pieces if piece.type == NORMAL}
    merges = [
        (text[:split_pos], text[split_pos:])
        for text in scores
        for split_pos in range(1, len(text))
        if text[:split_pos] in scores and text[split_pos:] in scores
    ]
    merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
    return models.BPE(
        {name: piece_id for piece_id, name in enumerate(names)},
        merges,
        unk_token=names[model.unknown_id],
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
        ignore_merges=any(piece.type == USER_DEFINED for piece in model.pieces),
    )


def _parse_last_field_values(message: bytes) -> dict:
    return {
        number: values[-1] for number, values in _parse_protobuf_fields(message).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integers, floats or bytes, keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            fmt = {1: "<d", 2: "", 5: "<f"}[wire_type]
            if wire_type == 2:
                size, offset = _read_varint(message, offset)
                fmt = f"{size}s"
            (value,) = struct.unpack_from(fmt, message, offset)
            offset += struct.calcsize(fmt)
        fields[number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        shift, offset = shift + 7, offset + 1
    return value | message[offset] << shift, offset + 1
