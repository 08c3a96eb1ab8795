"""SentencePiece encoding and decoding of documents, built on the `tokenizers` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from reviewdock.llm.batches import (
    MAX_CHUNK_BYTES,
    decode_texts,
    select_id_and_binary_text,
    chunk_batches,
    split_batch_by_cost,
)
from reviewdock.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
    build_tokenizer,
    parse_model,
)

# Matches the first space after a word. The next word's dummy prefix restores it after splitting.
_WORD_BREAK = re.compile(rf" (?<=[^ {SPACE_MARKER}] )(?![ {SPACE_MARKER}]*+\Z)")
_WORDS_PER_RUN = 64
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_BYTES = 32 << 20
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_documents(
    docs_df: DataFrame, model: bytes, *, threads: int = 2
) -> DataFrame:
    """Encode each whole text with a serialised SentencePiece model, adding no control pieces.

    Returns `doc_id`, `token_ids`, `n_tokens` and two checks:

    - `parity`: the rebuilt tokenizer and the `sentencepiece` library agreed on every word. Where
      they do not, the library's ids are returned.
    - `round_trip`: the ids decode to the text. They do not if the model normalises it, lacks a
      character, or the text holds the marker U+2581 itself.

    If no piece spans two words, a task encodes and checks each distinct word once, in batches on
    `threads` threads; otherwise whole texts. A null or empty text has no tokens and passes both.
    """
    parsed_model = parse_model(model)
    encoder = _Encoder(model, parsed_model, threads)
    decoder = _Decoder(parsed_model)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            texts = decode_texts(chunk["text"])
            ids, parity = encoder.encode(texts)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "token_ids": ids,
                    "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                    "parity": parity,
                    "round_trip": [
                        text == decoded
                        for text, decoded in zip(texts, decoder.decode(ids))
                    ],
                }
            )

    return select_id_and_binary_text(docs_df).mapInArrow(
        encode_partition,
        "doc_id BIGINT, token_ids ARRAY<INT>, n_tokens BIGINT, parity BOOLEAN, round_trip BOOLEAN",
    )


def decode_documents(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Decode (`doc_id`, `token_ids`) rows to (`doc_id`, `text`), matching SentencePiece behaviour.

    Control pieces are skipped, and each invalid UTF-8 byte is replaced with U+FFFD. Null and
    out-of-vocabulary ids map to the unknown piece. A null list decodes to an empty string.
    """
    decoder = _Decoder(parse_model(model))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = (
                pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            )
            for chunk in split_batch_by_cost(batch, token_counts, MAX_CHUNK_BYTES):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": decoder.decode(chunk["token_ids"]),
                    }
                )

    tokens_df = encoded_df.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    return tokens_df.mapInArrow(decode_partition, "doc_id BIGINT, text STRING")


class _Encoder:
    """Encodes texts word by word, using a bounded per-task cache."""

    def __init__(self, model_proto: bytes, model: PieceModel, threads: int) -> None:
        self._serialised = model_proto
        self._threads = threads
        self._description = build_tokenizer(model).to_str()
        self._by_word = model.words_are_independent
        self._opens_word = np.array(
            [piece.text[0] == SPACE_MARKER for piece in model.pieces]
        )
        self._ends_word = np.array(
            [piece.text[-1] != SPACE_MARKER for piece in model.pieces]
        )
        self._tokenizer = self._library = None
        self._forget()

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, list[bool]]:
        """Return each text's token ids and whether both tokenizers match on all of its words."""
        if self._tokenizer is None:
            self._open()
        if len(self._ids) > _MAX_CACHED_WORDS or self._bytes > _MAX_CACHED_BYTES:
            self._forget()
        word_lists = [
            _WORD_BREAK.split(text) if self._by_word else [text] for text in texts
        ]
        if uncached_words := list(
            set(chain.from_iterable(word_lists)).difference(self._ids)
        ):
            self._learn(uncached_words)
        packed = [b"".join(map(self._ids.__getitem__, words)) for words in word_lists]
        offsets = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )
        return ids, [
            not self._disputed or self._disputed.isdisjoint(words)
            for words in word_lists
        ]

    def _open(self) -> None:
        # `tokenizers` reads its thread count from the environment on first use of its thread pool.
        os.environ.update(
            TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(self._threads)
        )
        self._tokenizer = Tokenizer.from_str(self._description)
        self._library = sentencepiece.SentencePieceProcessor(
            model_proto=self._serialised
        )

    def _learn(self, words: list[str]) -> None:
        reference_ids = map(
            _pack_ids, self._library.encode(words, num_threads=self._threads)
        )
        for word, ids, expected in zip(
            words, self._encode_in_runs(words), reference_ids
        ):
            if ids != expected and (ids := self._encode_alone(word)) != expected:
                self._disputed.add(word)
                ids = expected
            self._ids[word] = ids
            self._bytes += len(word) + len(ids)

    def _encode_in_runs(self, words: list[str]) -> Iterator[bytes]:
        """Encode runs of space-joined words, then split the ids at the space markers.

        This is much faster than encoding each word separately.
        """
        runs = list(batched(words, _WORDS_PER_RUN if self._by_word else 1))
        for run, encoding in zip(
            runs, self._tokenizer.encode_batch_fast([*map(" ".join, runs)])
        ):
            packed = _pack_ids(encoding.ids)
            ids = np.frombuffer(packed, np.int32)
            boundaries = (
                4
                * np.flatnonzero(self._ends_word[ids[:-1]] & self._opens_word[ids[1:]])
                + 4
            )
            if len(run) == 1:
                yield packed
            elif len(run) == len(boundaries) + 1:
                yield from (
                    packed[start:end]
                    for start, end in pairwise([0, *boundaries.tolist(), None])
                )
            else:
                yield from map(self._encode_alone, run)

    def _encode_alone(self, word: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(word).ids)

    def _forget(self) -> None:
        self._ids: dict[str, bytes] = {}
        self._disputed: set[str] = set()
        self._bytes = 0


class _Decoder:
    """Decodes a batch of token id lists with one vectorised lookup in an id-to-bytes table."""

    def __init__(self, model: PieceModel) -> None:
        special_surfaces = {CONTROL: b"", UNKNOWN: model.unknown_surface.encode()}
        surfaces = [
            (
                bytes.fromhex(piece.text[3:5])
                if piece.type == BYTE
                else special_surfaces.get(
                    piece.type, piece.text.replace(SPACE_MARKER, " ").encode()
                )
            )
            for piece in model.pieces
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._unknown_id = model.unknown_id
        self._silent = np.array([not surface for surface in surfaces])
        strip_prefix = model.add_dummy_prefix or model.remove_extra_whitespace
        self._prefixed = np.array(
            [strip_prefix and piece.text[0] == SPACE_MARKER for piece in model.pieces]
        )
        self._strips_on = np.array(
            [
                model.remove_extra_whitespace and piece.text == SPACE_MARKER
                for piece in model.pieces
            ]
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        offsets = np.cumsum(
            [0, *pc.list_value_length(id_lists).fill_null(0).to_pylist()]
        )
        surfaces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(ids))
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        return [
            _decode_utf8(raw[self._leading_markers(ids[start:end]) :])
            for raw, start, end in zip(joined, offsets, offsets[1:])
        ]

    def _leading_markers(self, ids: np.ndarray) -> int:
        """Return the number of leading spaces to strip as the dummy prefix."""
        count = 0
        for piece_id in ids:
            if not self._silent[piece_id]:
                count += int(self._prefixed[piece_id])
                if not self._strips_on[piece_id]:
                    break
        return count


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(_INVALID_BYTES)
