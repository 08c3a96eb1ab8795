"""Compression-based language identification using per-language Zstandard dictionaries."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reviewdock.llm.batches import (
    decode_texts,
    select_id_and_binary_text,
    chunk_batches,
)
from reviewdock.storage import materialise

UNDETERMINED = "und"

_LETTER = r"\p{L}"
# Cap the entry length so that scripts written without spaces are split into chunks.
_DICTIONARY_ENTRY_PATTERN = r"\S{1,32}"
# Compress in blocks so that a long text matches against the dictionary rather than itself.
_BLOCK_BYTES = 8192


def train_dictionaries(
    labelled_df: DataFrame,
    *,
    sample_documents: int = 1000,
    dictionary_bytes: int = 64 * 1024,
    max_languages: int = 1000,
) -> dict[str, bytes]:
    """Build a raw-content Zstandard dictionary for each `lang` from labelled `text` rows.

    Each dictionary holds the most frequent words from a hash-based sample of up to
    `sample_documents` distinct texts. The most frequent words come last, where back-references are
    cheapest. Rows with a null language or no letters are ignored. Raises `ValueError` if there are
    more than `max_languages` labels, which bounds the data sent to the executors.
    """
    texts_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    ).select(col("lang").cast("string"), "text", xxhash64("text").alias("text_key"))
    sampled_keys_df = _sample_per_language(
        texts_df.select("lang", "text_key"), sample_documents, max_languages
    )
    sample_df = texts_df.join(
        broadcast(sampled_keys_df), ["lang", "text_key"], "left_semi"
    ).distinct()
    entries = explode(
        regexp_extract_all(lower("text"), lit(_DICTIONARY_ENTRY_PATTERN), 0)
    ).alias("entry")
    freq_window = Window.partitionBy("lang").orderBy(
        desc("count"), xxhash64("entry"), "entry"
    )
    rarest_first = sort_array(collect_list(struct("used", "entry")), asc=False)
    dictionaries_df = (
        sample_df.select("lang", entries)
        .groupBy("lang", "entry")
        .count()
        .withColumn("used", F.sum(octet_length("entry") + 1).over(freq_window))
        .filter(col("used") < dictionary_bytes)
        .groupBy("lang")
        .agg(array_join(rarest_first["entry"], " "))
    )
    return {
        lang: f" {content} ".encode()
        for lang, content in sorted(dictionaries_df.collect())
    }


def identify_languages(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = 0.02,
    level: int = 6,
) -> DataFrame:
    """Predict the language whose dictionary best compresses each document's full, lowercased text.

    Returns `doc_id` and:

    - `best_lang`: the language with the smallest compressed size, with ties broken by name;
    - `margin`: the fraction of bytes saved over the second-best language, or 1 if there is none;
    - `score`: the normalised weight of `best_lang`, where each extra byte halves a weight;
    - `rejected`: whether the margin is below `min_margin`;
    - `lang`: `best_lang`, or `und` if rejected.

    Texts that are null or have no letters are rejected, with `best_lang` set to `und` and a score
    and margin of 0. The same applies to every text if `dictionaries` is empty.
    """
    languages = sorted(dictionaries)
    contents = [dictionaries[language] for language in languages]

    def compute_compressed_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressors = [_build_compressor(content, level) for content in contents]
        for chunk in chunk_batches(batches):
            texts = [text.lower().encode() for text in decode_texts(chunk["text"])]
            sizes = np.zeros((len(texts), len(compressors)), np.int64)
            for lang_index, compressor in enumerate(compressors):
                sizes[:, lang_index] = [
                    _compressed_size(compressor, text) for text in texts
                ]
            size_lists = [
                row if text and row else None
                for text, row in zip(texts, sizes.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "sizes": pa.array(size_lists, pa.list_(pa.int64())),
                }
            )

    valid_text = when(col("text").rlike(_LETTER), col("text")).alias("text")
    sizes_df = select_id_and_binary_text(
        docs_df.select("doc_id", valid_text)
    ).mapInArrow(compute_compressed_sizes, "doc_id BIGINT, sizes ARRAY<BIGINT>")
    best_size = col("ranked")[0]
    second_size = get("ranked", 1)
    lang_array = lit(languages).cast("array<string>")
    best_lang = get(lang_array, (array_position("sizes", best_size) - 1).cast("int"))
    total_weight = aggregate(
        "sizes", lit(0.0), lambda acc, x: acc + F.pow(2.0, best_size - x)
    )
    margin = when(best_size.isNull(), 0.0).otherwise(
        coalesce(1 - best_size / second_size, lit(1.0))
    )
    is_rejected = best_size.isNull() | (margin < min_margin)
    return sizes_df.withColumn("ranked", sort_array("sizes")).select(
        "doc_id",
        when(is_rejected, UNDETERMINED).otherwise(best_lang).alias("lang"),
        coalesce(best_lang, lit(UNDETERMINED)).alias("best_lang"),
        coalesce(1 / total_weight, lit(0.0)).alias("score"),
        margin.alias("margin"),
        is_rejected.alias("rejected"),
    )


def _sample_per_language(
    keys_df: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Return the `sample_size` smallest distinct hashes for each language.

    Hashes are uniformly distributed, so only the lowest few need to be ranked, regardless of how
    many rows the language has.
    """
    keys_df = materialise(keys_df.distinct())
    counts_df = materialise(keys_df.groupBy("lang").count())
    if counts_df.count() > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    expected_rank = (col("text_key") / 2.0**64 + 0.5) * col("count")
    return materialise(
        keys_df.join(broadcast(counts_df), "lang")
        .filter(expected_rank <= 2 * sample_size + 50)
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("text_key"))
        )
        .filter(col("place") <= sample_size)
    )


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=level)
    return zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_content_size=False
    )


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    offsets = range(0, len(text), _BLOCK_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _BLOCK_BYTES]))
        for start in offsets
    )
