"""Feature selection and term counting for toxicity classification.

Toxicity depends on a few words, so over the full vocabulary a text's nearest neighbours are just
texts on the same topic. Vectors therefore use only selected terms, as is usual for nearest-neighbour
text classifiers (Yang and Pedersen, 1997). A term is a word or its stem, so inflected forms match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, log

from reviewdock.llm.batches import decode_texts, group_values_by_row, chunk_batches
from reviewdock.llm.word_hashes import HashSet, hash_words

_STEM_LENGTHS = (3, 4, 5, 6)
# Critical value of the G-test (likelihood-ratio test) at p = 0.0001.
_MIN_G_STATISTIC = 15.1
_CANDIDATES_PER_TERM = 25
_NOMINATIONS_PER_TEXT = 3


def select_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select up to `max_terms` term hashes from examples with binary `text` and `toxic` (0 or 1).

    Candidates must be significantly more frequent in toxic texts, with a toxic rate at least
    halfway between the class prior and 1. Each toxic text then votes for its few top-ranked
    candidates, so a text with many near-duplicates cannot fill the vocabulary with benign words.
    """
    candidates = _select_candidate_terms(examples, max_terms * _CANDIDATES_PER_TERM)

    def select_top_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_lookup = HashSet(candidates)
        for chunk in chunk_batches(batches):
            row_indices, term_ids, _ = _count_terms(
                decode_texts(chunk["text"]), term_lookup, len(candidates)
            )
            rank_in_text = np.arange(len(row_indices)) - np.searchsorted(
                row_indices, row_indices
            )
            is_selected = (rank_in_text < _NOMINATIONS_PER_TEXT) & (
                term_ids < len(candidates)
            )
            yield pa.record_batch({"rank": term_ids[is_selected]})

    top_terms = (
        examples.filter("toxic = 1")
        .select("text")
        .mapInArrow(select_top_candidates, "rank BIGINT")
        .groupBy("rank")
        .count()
        .orderBy(desc("count"), "rank")
        .limit(max_terms)
    )
    return candidates[sorted(row.rank for row in top_terms.collect())]


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Replace the binary `text` column with `terms` (ascending vocabulary indices) and `counts`.

    Each word is counted once, under the first matching term. Unmatched words are counted under one
    extra out-of-vocabulary term, which represents ordinary language.
    """

    def vectorise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_lookup = HashSet(vocabulary)
        for chunk in chunk_batches(batches):
            row_indices, term_ids, counts = _count_terms(
                decode_texts(chunk["text"]), term_lookup, len(vocabulary)
            )
            yield (
                chunk.drop_columns("text")
                .append_column(
                    "terms", group_values_by_row(row_indices, term_ids, len(chunk))
                )
                .append_column(
                    "counts", group_values_by_row(row_indices, counts, len(chunk))
                )
            )

    passthrough_ddl = docs.drop("text").schema.toDDL()
    return docs.mapInArrow(
        vectorise_batches,
        f"{passthrough_ddl}, terms ARRAY<BIGINT>, counts ARRAY<BIGINT>",
    )


def _count_terms(
    texts: list[str], term_lookup: HashSet, vocab_size: int
) -> tuple[np.ndarray, ...]:
    """Return text indices, term indices and counts, sorted by text and then by term."""
    word_rows, hashes = hash_words(texts, _STEM_LENGTHS)
    word_term_ids = np.full(len(word_rows), vocab_size)
    for form_hashes in hashes:
        word_indices, term_ids = term_lookup.find(form_hashes)
        word_term_ids[word_indices] = np.minimum(word_term_ids[word_indices], term_ids)
    pair_keys, counts = np.unique(
        word_rows * (vocab_size + 1) + word_term_ids, return_counts=True
    )
    return *np.divmod(pair_keys, vocab_size + 1), counts


def _select_candidate_terms(examples: DataFrame, limit: int) -> np.ndarray:
    """Return the hashes of terms associated with toxicity, highest smoothed toxic rate first."""
    n_texts, n_toxic = examples.agg(count("*"), F.sum("toxic")).first()
    if not n_toxic or n_toxic == n_texts:
        return np.empty(0, np.uint64)
    prior = n_toxic / n_texts
    doc_freq = col("texts")
    toxic_freq = col("toxic")
    g_statistic = 2 * (
        _log_likelihood(toxic_freq, doc_freq)
        + _log_likelihood(n_toxic - toxic_freq, n_texts - doc_freq)
        - _log_likelihood(lit(n_toxic), lit(n_texts))
    )
    ranked_terms = (
        examples.select("text", "toxic")
        .mapInArrow(
            _count_document_frequencies, "term BIGINT, texts BIGINT, toxic BIGINT"
        )
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(
            (toxic_freq >= doc_freq * (1 + prior) / 2)
            & (g_statistic >= _MIN_G_STATISTIC)
        )
        .orderBy(desc((toxic_freq + 2 * prior) / (doc_freq + 2)), "term")
        .limit(limit)
    )
    return np.array([row.term for row in ranked_terms.collect()], np.int64).view(
        np.uint64
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the binomial log-likelihood at the observed rate, handling Spark's null log(0)."""

    def x_log_x(value: Column) -> Column:
        return coalesce(value * log(value), lit(0.0))

    return x_log_x(successes) + x_log_x(trials - successes) - x_log_x(trials)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per chunk, both overall and among toxic texts."""
    for chunk in chunk_batches(batches):
        word_rows, hashes = hash_words(decode_texts(chunk["text"]), _STEM_LENGTHS)
        labels = chunk["toxic"].to_numpy()
        for form_hashes in hashes:
            terms, term_ids = np.unique(form_hashes, return_inverse=True)
            pair_keys, _ = np.unique(
                term_ids * len(chunk) + word_rows, return_counts=True
            )
            term_ids, row_indices = np.divmod(pair_keys, len(chunk))
            yield pa.record_batch(
                {
                    "term": terms.view(np.int64),
                    "texts": np.bincount(term_ids),
                    "toxic": np.bincount(term_ids, labels[row_indices]).astype(
                        np.int64
                    ),
                }
            )
