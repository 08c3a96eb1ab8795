"""Tests for k-nearest-neighbor toxicity scoring. The insults are made-up words."""

import math
from collections import Counter

import numpy as np
import pytest

from reviewdock.llm.block_max import BlockMaxIndex
from reviewdock.llm.plans import toxicity_scores
from reviewdock.llm.toxicity import drop_toxic, score_toxicity
from tests.helpers import make_df, sort_rows, collect_sorted_rows
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["zlork", "Zlork! quazz", "QUAZZ quazz", "quazz zlork zlork zlork"]
EXAMPLES = [
    (n, f"{generate_text(n, 20 + n)} {INSULTS[n % 4] * (n < 16)}", None)
    for n in range(80)
]
LABELS = [(n, int(n < 16)) for n in range(80)] + [
    (0, 0),
    (0, 1),
    (17, None),
    (None, 1),
    (999, 1),
]


def random_vectors(rng, count, n_terms):
    dense = rng.integers(1, 4, (count, n_terms)) * (rng.random((count, n_terms)) < 0.1)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    return dense, [(np.flatnonzero(row), row[row > 0]) for row in dense]


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_index_search_matches_brute_force(k):
    rng = np.random.default_rng(1)
    dense, vectors = random_vectors(rng, 500, 30)
    index = BlockMaxIndex(vectors, 30, block_size=8)
    for dense_query, query in zip(*random_vectors(rng, 100, 30)):
        scores = (dense @ dense_query).round(12)
        expected_ids = sorted(np.flatnonzero(scores), key=lambda i: (-scores[i], i))[:k]
        actual_ids, actual_scores = index.search(query, k)
        assert actual_ids.tolist() == expected_ids
        assert actual_scores == pytest.approx(scores[expected_ids])


def test_index_search_prunes_low_scoring_blocks(monkeypatch):
    vectors = [(np.array([i // 10, 50]), np.array([0.8, 0.6])) for i in range(500)]
    index = BlockMaxIndex(vectors, 51, 10)
    scored_blocks = []
    score_block = BlockMaxIndex._score_block
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score_block",
        lambda *args: scored_blocks.append(args[2]) or score_block(*args),
    )
    assert index.search(vectors[123], 3)[0].tolist() == [120, 121, 122]
    assert scored_blocks == [12]


def test_votes_and_evidence_match_exact_cosine_similarity(spark):
    docs = [
        *EXAMPLES,
        (100, f"{generate_text(100)} zlork quazz quazz", None),
        (101, generate_text(101), None),
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, docs), make_df(spark, LABELS, LABEL_SCHEMA)
    )
    by_id = {row.doc_id: row for row in scored_df.collect()}

    def count_terms(text):
        words = text.lower().replace("!", "").split()
        return Counter(
            word if word in ("zlork", "quazz") else "other" for word in words
        )

    doc_frequencies = Counter(term for _, text, _ in docs for term in count_terms(text))

    def compute_tfidf(text):
        weights = {
            term: (1 + math.log(n))
            * (1 + math.log((1 + len(docs)) / (1 + doc_frequencies[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    query = compute_tfidf(docs[80][1])
    similarities = [
        (
            sum(weight * query[term] for term, weight in compute_tfidf(text).items()),
            doc_id,
        )
        for doc_id, text, _ in EXAMPLES
    ]
    neighbors = [
        (doc_id, pytest.approx(similarity), 1)
        for similarity, doc_id in sorted(similarities)[:-4:-1]
    ]
    assert list(map(tuple, by_id[100].evidence)) == neighbors
    assert (by_id[100].vote, by_id[100].score) == (1, pytest.approx(17 / 18))
    assert (by_id[101].vote, by_id[101].score) == (0, pytest.approx(1 / 66))
    assert list(map(tuple, by_id[101].evidence)) == [(16, 1, 0)]


def test_held_out_predictions_are_accurate_and_calibrated(spark, recorded_larger):
    corpus_dir = recorded_larger.replace("sf0.01", "sf0.1")
    labels_by_id = dict(read_table_rows(corpus_dir, "labels", "doc_id", "toxic"))
    rows = collect_sorted_rows(
        toxicity_scores(spark, corpus_dir), "doc_id", "held_out", "score", "predicted"
    )
    assert [row[:1] for row in rows] == sorted(
        read_table_rows(corpus_dir, "documents", "doc_id")
    )
    eval_rows = [
        (labels_by_id[doc_id], *rest)
        for doc_id, held_out, *rest in rows
        if held_out and doc_id in labels_by_id
    ]
    labels, scores, predicted = np.array(eval_rows).T
    assert predicted[labels == 1].mean() > 0.85 and predicted[labels == 0].mean() < 0.01
    for label in (0, 1):
        assert (
            abs(scores[predicted == label].mean() - labels[predicted == label].mean())
            < 0.05
        )


def test_drops_only_toxic_rows_from_edge_case_documents(spark):
    toxic_docs = [
        (200, f"{generate_text(7, 20_000)} zlork quazz zlork", "a"),
        (None, "zlorkish quazzes", None),
        (-6, "quazz", "a"),
    ]
    docs_df = make_documents_df(
        spark, [*EXAMPLES, *EDGE_CASE_DOCUMENTS, *toxic_docs, *toxic_docs]
    )
    filtered_df = drop_toxic(docs_df, make_df(spark, LABELS, LABEL_SCHEMA))
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "source") == sort_rows(
        [*EXAMPLES[16:], *EDGE_CASE_DOCUMENTS]
    )


def test_handles_empty_labels_or_documents(spark):
    scored_df = score_toxicity(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS[:4]),
        make_df(spark, [], LABEL_SCHEMA),
    )
    assert collect_sorted_rows(scored_df) == [
        (doc_id, 0, 0, 0, []) for doc_id in range(-5, -1)
    ]
    assert (
        collect_sorted_rows(
            score_toxicity(
                make_documents_df(spark, []), make_df(spark, LABELS, LABEL_SCHEMA)
            )
        )
        == []
    )
