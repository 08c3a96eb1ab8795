"""Test SpotSigs signatures, similarity and clustering against brute force on unhashed words."""

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql.functions import col, size

from reviewdock.llm.spotsigs import (
    SpotSigsConfig,
    encode_fingerprint,
    group_near_duplicates,
    jaccard_similarity,
    compute_signatures,
)
from tests.helpers import make_df, sort_rows, collect_sorted_rows
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    reference_connected_components,
)


def reference_signatures(text, config=SpotSigsConfig()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchors = set(config.anchors)
    has_no_anchors = anchors.isdisjoint(words)
    signatures, next_words = set(), []
    for i, word in reversed(list(enumerate(words))):
        if word in anchors or has_no_anchors or i == 0:
            signatures.add((word, *next_words[config.distance - 1 :: config.distance]))
        if word not in anchors:
            next_words = [word, *next_words][: config.chain * config.distance]
    return signatures


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"w{rng.random()}"[-6:]
    return " ".join(words[: len(words) - rng.choice([0, 0, 8, 16])])


@pytest.mark.parametrize(
    "spots", [SpotSigsConfig(), SpotSigsConfig(("the", "is"), chain=3, distance=2)]
)
def test_signature_jaccard_similarity_matches_reference(spark, spots):
    rng = random.Random(1)
    base_text = generate_text(1, 100)
    texts = [text for _, text, _ in EDGE_CASE_DOCUMENTS] + [
        "the",
        "the is the",
        "home news shop",
        base_text,
    ]
    texts += [apply_random_edits(base_text, n_edits, rng) for n_edits in range(12)]
    pairs = [
        (n, *pair)
        for n, pair in enumerate([*zip(texts, texts[1:]), *zip(texts, texts)])
    ]
    pairs_df = make_df(spark, pairs, "n INT, a STRING, b STRING").coalesce(2)
    pairs_df = pairs_df.select(
        "n",
        compute_signatures("a", spots).alias("a"),
        compute_signatures("b", spots).alias("b"),
    )
    a, b = col("a"), col("b")
    result_df = pairs_df.select(
        "n",
        size(a),
        encode_fingerprint(a) == encode_fingerprint(b),
        jaccard_similarity(a, b),
        jaccard_similarity(a, b, 0.6),
    )
    expected = []
    for n, *pair in pairs:
        left, right = (reference_signatures(text, spots) for text in pair)
        similarity = jaccard(left, right)
        expected.append(
            (
                n,
                len(left),
                left == right,
                similarity,
                similarity if similarity >= 0.6 else None,
            )
        )
    assert collect_sorted_rows(result_df) == expected


def test_navigation_boilerplate_has_little_effect_on_similarity(spark):
    pages = [
        (
            f"Home | Sport | Shop\n{generate_text(1, 200)}",
            f"Login, Weather. {generate_text(1, 200).upper()}",
        )
    ]
    signatures_df = make_df(spark, pages, "a STRING, b STRING").select(
        compute_signatures("a"), compute_signatures("b")
    )
    [(similarity,)] = collect_sorted_rows(
        signatures_df.toDF("a", "b").select(jaccard_similarity(col("a"), col("b")))
    )
    assert similarity == 50 / 52


def test_clusters_match_brute_force(spark):
    rng = random.Random(2)
    near_duplicates = [
        apply_random_edits(
            generate_text(n % 6, 80 + 20 * (n % 6)), rng.randint(0, 7), rng
        )
        for n in range(150)
    ]
    shared_prefix_texts = [
        f"{generate_text(99, 120)} {generate_text(n, 4 * (n % 8))}"
        for n in range(100, 140)
    ]
    docs = [
        (n, text, None) for n, text in enumerate(near_duplicates + shared_prefix_texts)
    ] + EDGE_CASE_DOCUMENTS
    signatures = {
        doc_id: reference_signatures(text)
        for doc_id, text, _ in docs
        if doc_id is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(signatures, 2)
        if jaccard(signatures[a], signatures[b]) >= 0.8
    ]
    clusters = reference_connected_components(signatures, edges)
    assert 20 < len(set(clusters.values())) < 150
    clusters_df = group_near_duplicates(make_documents_df(spark, docs))
    expected = sort_rows((doc_id, clusters.get(doc_id)) for doc_id, *_ in docs)
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == expected


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        collect_sorted_rows(group_near_duplicates(make_documents_df(spark, []))) == []
    )
    with pytest.raises(ValueError):
        group_near_duplicates(make_documents_df(spark, []), threshold=0)
