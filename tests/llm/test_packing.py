"""Tests for best-fit bin packing with source and cluster constraints."""

import random
from collections import Counter, defaultdict

import pytest

from reviewdock.llm.columns import text_or_empty, words_of
from reviewdock.llm.packing import (
    PackingRules,
    build_packed_sequences,
    pack,
    pack_documents,
)
from reviewdock.llm.plans import packed_documents
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)

ITEM_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, source STRING, cluster BIGINT"


def assert_valid_packing(placements, rules):
    """Assert that every bin is contiguous, within capacity and conflict-free. Return the bins."""
    bins = defaultdict(list)
    for chunk in placements:
        assert (chunk.bin_id is None) == (chunk.n_tokens == 0)
        if chunk.n_tokens:
            bins[chunk.bin_id].append(chunk)
    for chunks in bins.values():
        used_tokens = 0
        for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
            assert chunk.bin_offset == used_tokens
            used_tokens += chunk.n_tokens
        assert used_tokens <= rules.capacity
        for column, limit in (("source", rules.max_per_source), ("cluster", 1)):
            counts = Counter(
                chunk[column] for chunk in chunks if chunk[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return bins


def test_packing_matches_brute_force_best_fit(spark):
    rng = random.Random(1)
    rules = PackingRules(capacity=50)
    items = [
        (
            doc_id,
            rng.randint(1, 35),
            rng.choice([*"aabc", None]),
            rng.choice([1, 1, 2, 3, None]),
        )
        for doc_id in range(400)
    ]
    bins, expected = [], {}
    for item in sorted(items, key=lambda item: (-item[1], item[0])):
        doc_id, n_tokens, source, cluster = item
        candidate_bins = [
            (free_space, bin_id)
            for bin_id, bin_items in enumerate(bins)
            if (free_space := rules.capacity - sum(other[1] for other in bin_items))
            >= n_tokens
            and (source is None or [other[2] for other in bin_items].count(source) < 2)
            and (cluster is None or cluster not in [other[3] for other in bin_items])
        ]
        if not candidate_bins:
            bins.append([])
        free_space, bin_id = min(
            candidate_bins, default=(rules.capacity, len(bins) - 1)
        )
        bins[bin_id].append(item)
        expected[doc_id] = (doc_id, bin_id, rules.capacity - free_space)
    placements_df = pack(make_df(spark, items, ITEM_SCHEMA).repartition(5), rules)
    assert collect_sorted_rows(
        placements_df, "doc_id", "bin_id", "bin_offset"
    ) == sorted(expected.values())


def test_distributes_skewed_id_source_and_cluster_across_shards(spark):
    rules = PackingRules(capacity=10, shard_pieces=100)
    items = [(7, 3, "hot", 1)] * 600 + [(8, None, "a", 2), (9, -1, "a", 3)]
    placements = pack(make_df(spark, items, ITEM_SCHEMA), rules).collect()
    assert (
        len(assert_valid_packing(placements, rules)) == 600 and len(placements) == 602
    )
    assert (
        max(Counter(row.bin_id >> 32 for row in placements if row.n_tokens).values())
        < 140
    )


def test_packs_every_token_of_edge_case_documents_exactly_once(spark):
    placements = pack_documents(make_documents_df(spark, EDGE_CASE_DOCUMENTS)).collect()
    assert_valid_packing(placements, PackingRules())
    expected = Counter()
    for doc_id, text, _ in EDGE_CASE_DOCUMENTS:
        n_tokens = len((text or "").encode().split())
        expected.update(
            (doc_id, start, min(2048, n_tokens - start))
            for start in range(0, max(n_tokens, 1), 2048)
        )
    assert (
        Counter((row.doc_id, row.token_start, row.n_tokens) for row in placements)
        == expected
    )


def test_packs_corpus_with_high_bin_utilisation(spark, recorded_larger):
    placements = packed_documents(spark, recorded_larger).collect()
    bins = assert_valid_packing(placements, PackingRules())
    rows = read_table_rows(recorded_larger, "documents", "text")
    n_words = sum(len(text.encode().split()) for (text,) in rows)
    assert sum(row.n_tokens for row in placements) == n_words > 0.97 * 2048 * len(bins)


def test_documents_in_same_group_never_share_a_bin(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id % 4), None) for doc_id in range(1, 6)]
    )
    groups_df = make_df(
        spark, [(2, 2), (3, 2), (3, 2), (4, 4)], "doc_id BIGINT, component_id BIGINT"
    )
    placements_df = pack_documents(docs_df, groups=groups_df)
    assert collect_sorted_rows(placements_df, "doc_id", "bin_id") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 0),
        (5, 1),
    ]


def test_packed_sequences_match_placements(spark):
    first_tokens = generate_text(1, 13).split()
    second_tokens = generate_text(2, 6).split()
    docs_df = make_documents_df(
        spark,
        [
            (1, " ".join(first_tokens), "a"),
            (2, " ".join(second_tokens), "b"),
            (3, None, "c"),
        ],
    )
    placements_df = pack_documents(docs_df, PackingRules(capacity=10))
    assert collect_sorted_rows(
        build_packed_sequences(docs_df, placements_df, words_of(text_or_empty()))
    ) == [
        (0, [1], [0], first_tokens[:10]),
        (1, [2, 1], [0, 6], second_tokens + first_tokens[10:]),
    ]


def test_handles_empty_input_and_rejects_invalid_capacity(spark):
    assert collect_sorted_rows(pack_documents(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError):
        PackingRules(capacity=0)
