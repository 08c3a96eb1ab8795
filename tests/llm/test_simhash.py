"""Test SimHash fingerprints, indexing and connected components against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash

from reviewdock.llm.components import connected_components
from reviewdock.llm.plans import simhash_groups
from reviewdock.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
)
from tests.helpers import make_df, sort_rows, collect_sorted_rows
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    reference_connected_components,
    read_table_rows,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_clusters(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_edge_case_fingerprints_match_reference(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (1, "One", "a"),
        (2, "a  B", "a"),
        (3, "a b c d", "a"),
    ]
    expected = sort_rows(
        (doc_id, to_signed_int64(reference_simhash(text))) for doc_id, text, _ in docs
    )
    assert (
        collect_sorted_rows(compute_fingerprints(make_documents_df(spark, docs)))
        == expected
    )


def test_corpus_clusters_match_brute_force(spark, recorded):
    docs = read_table_rows(recorded, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    clusters = reference_clusters(fingerprints, 2)
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", clusters[doc_id])
        for doc_id in fingerprints
    )
    assert collect_sorted_rows(simhash_groups(spark, recorded)) == expected


@pytest.mark.parametrize(("max_distance", "shard_size"), [(2, 16), (3, 256)])
def test_skewed_shards_do_not_drop_edges(spark, max_distance, shard_size):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {}
    for doc_id in rng.sample(range(-5000, 5000), 900):
        flipped_bits = rng.sample(
            rng.choice([range(64), range(48, 64)]), rng.choice([1, 3, 4, 5, 7])
        )
        fingerprints[doc_id] = rng.choice(centres) ^ sum(
            1 << bit for bit in flipped_bits
        )
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()]
    clusters_df = group_fingerprints(
        make_df(spark, rows, "doc_id BIGINT, fingerprint BIGINT"),
        max_distance,
        shard_size,
    )
    expected = reference_clusters(fingerprints, max_distance)
    assert 20 < len(set(expected.values())) < 800
    assert collect_sorted_rows(clusters_df, "doc_id", "component_id") == sorted(
        expected.items()
    )


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(200, 300)),
        (7000, 7000),
        (None, 1),
    ]
    components_df = connected_components(
        make_df(spark, edges, "node BIGINT, peer BIGINT")
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in (*range(201, 300), 999)
    ]
    assert collect_sorted_rows(components_df) == expected


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(5, 3000)
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (11, text.upper(), "a"),
        (10, f"{text} more", "b"),
        (None, text, "c"),
    ]
    docs_df = make_documents_df(spark, docs)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        row for row in docs if row[0] in (None, -7, -5, -2, -1, 10, 2**62, 2**62 + 1)
    }
    assert Counter(
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "source")
    ) == Counter(expected)


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert collect_sorted_rows(drop_near_duplicates(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError):
        group_fingerprints(
            compute_fingerprints(make_documents_df(spark, [])), max_distance=8
        )
