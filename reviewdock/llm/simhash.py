"""Near-duplicate detection with 64-bit SimHash fingerprints and a byte-position index.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An inverted index
on (position, byte) counts the matching bytes of each pair, and the exact distance is computed only
for pairs that reach this minimum.

A single index would have only 2,048 posting lists, each growing linearly with the corpus. It is
therefore split into shards of bounded size, such that any two fingerprints within distance d share
at least one shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    min_by,
    size,
    struct,
)

from reviewdock.llm.batches import (
    select_id_and_binary_text,
    chunk_batches,
    concat_ranges,
    split_batch_by_cost,
)
from reviewdock.llm.columns import text_or_empty
from reviewdock.llm.components import (
    connected_components,
    reduce_to_star_links,
    with_roots,
)
from reviewdock.storage import materialise

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_PAIR_BATCH_SIZE = 1 << 18


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and the SimHash `fingerprint` of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, including duplicates. A text with fewer than
    `shingle_words` words forms a single shingle. Null text or text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            fingerprints = [
                _compute_simhash(text or b"", shingle_words)
                for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return select_id_and_binary_text(docs).mapInArrow(
        fingerprint_batches, "doc_id BIGINT, fingerprint BIGINT"
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, shard_size: int = 256
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in each row's connected component.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and are
    deduplicated before indexing. The result is exact for any `shard_size`, which only bounds the
    work per shard. A row with a null id creates no edges; it gets the component of an identical
    fingerprint if one exists, and null otherwise.
    """
    if max_distance < 0 or max_distance > 7 or shard_size < 4 << max_distance:
        raise ValueError(
            "max_distance must be 0 to 7, and shard_size at least 4 * 2**max_distance"
        )
    fingerprints = materialise(fingerprints.select("doc_id", "fingerprint"))
    nodes = materialise(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
            for chunk in split_batch_by_cost(
                batch, sizes * sizes // 2, _PAIR_BATCH_SIZE
            ):
                node, peer = reduce_to_star_links(
                    *_find_near_duplicate_pairs(chunk["members"], max_distance)
                )
                yield pa.record_batch({"node": node, "peer": peer})

    edges = _build_shards(nodes, max_distance, shard_size).mapInArrow(
        build_edges, "node BIGINT, peer BIGINT"
    )
    components = with_roots(nodes, connected_components(edges))
    return fingerprints.join(components, "fingerprint", "left").select(
        "doc_id", "fingerprint", col("root").alias("component_id")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every document."""
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Ties on id are broken by the smallest text. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    representative_ids = materialise(
        groups.filter("doc_id = component_id").select("doc_id")
    )
    keyed_docs = docs.select("doc_id", struct("*").alias("doc"))
    deduplicated = (
        keyed_docs.join(representative_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by("doc", text_or_empty("doc.text")).alias("doc"))
    )
    return deduplicated.union(keyed_docs.filter("doc_id IS NULL")).select("doc.*")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _build_shards(nodes: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Group nodes into shards of 2 to `shard_size` `members` that match under a bitmask.

    Oversized shards are split with refined masks until they fit. This terminates because members
    are distinct and each round leaves fewer unmasked bits: 32, 16 and then 8 for a distance of 2.
    """
    shard_key = ["mask", "agreed"]
    pending, masks, shards_by_depth = (
        nodes.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refined_masks = [
            lit(_refine_mask(mask, max_distance)).cast("array<long>") for mask in masks
        ]
        refinement_map = map_from_arrays(
            lit(masks).cast("array<long>"), array(*refined_masks)
        )
        entries = pending.drop("agreed").withColumn(
            "mask", explode(refinement_map[col("mask")])
        )
        if shards_by_depth:
            entries = materialise(entries.distinct())
        entries = entries.withColumn(
            "agreed", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized = materialise(
            entries.groupBy(shard_key).count().filter(col("count") > shard_size)
        )
        shards_by_depth.append(
            entries.join(oversized, shard_key, "left_anti").withColumn(
                "depth", lit(len(shards_by_depth))
            )
        )
        pending = entries.join(oversized, shard_key, "left_semi")
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    return (
        reduce(DataFrame.unionByName, shards_by_depth)
        .groupBy("depth", *shard_key)
        .agg(collect_list(struct("node", "fingerprint")).alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return extensions of `mask` such that near-duplicates matching under it match under one.

    The unmasked bits are split into `max_distance` + 2 blocks, so at least two blocks must match.
    """
    unmasked_bits = [bit for bit in range(64) if not mask >> bit & 1]
    block_masks = [
        sum(1 << int(bit) for bit in block)
        for block in np.array_split(unmasked_bits, max_distance + 2)
    ]
    refined_masks = [
        mask | first | second for first, second in combinations(block_masks, 2)
    ]
    return [(value + (1 << 63)) % (1 << 64) - (1 << 63) for value in refined_masks]


def _find_near_duplicate_pairs(
    shards: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node pairs in each shard that pass the shared-byte and Hamming distance checks."""
    members = shards.flatten()
    nodes = members.field("node").to_numpy()
    fingerprints = members.field("fingerprint").to_numpy()
    shard_ids = np.repeat(
        np.arange(len(shards)), pc.list_value_length(shards).to_numpy()
    )
    n_nodes = len(nodes)

    pair_keys = []
    for position_bytes in fingerprints.view(np.uint8).reshape(n_nodes, 8).T:
        posting_keys = shard_ids * 256 + position_bytes
        postings = np.argsort(posting_keys, kind="stable")
        sorted_keys = posting_keys[postings]
        next_indices = np.arange(1, n_nodes + 1)
        n_following = (
            np.searchsorted(sorted_keys, sorted_keys, side="right") - next_indices
        )
        pair_keys.append(
            np.repeat(postings, n_following) * n_nodes
            + postings[concat_ranges(next_indices, n_following)]
        )
    pairs, shared_bytes = np.unique(np.concatenate(pair_keys), return_counts=True)

    left, right = np.divmod(pairs[shared_bytes >= 8 - max_distance], n_nodes)
    is_match = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )
    return nodes[left[is_match]], nodes[right[is_match]]
