"""SpotSigs fingerprinting and matching (Theobald, Siddharth and Paepcke, 2008).

Stop words are common in prose but rare in menus and banners. Each signature combines a stop word
(the anchor) with the next few content words, so a text's signature set reflects only its prose.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    md5,
    mode,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reviewdock.llm.batches import decode_texts, group_values_by_row, chunk_batches
from reviewdock.llm.columns import let, text_or_empty
from reviewdock.llm.components import connected_components, with_roots
from reviewdock.llm.word_hashes import HashSet, hash_words, mix64
from reviewdock.storage import materialise

# Articles, forms of "to be" and common function words in English, German, French and Spanish.
ANCHORS = (
    *"the a an is are was be and of to in that it for with as by this from".split(),
    *"der die das den ein eine ist und zu von mit nicht auf für im".split(),
    *"le la les un une est et de des du en que dans pour".split(),
    *"el los las una es y del por con para se".split(),
)

_POSTING_KEY_COLUMNS = ["partition", "signature"]
# Prevents rounding errors from pruning a pair whose similarity is exactly the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature settings: after each anchor, take `chain` content words with stride `distance`."""

    anchors: tuple[str, ...] = ANCHORS
    chain: int = 2
    distance: int = 1


def compute_signatures(
    text: Column | str, config: SpotSigsConfig = SpotSigsConfig()
) -> Column:
    """Return the distinct signatures of the full text as an ascending array of 64-bit hashes.

    Case and punctuation are ignored. The first word also counts as an anchor, as does every word in
    a text with no anchors, so the set is empty only for null text or text with no words. Chains
    truncated by the end of the text are included.
    """

    @arrow_udf("array<bigint>")
    def spot_signatures(texts: pa.Array) -> pa.Array:
        anchors = HashSet(hash_words(config.anchors)[1][0])
        chunks = chunk_batches([pa.record_batch({"text": texts})])
        signature_sets = [
            _compute_signature_sets(decode_texts(chunk["text"]), anchors, config)
            for chunk in chunks
        ]
        return pa.chunked_array(signature_sets, pa.list_(pa.int64())).combine_chunks()

    return spot_signatures(text_or_empty(text).cast("binary"))


def encode_fingerprint(signature_set: Column) -> Column:
    """Encode a signature set as a string with 16 hex digits per signature."""
    hex_signatures = transform(
        signature_set, lambda signature: lpad(F.hex(signature), 16, "0")
    )
    return concat(lit("spots:"), lower(array_join(hex_signatures, "")))


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket set sizes so that sets with similarity >= `threshold` are at most one bucket apart."""
    return floor(log(greatest(size, lit(1))) / (_EPSILON - math.log(threshold)))


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two sets, or null if it is below `threshold`.

    Two empty sets have similarity 1. The intersection is skipped when the length partitions or
    sizes show that the threshold cannot be met.
    """
    sizes = F.size(left), F.size(right)
    is_candidate = least(*sizes) >= threshold * greatest(*sizes) - _EPSILON
    if threshold > 0:
        partitions = [length_partition(size, threshold) for size in sizes]
        is_candidate = (F.abs(partitions[0] - partitions[1]) <= 1) & is_candidate

    def compute_jaccard(overlap: Column) -> Column:
        similarity = coalesce(
            try_divide(overlap, sizes[0] + sizes[1] - overlap), lit(1.0)
        )
        return when(similarity >= threshold, similarity)

    return when(
        is_candidate, let(F.size(array_intersect(left, right)), compute_jaccard)
    )


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, config: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Cluster documents by linking pairs with a Jaccard similarity of at least `threshold`.

    Returns `doc_id`, `fingerprint` and `class_id`, the smallest id in the connected component.

    Clustering is exact but avoids all-pairs comparison within a near-duplicate group. Each set in a
    posting list is first compared with that list's representative. Only sets outside the list's
    largest cluster are then compared with sets in other clusters. Texts with no words form one
    cluster. A row with a null id creates no edges; it gets the cluster of an identical set if one
    exists, and null otherwise.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    doc_signatures = materialise(
        docs.select(
            "doc_id", compute_signatures("text", config).alias("set")
        ).withColumn("set_key", md5(encode_fingerprint(col("set"))))
    )
    grouped = doc_signatures.dropna().groupBy("set_key")
    signature_sets = materialise(
        grouped.agg(F.min("doc_id").alias("node"), first("set").alias("set"))
    )
    postings = materialise(_build_postings(signature_sets, threshold))

    representatives = (
        postings.filter("leads")
        .groupBy(_POSTING_KEY_COLUMNS)
        .agg(F.min("node").alias("peer"))
    )
    postings = postings.join(materialise(representatives), _POSTING_KEY_COLUMNS)
    roots = connected_components(_verify_pairs(postings, signature_sets, threshold))

    clustered = materialise(with_roots(postings.drop("peer"), roots))
    largest_clusters = materialise(
        clustered.groupBy(_POSTING_KEY_COLUMNS).agg(mode("root", True).alias("root"))
    )
    minority_postings = materialise(
        clustered.join(largest_clusters, [*_POSTING_KEY_COLUMNS, "root"], "left_anti")
    )
    candidate_pairs = _find_cross_class_pairs(minority_postings, clustered, threshold)
    roots = connected_components(
        _verify_pairs(candidate_pairs, signature_sets, threshold).union(roots)
    )

    return doc_signatures.join(
        with_roots(signature_sets.drop("set"), roots), "set_key", "left"
    ).select(
        "doc_id",
        encode_fingerprint(col("set")).alias("fingerprint"),
        col("root").alias("class_id"),
    )


def _build_postings(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest signatures, in its own length partition and the next.

    This is prefix filtering (Xiao et al., 2008): two sets that meet the threshold share a prefix
    signature, and in the smaller set it falls within the shorter prefix flagged by `leads`. This
    avoids pairing texts that only share a common passage.
    """
    signatures = signature_sets.select(
        "node", xxhash64("set_key").alias("variant"), explode("set").alias("signature")
    )
    shared_counts = materialise(
        signatures.groupBy("signature").count().filter("count > 1")
    )
    rarest_first = sort_array(collect_list(struct("count", "signature")))
    size, position = col("size"), col("place")
    prefix = F.slice(
        "ranked", 1, (size - ceil(threshold * size - _EPSILON) + 1).cast("int")
    )
    short_prefix_end = size - ceil(2 * threshold / (1 + threshold) * size - _EPSILON)
    partition = length_partition(size, threshold)
    return (
        signatures.join(shared_counts, "signature", "left")
        .groupBy("node", "variant")
        .agg(rarest_first.alias("ranked"), count("*").alias("size"))
        .select("node", "size", posexplode(prefix).alias("place", "entry"))
        .filter("entry.count IS NOT NULL")
        .select(
            explode(array(partition, partition + 1)).alias("partition"),
            "entry.signature",
            "node",
            "size",
            (size - position).alias("rest"),
            (position <= short_prefix_end).alias("leads"),
        )
    )


def _find_cross_class_pairs(
    minority_postings: DataFrame, postings: DataFrame, threshold: float
) -> DataFrame:
    """Return cross-cluster pairs that share a posting list and pass the positional filter."""
    peers = postings.withColumnsRenamed(
        {name: f"peer_{name}" for name in ("root", "leads", "size", "rest")}
        | {"node": "peer"}
    )
    min_overlap = (
        threshold / (1 + threshold) * (col("size") + col("peer_size")) - _EPSILON
    )
    return (
        minority_postings.filter("leads")
        .join(peers, _POSTING_KEY_COLUMNS)
        .union(
            minority_postings.filter("NOT leads").join(
                peers.filter("peer_leads"), _POSTING_KEY_COLUMNS
            )
        )
        .filter(
            (col("root") != col("peer_root"))
            & (least("rest", "peer_rest") >= min_overlap)
        )
    )


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    return (
        pairs.select("node", "peer")
        .filter("node != peer")
        .distinct()
        .join(signature_sets.select("node", "set"), "node")
        .join(signature_sets.select("node", "set").toDF("peer", "peer_set"), "peer")
        .filter(jaccard_similarity(col("set"), col("peer_set"), threshold).isNotNull())
        .select("node", "peer")
    )


def _compute_signature_sets(
    texts: list[str], anchors: HashSet, config: SpotSigsConfig
) -> pa.ListArray:
    word_rows, (word_hashes,) = hash_words(texts)
    is_anchor = np.zeros(len(word_hashes), bool)
    is_anchor[anchors.find(word_hashes)[0]] = True
    has_no_anchor = np.bincount(word_rows[is_anchor], minlength=len(texts)) == 0
    chain_starts = np.flatnonzero(
        is_anchor | has_no_anchor[word_rows] | (np.diff(word_rows, prepend=-1) > 0)
    )

    # Append a sentinel that belongs to no text to terminate chains that run past the last text.
    content_hashes = np.append(word_hashes[~is_anchor], np.uint64(0))
    content_rows = np.append(word_rows[~is_anchor], -1)
    next_content_indices = np.cumsum(~is_anchor)[chain_starts]
    row_indices = word_rows[chain_starts]
    chains = word_hashes[chain_starts]
    for step in range(1, config.chain + 1):
        indices = np.minimum(
            next_content_indices + step * config.distance - 1, len(content_hashes) - 1
        )
        chains = np.where(
            content_rows[indices] == row_indices,
            mix64(chains) + content_hashes[indices],
            chains,
        )

    chains = chains.view(np.int64)
    order = np.lexsort((chains, row_indices))
    row_indices = row_indices[order]
    chains = chains[order]
    is_first = (np.diff(row_indices, prepend=-1) != 0) | (
        np.diff(chains, prepend=0) != 0
    )
    return group_values_by_row(row_indices[is_first], chains[is_first], len(texts))
