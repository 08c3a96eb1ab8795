"""Best-fit bin packing of documents into training sequences, with source and cluster constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The pieces are hash-partitioned into shards of bounded size, regardless of source
or cluster, and each shard is packed by best-fit decreasing. Planning does not shuffle any text.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reviewdock.llm.columns import let, text_or_empty, words_of
from reviewdock.storage import materialise

_PLACEMENT_SCHEMA = (
    "doc_id BIGINT, piece_no BIGINT, token_start BIGINT, n_tokens BIGINT, source STRING, "
    "cluster BIGINT, bin_id BIGINT, bin_offset BIGINT"
)


@dataclass(frozen=True)
class PackingRules:
    """Constraints and shard size for bin packing.

    A bin holds up to `capacity` tokens, `max_per_source` pieces per source and one per cluster.
    Each shard has about `shard_pieces` pieces. Larger shards improve utilisation but take longer.
    """

    capacity: int = 2048
    max_per_source: int = 2
    shard_pieces: int = 4096

    def __post_init__(self) -> None:
        if min(self.capacity, self.max_per_source, self.shard_pieces) < 1:
            raise ValueError("packing limits must be positive")


def pack_documents(
    docs_df: DataFrame,
    rules: PackingRules = PackingRules(),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Run `pack` on documents with a `source` column, using word counts as token counts.

    A document's cluster is its smallest `component_id` in `groups` (e.g. near-duplicate groups).
    Documents without one are clustered by text hash, so exact duplicates share a cluster.
    """
    items_df = docs_df.select(
        "doc_id",
        F.size(words_of(text_or_empty())).alias("n_tokens"),
        "source",
        xxhash64(text_or_empty()).alias("cluster"),
    )
    if groups is not None:
        doc_groups_df = materialise(
            groups.groupBy("doc_id").agg(F.min("component_id").alias("group"))
        )
        items_df = items_df.join(doc_groups_df, "doc_id", "left")
        items_df = items_df.withColumn("cluster", coalesce("group", "cluster"))
    return pack(items_df, rules)


def pack(items_df: DataFrame, rules: PackingRules = PackingRules()) -> DataFrame:
    """Assign items with `doc_id`, `n_tokens`, `source` and an integer duplicate `cluster` to bins.

    Returns one row per piece: `doc_id`, `piece_no`, `token_start` and `n_tokens` within the
    document, `source`, `cluster`, `bin_id` and `bin_offset`. Every token is placed exactly once,
    and duplicate rows are treated as separate items. An item with a zero or null token count
    produces one row with a null bin. A null source or cluster is exempt from that constraint. Ties
    are broken by the smaller document id and the older bin, so with unique ids the result does not
    depend on the partitioning.
    """
    items_df = materialise(
        items_df.select(
            col("doc_id").cast("long"),
            greatest(col("n_tokens").cast("long"), lit(0)).alias("length"),
            col("source").cast("string"),
            col("cluster").cast("long"),
            xxhash64("doc_id").alias("id_key"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    n_pieces = greatest(ceil(col("length") / rules.capacity), lit(1))
    n_shards = math.ceil(
        (items_df.agg(F.sum(n_pieces)).first()[0] or 1) / rules.shard_pieces
    )

    # Salt duplicate ids with their row number so they do not all hash to the same shard.
    duplicate_ids_df = materialise(
        items_df.groupBy("id_key").count().filter("count > 1")
    )
    salt = when(col("count").isNotNull(), col("row_no"))
    token_start = col("piece_no") * rules.capacity
    pieces_df = (
        items_df.join(duplicate_ids_df, "id_key", "left")
        .withColumn("piece_no", explode(sequence(lit(0), n_pieces - 1)))
        .select(
            "doc_id",
            "piece_no",
            token_start.alias("token_start"),
            least(col("length") - token_start, lit(rules.capacity)).alias("n_tokens"),
            "source",
            "cluster",
            pmod(xxhash64("id_key", "piece_no", salt), lit(n_shards)).alias("shard"),
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "piece_no", "source", "cluster")
        ]
        shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
        bins = _OpenBins(rules, first_id=shard["shard"][0].as_py() << 32)
        columns = (
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        )
        bin_ids, offsets = zip(*map(bins.place, *columns))
        return (
            shard.drop_columns("shard")
            .append_column("bin_id", pa.array(bin_ids, pa.int64()))
            .append_column("bin_offset", pa.array(offsets, pa.int64()))
        )

    return pieces_df.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def build_packed_sequences(
    docs_df: DataFrame, placements_df: DataFrame, tokens: Column | str
) -> DataFrame:
    """Build packed sequences from each document's `tokens` array according to `placements_df`.

    Returns one row per bin: `bin_id`, the ordered `doc_ids` and `offsets` of its pieces, and its
    `tokens`. Document ids must be unique; documents with a null id are dropped.
    """
    plan = collect_list(
        struct("bin_id", "bin_offset", "token_start", "n_tokens")
    ).alias("plan")
    plans_df = placements_df.filter("bin_id IS NOT NULL").groupBy("doc_id").agg(plan)

    def slice_tokens(doc_tokens: Column) -> Column:
        return transform(
            "plan",
            lambda piece: piece.withField(
                "tokens",
                F.slice(doc_tokens, piece["token_start"] + 1, piece["n_tokens"]),
            ),
        )

    sorted_pieces = sort_array(collect_list(struct("bin_offset", "doc_id", "tokens")))
    return (
        docs_df.select("doc_id", tokens)
        .toDF("doc_id", "whole")
        .join(plans_df, "doc_id")
        .select("doc_id", inline(let(col("whole"), slice_tokens)))
        .groupBy("bin_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "bin_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.bin_offset").alias("offsets"),
            flatten("pieces.tokens").alias("tokens"),
        )
    )


class _OpenBins:
    """Tracks a shard's partially filled bins, sorted by remaining capacity.

    Each bin is a tuple of (remaining capacity, id, source bitmap, cluster bitmap). The source
    bitmap has `max_per_source` slots per source, and the cluster bitmap has one slot per cluster.
    """

    def __init__(self, rules: PackingRules, first_id: int) -> None:
        self._rules = rules
        self._next_id = first_id
        self._open: list[tuple[int, int, int, int]] = []
        self._source_numbers: dict[object, int] = {}
        self._cluster_numbers: dict[object, int] = {}

    def place(
        self, size: int, source: str | None, cluster: int | None
    ) -> tuple[int | None, ...]:
        """Place a piece in the best-fitting eligible bin and return the bin id and offset."""
        if size == 0:
            return None, None
        source_mask = _slot_mask(
            self._source_numbers, source, self._rules.max_per_source
        )
        cluster_mask = _slot_mask(self._cluster_numbers, cluster, 1)
        last_source_slot = source_mask & ~(source_mask >> 1)

        for index in range(bisect_left(self._open, (size,)), len(self._open)):
            remaining, bin_id, sources, clusters = self._open[index]
            if not (sources & last_source_slot or clusters & cluster_mask):
                del self._open[index]
                break
        else:
            remaining = self._rules.capacity
            bin_id = self._next_id
            sources = 0
            clusters = 0
            self._next_id += 1

        if remaining > size:
            free_slots = source_mask & ~sources
            first_free_slot = free_slots & -free_slots
            insort(
                self._open,
                (
                    remaining - size,
                    bin_id,
                    sources | first_free_slot,
                    clusters | cluster_mask,
                ),
            )
        return bin_id, self._rules.capacity - remaining


def _slot_mask(key_to_index: dict[object, int], key: object, n_slots: int) -> int:
    """Return a mask of the `n_slots` adjacent bits assigned to `key`, or 0 for a null key."""
    if key is None:
        return 0
    return ((1 << n_slots) - 1) << (
        n_slots * key_to_index.setdefault(key, len(key_to_index))
    )
