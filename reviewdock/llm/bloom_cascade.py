"""Exact set membership using a Bloom filter cascade (Larisch et al., "CRLite", 2017).

The first level stores the included keys. The second stores the first level's false positives from a
known universe, the third stores the included keys that are false positives of the second, and so on
until a level has none. This takes a few bytes per included key, and lookups need no join.

Construction and lookup use only built-in Spark functions.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    when,
    xxhash64,
)

from reviewdock.llm.columns import let
from reviewdock.storage import materialise

# Caps each level's false positive rate at about 1 in 2**7, which keeps the cascade shallow.
_MIN_HASHES = 7


class CascadeTooLargeError(ValueError):
    """The cascade would exceed the size limit for sending it to every executor."""


@dataclass(frozen=True)
class BloomLevel:
    seed: int
    n_hashes: int
    bits: bytes

    def admits(self, key: Column) -> Column:
        def is_bit_set(position: Column) -> Column:
            byte = substring(lit(self.bits), shiftright(position, 3).cast("int") + 1, 1)
            value = F.ascii(decode(byte, "ISO-8859-1"))
            return getbit(value, (position % 8).cast("int")) == 1

        return forall(
            sequence(lit(1), lit(self.n_hashes)),
            lambda hash_index: let(
                _bit_position(key, self.seed, hash_index, len(self.bits)), is_bit_set
            ),
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Test membership of `key`. Exact for included keys, keys in the universe, and null."""
        # Bloom filters have no false negatives, so the first level to reject a key is decisive.
        is_member = when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_member = is_member.when(~level.admits(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    included_df: DataFrame, universe_df: DataFrame, max_bytes: int = 8 << 20
) -> BloomCascade:
    """Build a cascade encoding which `key` values of `universe_df` are in `included_df`.

    Nulls and duplicates do not affect membership. The universe is scanned twice and never shuffled
    in full: only keys that pass the first level are processed further. Each level's size is checked
    before it is built, so the total stays within `max_bytes`.
    """
    included_df = materialise(included_df.select("key").dropna().distinct())
    members_df = included_df
    probe_df = universe_df.select("key").dropna()
    n_members = members_df.count()
    n_probe_keys = probe_df.count()
    levels: list[BloomLevel] = []
    while n_members:
        # Use enough hashes that expected false positives do not outnumber the level's members.
        n_hashes = max(
            _MIN_HASHES, math.ceil(math.log2(max(n_probe_keys / n_members, 1)))
        )
        n_bytes = 8 * math.ceil(n_members * n_hashes / math.log(2) / 64)
        if n_bytes + sum(len(level.bits) for level in levels) > max_bytes:
            raise CascadeTooLargeError(f"the cascade needs more than {max_bytes} bytes")
        levels.append(_build_level(members_df, len(levels), n_hashes, n_bytes))
        false_positives_df = probe_df.filter(levels[-1].admits(col("key")))
        if len(levels) == 1:
            false_positives_df = false_positives_df.distinct().join(
                included_df, "key", "left_anti"
            )
        members_df, probe_df = materialise(false_positives_df), members_df
        n_members, n_probe_keys = members_df.count(), n_members
    return BloomCascade(tuple(levels))


def _build_level(
    keys_df: DataFrame, seed: int, n_hashes: int, n_bytes: int
) -> BloomLevel:
    hash_indices = explode(sequence(lit(1), lit(n_hashes))).alias("number")
    words_df = (
        keys_df.select("key", hash_indices)
        .select(
            _bit_position(col("key"), seed, col("number"), n_bytes).alias("position")
        )
        .groupBy(shiftright("position", 6))
        .agg(expr("bit_or(shiftleft(1L, int(position % 64)))"))
    )
    bits = bytearray(n_bytes)
    for index, word in words_df.collect():
        struct.pack_into("<q", bits, 8 * index, word)
    return BloomLevel(seed, n_hashes, bytes(bits))


def _bit_position(key: Column, seed: int, hash_index: Column, n_bytes: int) -> Column:
    return pmod(xxhash64(lit(seed), hash_index, key), lit(8 * n_bytes))
