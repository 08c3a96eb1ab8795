"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = (
    "count doc kept score fingerprint node root row_key text_key lines words n_tokens cluster "
    "toxic host path rule key digest block set"
).split()


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate deterministic pseudo-word text in which every fourth word is "the"."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices("bdgkmnprstv", k=2) + rng.choices("aeiouy", k=3))

    return " ".join("the" if i % 4 == 0 else generate_word() for i in range(n_words))


EDGE_CASE_DOCUMENTS = [
    (-5, None, None),
    (-4, "", "a"),
    (-3, " \t\r\n\x0b\x0c", "a"),
    (-2, "12 ### <|>", None),
    (-1, "İÉ e\u0301\u00a0X \U0001f600\x00\u2028 \x1c終", "é"),
    (2**62, generate_text(-1, 70_000), "a"),
    (2**62 + 1, "x" * 300_000, "a"),
    (None, generate_text(-2), "a"),
    (-6, generate_text(-3), "a"),
    (-6, generate_text(-3), "a"),
    (-7, generate_text(-3), None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text, source) DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA)).coalesce(2)


def read_table_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using set merging."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
