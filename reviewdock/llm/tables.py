"""Corpus table readers and holdout splits.

A corpus is a directory of Parquet tables, each a file or directory named `<table>.parquet`.

| Table | Columns |
| --- | --- |
| `documents` | `doc_id`, `text`, `lang`, `source`, `n_chars` |
| `labels` | `doc_id`, `toxic` |
| `pages` | `page_id`, `url`, `html` |
| `conversations` | `conv_id`, `turn`, `role`, `text` |
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from reviewdock.llm.columns import assign_fold
from reviewdock.storage import escape_glob


def read_table(spark: SparkSession, corpus_path: str, table_name: str) -> DataFrame:
    return spark.read.parquet(
        f"{escape_glob(str(corpus_path).rstrip('/'))}/{table_name}.parquet"
    )


def is_language_holdout() -> Column:
    """Flag the 25% of documents held out from language training to measure accuracy."""
    return assign_fold("doc_id", 4).eqNullSafe(2)


def is_label_holdout() -> Column:
    """Flag the 20% of documents whose labels are held out from training to measure accuracy."""
    return assign_fold("doc_id", 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, corpus_path: str) -> DataFrame:
    return read_table(spark, corpus_path, "labels").filter(~is_label_holdout())
