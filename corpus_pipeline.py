"""From raw documents to planned training sequences: clean, detoxify, deduplicate, pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. This script
is part of `reviewdock.llm`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reviewdock.llm.packing import pack_documents
from reviewdock.llm.quality import filter_by_quality
from reviewdock.llm.simhash import drop_near_duplicates
from reviewdock.llm.tables import read_table, read_training_labels
from reviewdock.llm.toxicity import drop_toxic
from reviewdock.storage import ManagedFolder, materialise, create_scratch_folder


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Strip per-source boilerplate and drop null, short, repetitive or boilerplate-heavy texts."""
    return filter_by_quality(docs).withColumn("n_chars", length("text").cast("long"))


def remove_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents classified as toxic by nearest-neighbour vote. No-op without labels."""
    return drop_toxic(docs, read_training_labels(spark, corpus_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence, skipping documents with no words."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each output as Parquet on shared storage."""
    docs = read_table(spark, corpus_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ManagedFolder(scratch_dir, f"{name}-")
        docs = materialise(stage(spark, docs, corpus_dir), stage_dir.location)
        # Delete the previous output so that at most two copies of the corpus exist at any time.
        if previous_dir is not None:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the placements")
    args = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
