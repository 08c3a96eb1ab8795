"""Predefined pipelines that run the operators over a full corpus with production settings.

Each takes a SparkSession and the path to a corpus directory. See `tables` for the layout.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from reviewdock.llm.language_id import identify_languages, train_dictionaries
from reviewdock.llm.packing import pack_documents
from reviewdock.llm.pieces import encode_documents
from reviewdock.llm.quality import evaluate_quality
from reviewdock.llm.simhash import near_duplicate_groups
from reviewdock.llm.tables import (
    is_label_holdout,
    is_language_holdout,
    read_table,
    read_training_labels,
)
from reviewdock.llm.toxicity import score_toxicity
from reviewdock.llm.url_filter import (
    BLOCKLIST_WORDS,
    Rule,
    filter_urls,
    build_domain_blocklist,
)
from reviewdock.llm.warc_pages import list_pages, write_pages
from reviewdock.llm.warc_reader import read_archives
from reviewdock.storage import create_scratch_folder

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def document_languages(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Train language identification on 75% of the documents and predict on all of them.

    `lang_pred` is the top prediction regardless of margin. `lang_accepted` is `und` when the margin
    is too small.
    """
    docs = read_table(spark, corpus_path, "documents")
    dictionaries = train_dictionaries(docs.filter(~is_language_holdout()))
    return identify_languages(docs, dictionaries).select(
        "doc_id",
        is_language_holdout().alias("held_out"),
        col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        col("lang").alias("lang_accepted"),
    )


def packed_documents(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Plan 2,048-word training sequences that mix sources and keep near-duplicates apart."""
    docs = read_table(spark, corpus_path, "documents")
    return pack_documents(docs, groups=near_duplicate_groups(docs))


def simhash_groups(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Cluster documents by SimHash of 3-word shingles, linking pairs within Hamming distance 2."""
    groups = near_duplicate_groups(read_table(spark, corpus_path, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Evaluate the quality of every document, using `source` as the host to detect boilerplate."""
    return evaluate_quality(read_table(spark, corpus_path, "documents"))


def toxicity_scores(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Train on 80% of the labels and return a toxicity score and evidence for every document."""
    scores = score_toxicity(
        read_table(spark, corpus_path, "documents"),
        read_training_labels(spark, corpus_path),
    )
    return scores.select(
        "doc_id",
        is_label_holdout().alias("held_out"),
        "score",
        "predicted",
        "vote",
        "evidence",
    )


def piece_encodings(
    spark: SparkSession, corpus_path: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model, check the ids, and decode them again.

    The model is by default `piece_bpe_32k.model` in the folder that `TOKENIZER_DIR` names.
    """
    model_path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    return encode_documents(
        read_table(spark, corpus_path, "documents"), Path(model_path).read_bytes()
    )


def archived_pages(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Write all pages to WARC archives in shared scratch storage and list the records read back."""
    archive_dir = create_scratch_folder(spark) / "archives"
    write_pages(read_table(spark, corpus_path, "pages"), str(archive_dir))
    return list_pages(read_archives(spark, archive_dir.literal))


# Independent DuckDB reference query for `archived_pages`. Assumes URLs need no escaping.
PAGE_RECORDS_SQL = """
    SELECT page_id, payload_bytes, payload_digest,
           if(is_revisit, 'revisit', 'response') AS record_type,
           if(is_revisit, first_id, NULL) AS refers_to,
           coalesce(url, 'about:blank') AS url, true AS digest_ok
    FROM (SELECT *, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
                 min(page_id) OVER (PARTITION BY payload) AS first_id,
                 payload_bytes >= 100 AND page_id > first_id AS is_revisit
          FROM (SELECT *, coalesce(html, '') AS payload FROM pages))"""


def url_verdicts(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Allow or block each URL by `URL_RULES`, falling back to the domain blocklist."""
    pages = read_table(spark, corpus_path, "pages")
    return filter_urls(pages, build_domain_blocklist(pages), URL_RULES)


# Independent DuckDB reference query for `url_verdicts`. Assumes hosts include no username.
URL_VERDICTS_SQL = rf"""
    WITH parts AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages),
    rules (ruling, domain, start) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)})
    SELECT page_id, host, path, domain || start AS rule,
           coalesce(ruling, if(listed, 'block', 'allow')) AS verdict, listed
    FROM (SELECT *, regexp_matches(host, '(^|[.-])({"|".join(BLOCKLIST_WORDS)})(-[^.]*)?\..')
                        AS listed
          FROM parts)
    LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
