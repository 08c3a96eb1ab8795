"""Review table maintenance: label backfill, compaction, deduplication and deletes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewdock.functions.sentiment import Sentiment
from reviewdock.functions.times import utc_date
from reviewdock.functions.urls import is_in_domain
from reviewdock.jobs.archive import delete_lines
from reviewdock.jobs.table_upkeep import (
    backfill_labels,
    compact_table,
    delete_rows,
    roll_up_reviews,
    deduplicate_retried_rows,
)
from reviewdock.plans.sandbox import Sandbox, load_sentiment_function
from reviewdock.plans.shared_sql import (
    CLOCK_SQL,
    LABELLED_SQL,
    PARSED_ARCHIVE_SQL,
    STORED_SQL,
    VALID_DELIVERIES_SQL,
)
from reviewdock.reports.pages import count_label_changes
from reviewdock.sources.capture import Capture

# Default cutoff timestamps for successive rollup runs.
CUTOFFS = tuple(datetime(2024, 1, day, 12, tzinfo=timezone.utc) for day in (10, 20, 20))


def backfill_missing_labels(spark: SparkSession, capture: str) -> DataFrame:
    """Backfill missing labels on scored rows in a copy of the table. Other rows are unchanged."""
    reviews = Sandbox(spark, capture).stored_table()
    backfill_labels(reviews, load_sentiment_function())
    return reviews.read()


BACKFILLED_TABLE_SQL = f"""
    SELECT url, page_score,
           if(due, if(page_score > 5, 'positive', 'negative'), sentiment) AS sentiment,
           if(due, {CLOCK_SQL}, processing_time) AS processing_time
    FROM (SELECT *, sentiment IS NULL AND page_score IS NOT NULL AS due FROM {STORED_SQL})"""


def compact_review_table(spark: SparkSession, capture: str) -> DataFrame:
    """Stream micro-batches into a copy of the table, then compact the resulting small files."""
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.stored_table()
    sandbox.feed(sandbox.labelling_job(reviews), sandbox.topic_in_thirds())
    compact_table(reviews)
    return reviews.read()


STORED_AND_STREAMED_SQL = f"""
    FROM {STORED_SQL} UNION ALL SELECT {LABELLED_SQL}, {CLOCK_SQL} FROM {VALID_DELIVERIES_SQL}"""


def dedupe_stored_reviews(spark: SparkSession, capture: str) -> DataFrame:
    """Deduplicate retried appends into a new table; `copies` counts each row's occurrences."""
    sandbox = Sandbox(spark, capture)
    deduped_table = sandbox.table("cleaned")
    deduped_table.append(deduplicate_retried_rows(sandbox.stored_reviews()))
    return deduped_table.read()


CLEANED_TABLE_SQL = f"""
    SELECT *, count(*) AS copies FROM {STORED_SQL} WHERE processing_time IS NOT NULL GROUP BY ALL
    UNION ALL SELECT *, 1 FROM {STORED_SQL} WHERE processing_time IS NULL"""


def purge_domain_reviews(
    spark: SparkSession, capture: str, domain: str = "test"
) -> DataFrame:
    """Delete the reviews of a domain and its subdomains from the table and the window folders.

    Returns the remaining rows of both stores, tagged with `store_name`. Invalid lines and null
    URLs are retained.
    """
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.stored_table()
    archive = sandbox.archive()
    delete_condition = is_in_domain("url", domain)
    delete_rows(reviews, delete_condition)
    delete_lines(archive, delete_condition)

    table_df = reviews.read().selectExpr("'table' AS store_name", "*")
    archive_df = archive.read_lines().selectExpr(
        "'archive' AS store_name", "window_start", "payload AS line_text"
    )
    return table_df.unionByName(archive_df, allowMissingColumns=True)


_IN_TEST_DOMAIN_SQL = (
    "('.' || lower(regexp_extract(url, '://([^/?#:]*)', 1)) LIKE '%.test')"
)

PURGED_STORES_SQL = f"""
    SELECT 'table' AS store_name, * FROM {STORED_SQL} WHERE {_IN_TEST_DOMAIN_SQL} IS NOT TRUE
    UNION ALL BY NAME
    SELECT 'archive' AS store_name, window_start, line_text FROM {PARSED_ARCHIVE_SQL}
    WHERE {_IN_TEST_DOMAIN_SQL} IS NOT TRUE"""


def roll_up_old_reviews(
    spark: SparkSession, capture: str, cutoffs: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Replace old reviews with daily totals, once per cutoff.

    Returns the rolled-up and retained review counts per page and day.
    """
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.stored_table()
    totals = sandbox.table("daily_totals")
    for cutoff in cutoffs:
        roll_up_reviews(reviews, totals, cutoff)

    review_day = utc_date("processing_time").alias("review_day")
    retained_df = reviews.read().select("url", review_day, lit(1).alias("kept_reviews"))
    combined_df = (
        totals.read().unionByName(retained_df, allowMissingColumns=True).fillna(0)
    )
    return combined_df.groupBy("url", "review_day").sum().toDF(*combined_df.columns)


ROLLED_AND_KEPT_SQL = f"""
    SELECT url, processing_time::DATE AS review_day, count(*) FILTER (is_old) AS rolled_reviews,
           count(*) FILTER (is_old AND page_score > 5) AS rolled_positive,
           count(*) FILTER (is_old AND page_score <= 5) AS rolled_negative,
           count(*) FILTER (is_old IS NOT TRUE) AS kept_reviews
    FROM (SELECT *, processing_time < TIMESTAMP '2024-01-20 12:00:00' AS is_old FROM {STORED_SQL})
    GROUP BY ALL"""


def relabel_impact(spark: SparkSession, capture: str, threshold: int = 6) -> DataFrame:
    """Report how stored labels would change under a different threshold. Nothing is written."""
    return count_label_changes(
        Capture(spark, capture).stored_reviews(), Sentiment(threshold)
    )


LABEL_CHANGES_SQL = """
    SELECT sentiment AS old_sentiment, new_sentiment,
           sentiment IS DISTINCT FROM new_sentiment AS changed,
           count(*) AS reviews, count(DISTINCT url) AS pages
    FROM (SELECT *, CASE WHEN page_score > 6 THEN 'positive'
                         WHEN page_score <= 6 THEN 'negative' END AS new_sentiment
          FROM stored_reviews)
    GROUP BY sentiment, new_sentiment"""
