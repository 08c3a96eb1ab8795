"""Plans for dead-lettering invalid input with a reject reason and repairing it where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reviewdock.jobs.side_outputs import repair_rejects
from reviewdock.plans.sandbox import Sandbox, load_sentiment_function
from reviewdock.plans.shared_sql import (
    PARSED_DELIVERIES_SQL,
    PARSED_LINES_SQL,
    as_int,
    as_text,
    extract_json_field,
)


def dead_letter_stream(spark: SparkSession, capture: str) -> DataFrame:
    """Stream to a table without failing on invalid input; return the dead letters with reasons."""
    sandbox = Sandbox(spark, capture)
    sandbox.drain(sandbox.labelling_job(sandbox.table()))
    return sandbox.rejects.read().select(
        "message_id", "delivery_time", "payload", "reason"
    )


DEAD_LETTERS_SQL = rf"""
    SELECT message_id, delivery_time, payload,
           CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
                WHEN doc IS NULL THEN 'malformed' WHEN fit_url IS NULL THEN 'bad_url'
                WHEN sent_score IS NULL THEN 'missing_score' ELSE 'bad_score' END AS reason
    FROM {PARSED_DELIVERIES_SQL} WHERE NOT is_valid"""


def repair_dead_letters(spark: SparkSession, capture: str) -> DataFrame:
    """Load the uploaded lines, then repair the rejected ones and append them to the same table.

    Returns the repaired reviews, identified by a non-null `item_no` (1-based array position, or 1).
    """
    sandbox = Sandbox(spark, capture)
    reviews_table = sandbox.table(keep=["file_id", "line_no", "item_no"])
    lines_df = sandbox.uploaded_lines().withColumn("item_no", lit(None).cast("int"))
    sandbox.labelling_job(reviews_table).run(lines_df)
    repair_rejects(sandbox.rejects, reviews_table, load_sentiment_function())
    repaired_df = (
        reviews_table.read().filter("item_no IS NOT NULL").drop("processing_time")
    )
    return repaired_df.withColumn("item_no", col("item_no").cast("int"))


REPAIRED_REVIEWS_SQL = f"""
    WITH rejected AS (
        SELECT file_id, line_no, if(json LIKE '[%]', json_extract(json, '$[*]'), [doc]) AS items
        FROM {PARSED_LINES_SQL} WHERE NOT is_valid),
    candidates AS (
        SELECT *, coalesce({extract_json_field("item", "url")}, {extract_json_field("item", "URL")}) AS sent_url,
               coalesce({extract_json_field("item", "page_score")}, {extract_json_field("item", "pageScore")}) AS sent_score
        FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
              FROM rejected))
    SELECT file_id, line_no, item_no, {as_text("sent_url")} AS url,
           ({as_int("sent_score")})::BIGINT AS page_score,
           if(page_score > 5, 'positive', 'negative') AS sentiment
    FROM candidates WHERE url IS NOT NULL AND page_score IS NOT NULL"""
