"""Plans that apply built-in, user-defined and identity row functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reviewdock.functions.learned import PREDICTED_REVIEW, train_model
from reviewdock.functions.loading import load_function
from reviewdock.jobs.ingest import Ingest
from reviewdock.operators.apply import apply_function
from reviewdock.operators.parse import valid_records
from reviewdock.plans.sandbox import Sandbox, load_sentiment_function
from reviewdock.plans.shared_sql import (
    CLOCK_SQL,
    PARSED_ARCHIVE_SQL,
    STORED_SQL,
    UNLABELLED_SQL,
    VALID_DELIVERIES_SQL,
    VALID_LINES_SQL,
)
from reviewdock.schema import STORED_REVIEW
from reviewdock.sources.capture import Capture
from reviewdock.storage import materialise

_EXAMPLES_MODULE = "reviewdock.examples.row_functions"


def label_sentiment(spark: SparkSession, capture: str) -> DataFrame:
    """Label each valid delivery as positive if its score is above 5, and negative otherwise."""
    labelled_df = apply_function(
        valid_records(Capture(spark, capture).deliveries()), load_sentiment_function()
    )
    return labelled_df.select("message_id", "url", "page_score", "sentiment")


DELIVERY_LABELS_SQL = (
    f"SELECT message_id, url, page_score, sentiment FROM {VALID_DELIVERIES_SQL}"
)


def set_fields(spark: SparkSession, capture: str) -> DataFrame:
    """Overwrite the label and processing time of every stored review.

    Other fields and the column order are preserved.
    """
    return apply_function(
        Capture(spark, capture).stored_reviews(),
        load_sentiment_function(),
        STORED_REVIEW,
    )


RELABELLED_TABLE_SQL = f"""
    SELECT url, page_score,
           CASE WHEN page_score > 5 THEN 'positive' WHEN page_score <= 5 THEN 'negative' END
               AS sentiment,
           {CLOCK_SQL} AS processing_time
    FROM stored_reviews"""


def add_processing_time(spark: SparkSession, capture: str) -> DataFrame:
    """Label the stream, taking the processing time from the system clock for each micro-batch."""
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.table(keep=["message_id", "event_time"])
    sandbox.feed(sandbox.labelling_job(reviews, clock=None), sandbox.topic_in_thirds())
    return reviews.read().withColumn("page_score", col("page_score").cast("int"))


def identity_udf(
    spark: SparkSession, capture: str, function_name: str | None = None
) -> DataFrame:
    """Re-ingest archived output with no row function, dropping its labels and processing times."""
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.table()
    job = Ingest(
        reviews, function=load_function(function_name), rejects=sandbox.rejects
    )
    job.run(sandbox.from_text_files(sandbox.archived_lines()))
    return reviews.read()


UNLABELLED_ARCHIVE_SQL = f"""
    SELECT url, page_score::BIGINT AS page_score, {UNLABELLED_SQL}
    FROM {PARSED_ARCHIVE_SQL} WHERE is_valid"""


def apply_row_udf(spark: SparkSession, capture: str) -> DataFrame:
    """Apply a Python UDF that strips the query string and fragment from each stored review URL."""
    function = load_function(f"{_EXAMPLES_MODULE}.StripUrl", strict=True)
    return apply_function(
        Capture(spark, capture).stored_reviews(), function, STORED_REVIEW
    )


STRIPPED_URLS_SQL = f"""
    SELECT * REPLACE (trim(regexp_extract(url, '^[^?#]*'), ' ') AS url) FROM {STORED_SQL}"""


def apply_named_udf(spark: SparkSession, capture: str) -> DataFrame:
    """Count reviews per score and label for three runs that each load a function by name.

    The `shipped` function loads successfully. The `unknown_name` and `setup_fails` functions fail
    to load, so those runs log an error and leave their rows unlabelled.
    """
    function_names = {
        "shipped": f"{_EXAMPLES_MODULE}.ThreeWaySentiment",
        "unknown_name": f"{_EXAMPLES_MODULE}.FiveWaySentiment",
        "setup_fails": f"{_EXAMPLES_MODULE}.FlagListedPages",
    }
    valid_df = materialise(
        valid_records(Capture(spark, capture).uploaded_lines().select("payload"))
    )
    run_dfs = [
        apply_function(valid_df, load_function(name)).withColumn("run_name", lit(run))
        for run, name in function_names.items()
    ]
    output_df = reduce(DataFrame.unionByName, run_dfs)
    return output_df.groupBy("run_name", "page_score", "sentiment").agg(
        count("*").alias("reviews")
    )


LABELS_PER_RUN_SQL = f"""
    SELECT run_name, page_score,
           CASE WHEN run_name != 'shipped' THEN NULL WHEN page_score < 4 THEN 'negative'
                WHEN page_score > 6 THEN 'positive' ELSE 'neutral' END AS sentiment,
           count(*) AS reviews
    FROM (SELECT page_score, unnest(['shipped', 'unknown_name', 'setup_fails']) AS run_name
          FROM {VALID_LINES_SQL})
    GROUP BY run_name, page_score"""


def set_up_function_on_workers(spark: SparkSession, capture: str) -> DataFrame:
    """Ingest the uploaded lines with two named functions whose setup depends on where it runs.

    The `workers_only` setup succeeds only in a task, and rows are timestamped with the executor's
    clock. The `launcher_only` setup succeeds only on the driver, so tasks log an error and pass
    rows through unchanged.
    """
    sandbox = Sandbox(spark, capture)
    function_names = {
        "workers_only": "TaskSentiment",
        "launcher_only": "SessionSentiment",
    }
    run_dfs = []
    for run, name in function_names.items():
        reviews = sandbox.table(run, keep=["file_id", "line_no"])
        rejects = sandbox.table(f"{run}_rejects")
        function = load_function(f"{_EXAMPLES_MODULE}.{name}")
        Ingest(reviews, function=function, rejects=rejects).run(
            sandbox.uploaded_lines()
        )
        run_dfs.append(reviews.read().select(lit(run).alias("run_name"), "*"))
    return reduce(DataFrame.unionByName, run_dfs)


def conform_udf_output(spark: SparkSession, capture: str) -> DataFrame:
    """Clamp scores to 0-10 with a UDF that must conform to the schema and receives no metadata."""
    function = load_function(f"{_EXAMPLES_MODULE}.LimitToScale", strict=True)
    return apply_function(
        valid_records(Capture(spark, capture).uploaded_lines()), function
    )


CLAMPED_SCORES_SQL = f"""
    SELECT file_id, line_no, url, least(greatest(page_score, 0), 10) AS page_score, {UNLABELLED_SQL}
    FROM {VALID_LINES_SQL}"""


def isolate_function_errors(spark: SparkSession, capture: str) -> DataFrame:
    """Ingest with a UDF that raises on some rows, marking each valid line `loaded` or `failed`."""
    sandbox = Sandbox(spark, capture)
    reviews = sandbox.table(keep=["file_id", "line_no"])
    errors = sandbox.table("errors")
    function = load_function(f"{_EXAMPLES_MODULE}.label_or_refuse", strict=True)
    Ingest(reviews, function=function, rejects=sandbox.rejects, errors=errors).run(
        sandbox.uploaded_lines()
    )

    loaded_df, failed_df = (
        table.read().select(
            "file_id",
            "line_no",
            lit(outcome).alias("outcome"),
            "url",
            "page_score",
            "sentiment",
        )
        for table, outcome in ((reviews, "loaded"), (errors, "failed"))
    )
    return loaded_df.unionByName(failed_df)


LINE_OUTCOMES_SQL = f"""
    SELECT file_id, line_no, if(accepted, 'loaded', 'failed') AS outcome, url,
           page_score::BIGINT AS page_score, if(accepted, sentiment, NULL) AS sentiment
    FROM (SELECT *, url != '' AND page_score BETWEEN 0 AND 10 AS accepted FROM {VALID_LINES_SQL})"""


def predict_with_learned_sentiment(spark: SparkSession, capture: str) -> DataFrame:
    """Train and save a model on the stored labels, then predict for each page in the stream."""
    sandbox = Sandbox(spark, capture)
    model_path = sandbox.folder / "model"
    train_model(sandbox.stored_reviews(), str(model_path))
    function = load_function(
        "reviewdock.functions.learned.LearnedSentiment",
        strict=True,
        model=model_path.literal,
    )
    # The prediction depends only on the URL, so deduplicate to score each page once.
    pages_df = valid_records(sandbox.deliveries(), PREDICTED_REVIEW).dropDuplicates(
        ["url"]
    )
    predictions_df = apply_function(pages_df, function, PREDICTED_REVIEW)
    return predictions_df.select("url", "p_positive", "sentiment")
