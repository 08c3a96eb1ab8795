"""A row function that predicts sentiment from the URL alone, trained on stored labels.

The model counts positive reviews at four levels: global, host, section and page. Predictions use
hierarchical smoothing: starting from the global positive rate, each finer level updates the
estimate with its own rate, weighted by its review count. Unseen pages therefore fall back to the
estimate for their section or host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from reviewdock.functions.base import ColumnFunction
from reviewdock.functions.sentiment import NEGATIVE, POSITIVE, sentiment_label
from reviewdock.functions.urls import extract_host, extract_section
from reviewdock.schema import PAGE_REVIEW, RecordSchema

PREDICTED_REVIEW = RecordSchema(
    parsed=PAGE_REVIEW.parsed,
    derived=StructType().add("p_positive", DoubleType()).add("sentiment", StringType()),
    reasons=PAGE_REVIEW.reasons,
)

# Pseudo-count for each level: the weight of the parent level's estimate, measured in reviews.
_PRIOR_WEIGHTS = {"host": 2, "section": 20, "page": 20}


def train_model(reviews_df: DataFrame, model_dir: str) -> None:
    """Count rows labelled exactly `positive` or `negative` and write the counts to a new folder."""
    page_counts = (
        reviews_df.filter(
            col("url").isNotNull() & col("sentiment").isin(POSITIVE, NEGATIVE)
        )
        .groupBy("url")
        .agg(
            count("*").alias("reviews"),
            count_if(col("sentiment") == POSITIVE).alias("positive"),
        )
    )
    keys = {"all": lit(""), **_url_feature_keys(col("url"))}
    levels = [
        struct(lit(name).alias("level"), key.alias("key")) for name, key in keys.items()
    ]
    counts = (
        page_counts.select(inline(array(*levels)), "reviews", "positive")
        .groupBy("level", "key")
        .agg(*(F.sum(name).alias(name) for name in ("reviews", "positive")))
    )
    counts.write.partitionBy("level").parquet(model_dir)


class LearnedSentiment(ColumnFunction):
    """Predicts `sentiment`, and `p_positive` if the record has that field, from a saved model.

    The model grows with the number of pages, so it is kept as a DataFrame. Spark broadcasts a level
    only if it is small enough. Otherwise it uses a shuffle join and splits partitions skewed by hot
    hosts and pages.
    """

    def __init__(self, model: str) -> None:
        schema = "key STRING, reviews BIGINT, positive BIGINT, level STRING"
        self._counts = SparkSession.active().read.schema(schema).parquet(model)

    def lookups(
        self, row: dict[str, Column]
    ) -> list[tuple[DataFrame, dict[str, Column]]]:
        return [
            (self._level(level), {f"{level}_key": key})
            for level, key in _url_feature_keys(row["url"]).items()
        ]

    def apply(self, row: dict[str, Column]) -> dict[str, Column]:
        global_rate_row = (
            self._level("all").selectExpr("all_positive / all_reviews").first()
        )
        p_positive = lit(0.5 if global_rate_row is None else global_rate_row[0])
        for level, weight in _PRIOR_WEIGHTS.items():
            n_positive = zeroifnull(f"{level}_positive")
            n_reviews = zeroifnull(f"{level}_reviews")
            p_positive = (n_positive + p_positive * weight) / (n_reviews + weight)
        predictions = {
            "p_positive": p_positive,
            "sentiment": sentiment_label(p_positive > 0.5),
        }
        return {name: predictions.get(name, value) for name, value in row.items()}

    def _level(self, level: str) -> DataFrame:
        counts = self._counts.filter(col("level") == level).drop("level")
        return counts.toDF(*(f"{level}_{name}" for name in counts.columns))


def _url_feature_keys(url: Column) -> dict[str, Column]:
    return {"host": extract_host(url), "section": extract_section(url), "page": url}
