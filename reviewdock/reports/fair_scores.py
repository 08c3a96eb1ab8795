"""Page scores adjusted for publisher bias.

A score is modelled as the global mean plus a page effect plus a publisher effect. The effects are
estimated alternately, each as a damped mean of the residuals left by the other. The reviews are
read once and aggregated to one row per page and publisher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from reviewdock.functions.sentiment import is_score_in_range
from reviewdock.storage import materialise


def compute_adjusted_scores(
    reviews: DataFrame, iterations: int = 10, damping: int = 5
) -> DataFrame:
    """Return the `reviews` count, unadjusted `mean_score` and `adjusted_score` for each `url`.

    Page and publisher effects are materialised so that Spark knows their sizes. It broadcasts them
    only when they are small, and otherwise splits partitions skewed by hot pages and publishers.

    Args:
        reviews: DataFrame with `url`, `page_score` and `publisher_id`. Rows with an out-of-range
            score or a null publisher are ignored.
        iterations: Number of times the page effects are estimated.
        damping: Regularisation strength, as a number of additional reviews with zero effect.
    """
    pair_stats = materialise(
        reviews.filter(is_score_in_range() & col("publisher_id").isNotNull())
        .groupBy("url", "publisher_id")
        .agg(F.count("*").alias("reviews"), F.sum("page_score").alias("score_sum"))
    )
    global_mean = (
        pair_stats.agg(F.sum("score_sum") / F.sum("reviews")).first()[0] or 0.0
    )

    def estimate_effects(df: DataFrame, key: str) -> DataFrame:
        """Estimate the effect per `key`, given the other factor's current `effect` in `df`."""
        count = F.sum("reviews")
        score_sum = F.sum("score_sum")
        residual = (
            score_sum - count * global_mean - F.sum(col("reviews") * col("effect"))
        )
        effect = (residual / (count + damping)).alias("effect")
        return materialise(
            df.groupBy(key).agg(
                count.alias("reviews"), score_sum.alias("score_sum"), effect
            )
        )

    pages = estimate_effects(pair_stats.withColumn("effect", lit(0.0)), "url")
    for _ in range(iterations - 1):
        publishers = estimate_effects(
            pair_stats.join(pages["url", "effect"], "url"), "publisher_id"
        )
        pages = estimate_effects(
            pair_stats.join(publishers["publisher_id", "effect"], "publisher_id"), "url"
        )
    return pages.select(
        "url",
        "reviews",
        expr("score_sum / reviews AS mean_score"),
        (col("effect") + global_mean).alias("adjusted_score"),
    )
