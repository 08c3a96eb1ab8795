"""Tests for approximate reports and models, checked against brute force or held-out data."""

import re
from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from reviewdock import Ingest, load_function, read_subscription
from reviewdock.functions.learned import train_model
from reviewdock.operators.parse import valid_records
from reviewdock.plans import reports
from reviewdock.plans.row_functions import predict_with_learned_sentiment
from reviewdock.plans.shared_sql import VALID_DELIVERIES_SQL
from reviewdock.reports.fair_scores import compute_adjusted_scores
from reviewdock.sources.capture import Capture
from tests.compare import assert_matches, connect_duckdb
from tests.helpers import (
    STORED_SCHEMA,
    make_delivery,
    make_df,
    get_executed_plan,
    publish,
    review,
    collect_sorted_rows,
)

LEARNED_SENTIMENT_CLASS = "reviewdock.functions.learned.LearnedSentiment"


@pytest.fixture(params=["recorded_larger", "odd"])
def capture(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_pages_is_within_five_percent(spark, capture):
    exact = connect_duckdb(capture).sql(
        f"""SELECT grain, start, count(*), count(DISTINCT url)
            FROM (SELECT url, unnest(['all', 'hour', 'minute']) AS grain,
                         unnest([0, epoch(date_trunc('hour', event_time)), epoch(window_start)])
                             AS start
                  FROM {VALID_DELIVERIES_SQL})
            GROUP BY ALL ORDER BY ALL"""
    )
    estimated = collect_sorted_rows(reports.approx_distinct_pages(spark, capture))
    for (grain, start, count, estimate), expected in zip(
        estimated, exact.fetchall(), strict=True
    ):
        assert (grain, start.timestamp(), count) == expected[:3]
        assert estimate == pytest.approx(expected[3], rel=0.05)


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, capture):
    exact = connect_duckdb(capture).sql(
        """SELECT coalesce(region_name, 'unknown'),
                  list_sort(list(epoch_us(delivery_time) - epoch_us(event_time)))
           FROM review_messages LEFT JOIN publishers USING (publisher_id) GROUP BY 1 ORDER BY 1"""
    )
    estimated = collect_sorted_rows(reports.approx_delivery_lag(spark, capture))
    for (region, count, *quantiles, max_lag), (expected_region, lags) in zip(
        estimated, exact.fetchall(), strict=True
    ):
        assert (region, count, max_lag) == (expected_region, len(lags), lags[-1])
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert lag in lags
            assert bisect_left(lags, lag) / count <= probability + 0.002
            assert bisect_right(lags, lag) / count >= probability - 0.002


def test_adjusted_scores_match_with_auto_broadcast_disabled(spark, odd):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    reviews_df = valid_records(Capture(session, odd).deliveries())
    assert_matches(
        compute_adjusted_scores(reviews_df), reports.ADJUSTED_SCORES_SQL, odd
    )


def test_learned_sentiment_beats_per_host_baseline_on_unseen_reviews(
    spark, recorded_larger
):
    predictions_df = predict_with_learned_sentiment(spark, recorded_larger)
    assert get_executed_plan(predictions_df).count("Join") == 3
    connection = connect_duckdb(recorded_larger)
    connection.register("predicted", predictions_df.toArrow())
    host_sql = "lower(regexp_extract(url, '://([^/?#:]*)', 1)) AS host"
    model_mse, baseline_mse, page_count, is_consistent = connection.sql(
        f"""WITH training AS (
                SELECT {host_sql}, (sentiment = 'positive')::INT AS good FROM stored_reviews
                WHERE url IS NOT NULL AND sentiment IN ('positive', 'negative'))
            SELECT avg((p_positive - truth) ** 2),
                   avg((coalesce(share, (SELECT avg(good) FROM training)) - truth) ** 2),
                   count(DISTINCT url),
                   bool_and((p_positive BETWEEN 0 AND 1
                             AND sentiment = if(p_positive > 0.5, 'positive', 'negative')) IS TRUE)
            FROM (SELECT url, {host_sql}, (page_score > 5)::INT AS truth FROM {VALID_DELIVERIES_SQL})
            LEFT JOIN predicted USING (url)
            LEFT JOIN (SELECT host, avg(good) AS share FROM training GROUP BY host) USING (host)"""
    ).fetchall()[0]
    assert is_consistent and page_count == predictions_df.count()
    assert model_mse < baseline_mse


def test_predictions_match_reference_implementation(spark, odd):
    def get_level_keys(url):
        match = re.search(r"://([^/?#:]*)[^/?#]*(/[^/?#]*)?", url)
        host, path_prefix = (match[1].lower(), match[2] or "") if match else ("", "")
        return host, host + path_prefix, url

    training_rows = [
        (get_level_keys(row["url"]), row["sentiment"] == "positive")
        for row in pq.read_table(f"{odd}/stored_reviews.parquet").to_pylist()
        if row["url"] is not None and row["sentiment"] in ("positive", "negative")
    ]

    def predict(url):
        p_positive = sum(label for _, label in training_rows) / len(training_rows)
        for level, prior_weight in enumerate((2, 20, 20)):
            labels = [
                label
                for keys, label in training_rows
                if keys[level] == get_level_keys(url)[level]
            ]
            p_positive = (sum(labels) + prior_weight * p_positive) / (
                len(labels) + prior_weight
            )
        return (
            url,
            pytest.approx(p_positive),
            "positive" if p_positive > 0.5 else "negative",
        )

    urls = (
        connect_duckdb(odd)
        .sql(f"SELECT DISTINCT url FROM {VALID_DELIVERIES_SQL} ORDER BY url")
        .fetchall()
    )
    assert collect_sorted_rows(predict_with_learned_sentiment(spark, odd)) == [
        predict(url) for (url,) in urls
    ]


def test_saved_model_labels_streaming_reviews(spark, tmp_path, new_table):
    training_rows = [("x://good/a/1", 0, "positive", None)] * 90
    training_rows += [("x://good/b/1", 9, "negative", None)] * 40
    train_model(make_df(spark, training_rows, STORED_SCHEMA), str(tmp_path / "model"))
    urls = ["x://GOOD/a/new", "x://good/b/new", "x://unseen"]
    publish(tmp_path / "topic", [make_delivery(1, payload=review(url)) for url in urls])

    reviews_table = new_table()
    job = Ingest(
        reviews_table,
        function=load_function(LEARNED_SENTIMENT_CLASS, model=str(tmp_path / "model")),
    )
    stream_df = read_subscription(spark, str(tmp_path / "topic"))
    job.start(stream_df, str(tmp_path / "progress")).awaitTermination()
    assert collect_sorted_rows(reviews_table.read(), "url", "sentiment") == list(
        zip(urls, ["positive", "negative", "positive"])
    )
