"""Evaluate the models on held-out years and check that predictions do not depend on row order or future data."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from annalake.learning.churn import churn_score
from annalake.learning.forecast import FORECAST_MODEL, billing_forecast, fit_growth
from annalake.learning.models import load_model
from annalake.learning.routing import ROUTING_MODEL, issue_service_routing
from annalake.learning.segments import SEGMENT_MODEL, usage_segments
from annalake.mart.measures import MEASURES
from annalake.mart.sql import USER_YEAR_MEASURES
from annalake.ods.sql import CURRENT_TICKETS, EXTRACTS, LIVE_BILLS
from annalake.sources.feeds import BILLING, FEEDS, ISSUE, MASTER
from annalake.sources.tables import Warehouse
from tests.support.compare import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.support.feeds import at, write_feeds

FEATURES_SQL = f"SELECT billing_year AS run_year, * FROM ({USER_YEAR_MEASURES}) WHERE billing_year = year(tech_dt)"

# Maps each model to its prediction column and the reference SQL that its other columns must match exactly.
EXACT_PARTS = {
    churn_score: (
        "score",
        f"""SELECT user_id, max(run_year) < 2017 AS churned FROM ({EXTRACTS})
            GROUP BY user_id HAVING bool_or(run_year = 2016)""",
    ),
    billing_forecast: (
        "forecast",
        f"""SELECT user_id, coalesce(sum(amount) FILTER (b.run_year = 2016), 0) AS last_year,
                   coalesce(sum(amount) FILTER (b.run_year = 2017), 0) AS actual
            FROM ({EXTRACTS}) e LEFT JOIN ({LIVE_BILLS}) b USING (user_id) WHERE e.run_year = 2016 GROUP BY user_id""",
    ),
    usage_segments: ("segment", f"SELECT run_year, user_id FROM ({FEATURES_SQL})"),
    issue_service_routing: (
        "predicted",
        f"""SELECT issue_nkey, lower(trim(service, ' ')) AS label FROM ({CURRENT_TICKETS})
            WHERE service IS NULL OR start_time IS NULL OR year(start_time) >= 2017""",
    ),
}


@pytest.fixture(scope="module")
def large(test_data):
    return str(test_data / "sf0.1")


def write_shuffled_feeds(source, output_dir, get_predicate=lambda feed: "true"):
    """Filter each feed by the SQL from ``get_predicate``, reorder its rows and write them to three files."""
    connection = connect_duckdb(source)
    for feed in FEEDS:
        (output_dir / f"{feed.table}.parquet").mkdir()
        for part in range(3):
            query = f"FROM {feed.table} t WHERE {get_predicate(feed)} AND hash(t) % 3 = {part} ORDER BY hash(t)"
            connection.execute(
                f"COPY ({query}) TO '{output_dir}/{feed.table}.parquet/{part}.parquet'"
            )
    return str(output_dir)


@pytest.fixture(scope="module")
def shuffled(large, tmp_path_factory):
    return write_shuffled_feeds(large, tmp_path_factory.mktemp("shuffled"))


@pytest.fixture(scope="module")
def without_future(large, tmp_path_factory):
    def get_cutoff_predicate(feed):
        return "snapshot_year < 2017" if feed is MASTER else "year(load_dttm) < 2017"

    return write_shuffled_feeds(
        large, tmp_path_factory.mktemp("past"), get_cutoff_predicate
    )


@pytest.fixture(scope="module")
def single_subscriber(tmp_path_factory):
    bill = {
        "user_id": 1,
        "billing_period": "2016-05",
        "amount": Decimal(5),
        "created_at": at("2016-05-05"),
    }
    rows_by_feed = {
        MASTER: [
            {"user_id": 1, "hashsum": "x", "snapshot_year": year}
            for year in (2015, 2016)
        ],
        BILLING: [bill],
        ISSUE: [
            {"hashsum": "a", "service": "tv", "start_time": at("2015-05-05")},
            {"hashsum": "b"},
        ],
    }
    return write_feeds(tmp_path_factory.mktemp("single"), rows_by_feed)


@pytest.mark.parametrize("feeds", ["awkward", "single_subscriber", "empty"])
@pytest.mark.parametrize("model", EXACT_PARTS)
def test_every_row_gets_a_prediction(spark, request, model, feeds):
    source = request.getfixturevalue(feeds)
    prediction_column, reference_sql = EXACT_PARTS[model]
    result_df = model(spark, source)
    assert_matches_sql(result_df.drop(prediction_column), reference_sql, source)
    assert result_df.dropna(subset=prediction_column).count() == result_df.count()


def test_churn_scores_meet_auc_threshold_without_data_leakage(
    spark, large, without_future
):
    scores = churn_score(spark, large).collect()
    churned_scores, retained_scores = (
        np.array([row.score for row in scores if row.churned is label])
        for label in (True, False)
    )
    assert (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2 >= 0.75
    assert all(0 <= row.score <= 1 for row in scores)
    assert_rows_equal(
        churn_score(spark, without_future).drop("churned"),
        [(row.user_id, row.score) for row in scores],
    )


def test_forecast_beats_prior_year_baseline_without_data_leakage(
    spark, large, without_future, tmp_path
):
    rows = billing_forecast(spark, large, folder=str(tmp_path)).collect()
    _, last_year, actual, forecast = np.array(rows, dtype=float).T
    assert np.median(abs(forecast - actual)) < 0.8 * np.median(abs(last_year - actual))
    assert not Warehouse(spark, str(tmp_path)).read(FORECAST_MODEL).isEmpty()
    cutoff_forecast_df = billing_forecast(spark, without_future).select(
        "user_id", "forecast"
    )
    assert_rows_equal(cutoff_forecast_df, [(row.user_id, row.forecast) for row in rows])


def test_fit_growth_returns_exact_unclipped_median(spark, any_split):
    growth_factors = [
        *((0, 25.0) for _ in range(60)),
        (1, -3.0),
        (1, -2.0),
        (1, 7.0),
        *((2, n / 4096) for n in range(1, 41)),
    ]
    rows = [
        row
        for user_id, (idle_months, growth) in enumerate(growth_factors)
        for row in (
            (user_id, 2015, 1.0, 8.0, idle_months),
            (user_id, 2016, 8 * growth, 8.0, 0),
        )
    ]
    run_rates_df = spark.createDataFrame(
        rows,
        "user_id long, run_year int, total double, run_rate double, idle_months int",
    )
    assert_rows_equal(
        fit_growth(run_rates_df, 2016), [(0, 25.0), (1, -2.0), (2, 20 / 4096)]
    )


def test_segments_have_low_inertia_and_are_deterministic(
    spark, large, shuffled, tmp_path
):
    rows = sorted(usage_segments(spark, large, folder=str(tmp_path)).collect())
    measures = connect_duckdb(large).sql(
        f"SELECT {', '.join(MEASURES)} FROM ({FEATURES_SQL}) ORDER BY run_year, user_id"
    )
    log_features = np.log1p(np.maximum(np.array(measures.fetchall(), dtype=float), 0))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))

    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.5 * (
        scaled_features**2
    ).sum()
    saved_centroids = (
        load_model(Warehouse(spark, str(tmp_path)), SEGMENT_MODEL)
        .stages[-1]
        .clusterCenters()
    )
    assert np.allclose(saved_centroids, centroids, atol=0.05)
    assert_rows_equal(usage_segments(spark, shuffled), rows)


def test_routing_beats_majority_class_baseline_and_ignores_case(
    spark, large, shuffled, tmp_path
):
    rows = issue_service_routing(spark, large, folder=str(tmp_path)).collect()
    labels, predicted = np.array([row[1:] for row in rows if row.label is not None]).T
    baseline_accuracy = np.unique(labels, return_counts=True)[1].max() / len(labels)
    assert (labels == predicted).mean() >= baseline_accuracy + 0.25
    assert_rows_equal(issue_service_routing(spark, shuffled), rows)

    model = load_model(Warehouse(spark, str(tmp_path)), ROUTING_MODEL)
    tickets_df = ISSUE.read(spark, large).select("hashsum", "title", "description")
    uppercase_df = tickets_df.withColumns(
        {"title": F.upper("title"), "description": F.upper("description")}
    )
    assert_rows_equal(
        *(
            model.transform(df).select("hashsum", "predicted")
            for df in (uppercase_df, tickets_df)
        )
    )
