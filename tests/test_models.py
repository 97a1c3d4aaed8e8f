"""Evaluate the trained models on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rampwise.models import delays, request_categories, workload_kinds
from rampwise.operators.clustering import k_means
from rampwise.plans import models
from rampwise.plans.inputs import load_features
from rampwise.schema import DEPARTURE_DELAY
from rampwise.sources.scratch import materialize
from rampwise.sources.store import open_store
from rampwise.sources.tables import read_tables
from tests.support import collect_column, run_named_sql, run_sql


@pytest.fixture(scope="module")
def features(spark, sample_dir):
    return materialize(load_features(spark, sample_dir))


@pytest.fixture(scope="module")
def periods(sample_dir):
    """Return the training delays and test flights, holding out the last seven days."""
    flights_pdf = run_named_sql(sample_dir, "flight_features").df().dropna(subset="day")
    is_test = flights_pdf["day"] >= sorted(flights_pdf["day"].unique())[-7]
    return flights_pdf[~is_test][DEPARTURE_DELAY].dropna(), flights_pdf[is_test]


MODEL_RUNS = [
    (delays.run_lateness, "late_probability"),
    (delays.run_forecast, "predicted_minutes"),
]


def test_late_probability_is_zero_without_late_flights(spark, features):
    on_time_df = features.withColumn(DEPARTURE_DELAY, lit(0.0))
    predictions_df = delays.run_lateness(on_time_df, open_store(spark))
    assert set(collect_column(predictions_df, "late_probability")) == {0}


def test_cluster_count_is_limited_by_distinct_points(spark):
    df = spark.range(9).selectExpr(
        "id AS row_id", "current_date() AS day", "id % 3.0D AS x"
    )
    clusters_df = workload_kinds.cluster_by_workload(df, ["x"])
    assert collect_column(clusters_df, "cluster_id") == [1, 2, 3] * 3


def test_k_means_initializes_from_all_points_and_raises_if_not_converged(spark):
    # Two of the 30,000 points are outliers, and each should get its own cluster.
    points_df = spark.range(30_000).selectExpr(
        "IF(id < 2, (id + 1) * 1e6, id / 30000) AS x"
    )
    sizes_df = points_df.groupBy(k_means(points_df, ["x"], 3)).count()
    assert sorted(size for _, size in sizes_df.collect()) == [1, 1, 29_998]
    with pytest.raises(ArithmeticError, match="did not settle"):
        k_means(points_df, ["x"], 2, max_passes=1)


def test_request_categories_on_held_out_labels(spark, sample_dir):
    rows = models.remark_category_classifier(spark, sample_dir).collect()
    predicted = {row.special_service_request: row.predicted_category for row in rows}
    held_out = run_sql(
        sample_dir,
        """SELECT special_service_request, category FROM remark_labels
           WHERE label_id % 5 = 0
             AND special_service_request IS NOT NULL AND category IS NOT NULL""",
    ).fetchall()
    uncoded_requests = run_named_sql(sample_dir, "ssr_flags").filter(
        "is_request AND NOT greatest(is_wheelchair, is_umnr, is_medical, is_blind, is_deaf, is_pet)"
    )
    assert np.mean([predicted[text] == category for text, category in held_out]) > 0.92
    assert len(predicted) == len(rows)
    assert sum(row.held_out_rows for row in rows) == len(held_out)
    assert sum(row.remark_rows for row in rows) == len(uncoded_requests)


def test_request_categories_handle_edge_case_text_and_missing_labels(spark, odd_dir):
    remarks_df, labels_df = read_tables(spark, odd_dir, "remarks", "remark_labels")

    def predict_categories(labelled_df) -> set:
        df = request_categories.categorize_uncoded(
            remarks_df, labelled_df, open_store(spark)
        )
        return {row.predicted_category for row in df.collect()}

    assert predict_categories(labels_df) == {"wheelchair", "pet"}
    assert predict_categories(labels_df.filter("category = 'pet'")) == {"pet"}
    assert predict_categories(labels_df.limit(0)) == {None}
