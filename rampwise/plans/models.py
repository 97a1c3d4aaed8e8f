"""Queries that train and apply a model. Models and evaluation metrics are saved in `out_dir`."""

from pyspark.sql import DataFrame, SparkSession

from rampwise.config import ScoringConfig
from rampwise.functions.columns import create_literal_df
from rampwise.models import delays, request_categories, weights, workload_kinds
from rampwise.plans.inputs import load_features
from rampwise.schema import WORKLOAD_FEATURES
from rampwise.sources.store import open_store
from rampwise.sources.tables import read_tables

FITTED_CONFIG = "fitted_config.json"


def late_departure_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict late-departure probability for the latest week's flights, training on earlier days."""
    return delays.run_lateness(
        load_features(spark, data_dir), open_store(spark, out_dir)
    )


def delay_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict departure delay minutes for the latest week's flights, training on earlier days."""
    return delays.run_forecast(
        load_features(spark, data_dir), open_store(spark, out_dir)
    )


def fitted_score_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit score weights to delays, write them as a scoring configuration, and return them."""
    fit = weights.fit_weights(load_features(spark, data_dir))
    with open_store(spark, out_dir).commit() as commit:
        commit.withdraw(FITTED_CONFIG)
        if fit.weights:
            commit.write_text(FITTED_CONFIG, ScoringConfig(fit.weights).to_json())
    rows = [
        (name, fit.coefs.get(name), fit.weights.get(name), fit.flights)
        for name in WORKLOAD_FEATURES
    ]
    return create_literal_df(
        spark, rows, "feature string, coef double, weight double, n bigint"
    )


def workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored flight to one of five workload clusters."""
    return workload_kinds.cluster_by_workload(load_features(spark, data_dir))


def remark_category_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a request category for each distinct remark text without a request code."""
    remarks, labels = read_tables(spark, data_dir, "remarks", "remark_labels")
    return request_categories.categorize_uncoded(
        remarks, labels, open_store(spark, out_dir)
    )
