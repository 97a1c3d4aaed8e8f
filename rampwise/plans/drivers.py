"""Queries on the drivers of difficulty and delay."""

from pyspark.sql import DataFrame, SparkSession

from rampwise.analysis import drivers
from rampwise.plans.inputs import load_features, compute_scores
from rampwise.schema import (
    DESTINATION,
    FLEET_TYPE,
    ORIGIN,
    ROW_ID,
    SCORE,
    WORKLOAD_FEATURES,
)
from rampwise.sources.scratch import materialize


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression input: flights whose score and four features are all non-null."""
    flights = drivers.complete_flights(compute_scores(spark, data_dir))
    return flights.select(ROW_ID, *WORKLOAD_FEATURES, SCORE)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature z-scores for the complete cases, overall and within each destination."""
    return drivers.standardized_features(compute_scores(spark, data_dir, DESTINATION))


def driver_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the score on the features and return the overall standardised coefficients."""
    return drivers.overall_drivers(compute_scores(spark, data_dir))


def destination_driver_coeffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit standardised coefficients for each of the five most difficult destinations."""
    scored_df = compute_scores(spark, data_dir, DESTINATION).select(
        DESTINATION, *WORKLOAD_FEATURES, SCORE
    )
    return drivers.destination_drivers(materialize(scored_df))


def top_drivers_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three strongest drivers for each of the most difficult destinations."""
    return drivers.strongest_drivers(destination_driver_coeffs(spark, data_dir))


def route_driver_coeffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients and goodness of fit for each route with at least 20 scored flights."""
    return drivers.route_drivers(compute_scores(spark, data_dir, ORIGIN, DESTINATION))


def robust_delay_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust regression of departure delay on the features so outliers do not dominate."""
    return drivers.robust_delay_drivers(load_features(spark, data_dir))


def adjusted_destination_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each destination's difficulty, controlling for origin and fleet type."""
    return drivers.adjusted_difficulty(
        compute_scores(spark, data_dir, DESTINATION, ORIGIN, FLEET_TYPE)
    )
