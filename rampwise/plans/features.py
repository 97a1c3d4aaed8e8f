"""Queries for the full workload feature set and for individual features with their inputs."""

from pyspark.sql import DataFrame, SparkSession

from rampwise.flights.bags import BAG_COUNTS
from rampwise.flights.features import REQUEST_RATIOS
from rampwise.plans.inputs import load_features, load_schedule_features
from rampwise.schema import (
    ARRIVAL_DELAY,
    DAY,
    DEPARTURE_DELAY,
    FLIGHT_TIMES,
    GROUND_TIME,
    MINIMUM_TURN,
    ROW_ID,
    SCHEDULED_DEPARTURE,
    SEATS,
    WORKLOAD_FEATURES,
)


def flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's workload features and actual delays."""
    return load_features(spark, data_dir).select(
        ROW_ID,
        DAY,
        "slack_minutes",
        *WORKLOAD_FEATURES,
        "special_needs_numer",
        DEPARTURE_DELAY,
        ARRIVAL_DELAY,
    )


def ssr_category_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's special service requests (SSRs) per passenger, by category."""
    flights = load_features(spark, data_dir, "bookings", "remarks")
    return flights.select(ROW_ID, "total_pax", *REQUEST_RATIOS)


def turn_slack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's scheduled ground time, minimum turn time and resulting slack."""
    flights = load_schedule_features(spark, data_dir)
    return flights.select(
        ROW_ID, GROUND_TIME, MINIMUM_TURN, "slack_minutes", "neg_slack_minutes"
    )


def load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's passenger count, seat count and load factor."""
    flights = load_features(spark, data_dir, "bookings")
    return flights.select(ROW_ID, "total_pax", SEATS, "pax_load_factor")


def transfer_bag_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's bag counts and ratio of transfer bags to total bags."""
    return load_features(spark, data_dir, "bags").select(
        ROW_ID, *BAG_COUNTS, "transfer_bag_ratio"
    )


def special_needs_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's ratio of children, strollers and service requests to passengers."""
    flights = load_features(spark, data_dir, "bookings", "remarks")
    return flights.select(
        ROW_ID, "total_pax", "special_needs_numer", "special_needs_ratio"
    )


def delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's scheduled and actual times with its departure and arrival delays."""
    flights = load_schedule_features(spark, data_dir)
    return flights.select(ROW_ID, *FLIGHT_TIMES, DEPARTURE_DELAY, ARRIVAL_DELAY)


def flight_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's scheduled departure and the day used to group it for ranking."""
    return load_schedule_features(spark, data_dir).select(
        ROW_ID, SCHEDULED_DEPARTURE, DAY
    )
