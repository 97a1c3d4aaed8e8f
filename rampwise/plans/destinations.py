"""Queries on difficulty by destination and country."""

from pyspark.sql import DataFrame, SparkSession

from rampwise.analysis import destinations, stability
from rampwise.jobs.explain import CHART_BARS
from rampwise.plans.inputs import compute_scores
from rampwise.schema import CLASS, DAY, DESTINATION, ROW_ID, SCORE, WORKLOAD_FEATURES
from rampwise.sources.scratch import materialize
from rampwise.sources.tables import read_table, read_tables


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate difficulty and its four features by destination."""
    return destinations.summarize_by_destination(
        compute_scores(spark, data_dir, DESTINATION)
    )


def top_station_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows of `station_summary` for the destination chart."""
    return destinations.summarize_by_destination(
        compute_scores(spark, data_dir, DESTINATION), CHART_BARS
    )


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate difficulty by day and destination."""
    return destinations.summarize_by_destination_and_day(
        compute_scores(spark, data_dir, DESTINATION)
    )


def enrich_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the destination country of each flight."""
    flights, airports = read_tables(spark, data_dir, "flights", "airports")
    flight_destinations = destinations.with_destination(flights).select(
        ROW_ID, "destination"
    )
    return destinations.with_country(flight_destinations, airports)


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate difficulty by destination country."""
    airports = read_table(spark, data_dir, "airports")
    return destinations.summarize_by_country(
        compute_scores(spark, data_dir, DESTINATION), airports
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows of `country_summary` for the country chart."""
    scored_df = compute_scores(spark, data_dir, DESTINATION)
    return destinations.summarize_by_country(
        scored_df, read_table(spark, data_dir, "airports"), CHART_BARS
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five destinations with the highest mean difficulty."""
    return destinations.get_top_destinations(
        compute_scores(spark, data_dir, DESTINATION)
    )


def top_destination_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights to the five most difficult destinations."""
    detail_cols = (DAY, *WORKLOAD_FEATURES, SCORE, CLASS)
    scored_df = compute_scores(spark, data_dir, DESTINATION).select(
        ROW_ID, DESTINATION, *detail_cols
    )
    flights = destinations.get_flights_to_top_destinations(materialize(scored_df))
    return flights.select(ROW_ID, "destination", "place", *detail_cols)


def destination_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling week-over-week change in difficulty for each destination."""
    return destinations.compute_weekly_trend(
        compute_scores(spark, data_dir, DESTINATION)
    )


def destination_rank_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap over days to estimate each destination's probability of ranking in the top five."""
    return stability.bootstrap_destination_ranks(
        compute_scores(spark, data_dir, DESTINATION)
    )
