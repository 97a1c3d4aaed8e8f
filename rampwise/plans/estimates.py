"""Approximate queries that accept a stated error in exchange for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from rampwise.analysis import estimates
from rampwise.plans.inputs import load_features, load_schedule_features
from rampwise.sources.store import open_store
from rampwise.sources.tables import read_table, read_tables


def approx_distinct_bookings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store mergeable sketches and estimate distinct bookings by day, by destination and overall."""
    bookings = read_table(spark, data_dir, "bookings")
    store = open_store(spark, out_dir)
    with store.commit() as commit:
        commit.write("booking_sketches", estimates.build_booking_sketches(bookings))
    return estimates.estimate_distinct_bookings(store.read("booking_sketches"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of departure delay per station and network-wide."""
    return estimates.estimate_delay_quantiles(load_schedule_features(spark, data_dir))


def approx_difficulty_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores and classes from approximate daily distributions."""
    return estimates.compute_approximate_scores(load_features(spark, data_dir))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder record locators, placeholder bag tags and the most common request texts."""
    feeds = read_tables(spark, data_dir, "bookings", "bags", "remarks")
    return estimates.find_placeholder_values(*feeds)
