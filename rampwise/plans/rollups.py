"""Queries that clean the feeds and aggregate them by flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rampwise.flights import bags, bookings, cleaning, master, requests
from rampwise.operators.joins import union
from rampwise.schema import FLIGHT_KEY, LOCATOR, RECEIVED_AT, REQUEST_TEXT, ROW_ID
from rampwise.sources.tables import read_feeds, read_table, read_tables


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each flight's timestamp and numeric columns and normalize its flight key."""
    return cleaning.clean_flights(read_table(spark, data_dir, "flights"))


def renamed_partner_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the partner booking columns to their canonical names, leaving values unchanged."""
    return bookings.normalize_bookings(read_table(spark, data_dir, "partner_bookings"))


def booking_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger, child, stroller and basic fare measures for each airline booking row."""
    return bookings.booking_measures(read_table(spark, data_dir, "bookings"))


def conform_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the row-level measures of both booking feeds, resolving fallbacks per feed."""
    table_names = ("bookings", "partner_bookings")
    feeds = (
        bookings.booking_measures(feed).withColumn("source", lit(name))
        for name, feed in zip(table_names, read_tables(spark, data_dir, *table_names))
    )
    return union(*feeds).select(
        "source", LOCATOR, *FLIGHT_KEY, *bookings.PASSENGER_MEASURES
    )


def pnr_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passenger measures and count distinct bookings per booked flight key."""
    return bookings.booking_rollup(read_table(spark, data_dir, "bookings"))


def combined_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger load from airline and partner bookings, and flag oversold flights."""
    tables = read_tables(spark, data_dir, "flights", "bookings", "partner_bookings")
    return bookings.compute_combined_load(*tables)


def ssr_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a special service request (SSR) flag and six category flags to each remark."""
    return requests.flag_requests(read_table(spark, data_dir, "remarks")).drop(
        RECEIVED_AT
    )


def booking_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bookings to one row per booking and flight key."""
    return requests.get_distinct_booking_legs(read_table(spark, data_dir, "bookings"))


def booking_leg_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booking leg to the text and flags of its remarks."""
    return requests.join_legs_to_remarks(
        *read_tables(spark, data_dir, "bookings", "remarks")
    )


def booking_leg_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count remarks and requests per booking leg to build the assistance list."""
    return requests.count_requests_per_leg(
        *read_tables(spark, data_dir, "bookings", "remarks")
    )


def ssr_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per booked flight key, in total and by category."""
    return requests.aggregate_requests_by_flight(
        *read_tables(spark, data_dir, "bookings", "remarks")
    )


def ssr_rollup_by_locator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per booked flight key, applying each remark to all legs of its booking."""
    bookings_df, remarks_df = read_tables(spark, data_dir, "bookings", "remarks")
    return requests.aggregate_requests_by_flight(
        bookings_df, remarks_df.select(LOCATOR, REQUEST_TEXT)
    )


def booking_and_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the booking and request rollups by flight key."""
    return master.flight_totals(read_feeds(spark, data_dir, "bookings", "remarks"))


def transfer_bag_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a transfer flag to each bag row."""
    return bags.flag_transfers(read_table(spark, data_dir, "bags"))


def bag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct bag tags and transfer rows per flight key."""
    return bags.bag_rollup(read_table(spark, data_dir, "bags"))


def bag_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bag type spellings per station and whether each counts as a transfer."""
    return bags.bag_type_audit(read_table(spark, data_dir, "bags"))


def flight_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join booking, request and bag totals to each flight row on the flight key."""
    flights = master.build_flight_master(read_feeds(spark, data_dir))
    return flights.select(ROW_ID, *FLIGHT_KEY, *master.MEASURES)
