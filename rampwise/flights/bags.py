"""Total and transfer bag counts per flight."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lower

from rampwise.flights.cleaning import clean_key, get_flight_partitioning
from rampwise.functions.columns import sum_columns
from rampwise.functions.measures import percent
from rampwise.functions.text import contains_any, strip_whitespace
from rampwise.operators.joins import with_aggregates
from rampwise.schema import BAG_TAG, BAG_TYPE, FLIGHT_KEY, ORIGIN, require_columns

# Substrings of the lowercased bag type that identify a transfer bag.
TRANSFER_KEYWORDS = ("transfer", "xfer", "xfr", "conn")

BAG_COUNTS = ("total_bags", "transfer_bags")


def flag_transfers(bags: DataFrame) -> DataFrame:
    """Normalize the flight key and add an `is_transfer` flag to each bag row."""
    require_columns(bags, [*FLIGHT_KEY, BAG_TYPE], "the bag feed")
    normalized = clean_key(bags).withColumn("_lower", lower(BAG_TYPE))
    return normalized.withColumn(
        "is_transfer", contains_any("_lower", TRANSFER_KEYWORDS)
    ).drop("_lower")


def compute_tag_totals(bags: DataFrame) -> DataFrame:
    """Compute partial bag counts per flight key and tag.

    Duplicate tags count once in `total_bags`, but every transfer row counts in `transfer_bags`.
    If the feed has no tag column, each row counts as one bag.
    """
    return _aggregate_by_tag(flag_transfers(bags))


def _aggregate_by_tag(flagged_bags: DataFrame, *extra_keys: str) -> DataFrame:
    if BAG_TAG in flagged_bags.columns:
        group_keys = [*FLIGHT_KEY, BAG_TAG]
        bag_count = col(BAG_TAG).isNotNull().cast("long")
    else:
        group_keys, bag_count = FLIGHT_KEY, count("*")
    transfer_count = count_if("is_transfer").alias("transfer_bags")
    return flagged_bags.groupBy(*group_keys, *extra_keys).agg(
        bag_count.alias("total_bags"), transfer_count
    )


def bag_rollup(bags: DataFrame) -> DataFrame:
    """Count distinct tags and transfer rows per flight key."""
    flagged_bags = flag_transfers(bags)
    partitioning = get_flight_partitioning(bags)
    tag_totals = _aggregate_by_tag(partitioning.place(flagged_bags), *partitioning.by)
    return (
        tag_totals.groupBy(*FLIGHT_KEY, *partitioning.by)
        .agg(*sum_columns(BAG_COUNTS))
        .drop(*partitioning.by)
    )


def bag_type_audit(bags: DataFrame) -> DataFrame:
    """Profile the bag type values from each station and flag those classified as transfers."""
    normalized = bags.select(
        col(ORIGIN).alias("origin"),
        strip_whitespace(lower(BAG_TYPE)).alias("bag_type_text"),
        BAG_TAG,
    )
    type_counts = normalized.groupBy("origin", "bag_type_text").agg(
        count("*").alias("bag_rows"), count_distinct(BAG_TAG).alias("distinct_tags")
    )
    counts_with_totals = with_aggregates(
        type_counts, ["origin"], {"all_rows": count("*")}, taken_from=normalized
    )
    return counts_with_totals.select(
        "origin",
        "bag_type_text",
        contains_any("bag_type_text", TRANSFER_KEYWORDS).alias("is_transfer"),
        "bag_rows",
        "distinct_tags",
        percent(col("bag_rows"), col("all_rows")).alias("pct_of_origin"),
    )
