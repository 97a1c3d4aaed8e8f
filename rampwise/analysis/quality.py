"""Data quality checks on the raw feeds: unparseable values, unmatched join keys and duplicates."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, when

from rampwise.flights.bags import flag_transfers
from rampwise.flights.bookings import (
    apply_fallbacks,
    extract_raw_booking_measures,
    normalize_bookings,
)
from rampwise.flights.cleaning import clean_key, cleaned
from rampwise.flights.requests import REMARK_KEY
from rampwise.functions.columns import create_literal_df, quoted, sum_columns
from rampwise.functions.parsing import local_time, number_or_null
from rampwise.operators.joins import Lookup, union
from rampwise.schema import DATE, DAY, FLIGHT_KEY, RECEIVED_AT, SEATS
from rampwise.session import run_concurrently
from rampwise.sources.scratch import materialize
from rampwise.sources.tables import Feeds

_COUNT_COLUMNS = (SEATS, "total_pax", "lap_child_count")


class IntegrityCheck(NamedTuple):
    """A check on each key's row counts per feed. Its rows in `feed` fail when `fails` is true."""

    name: str
    feed: str
    fails: str


_FLIGHT_KEY_CHECKS = (
    IntegrityCheck("booking_without_flight", "bookings", "flights = 0"),
    IntegrityCheck("bag_without_flight", "bags", "flights = 0"),
    IntegrityCheck("flight_without_bookings", "flights", "bookings = 0"),
    IntegrityCheck("flight_without_bags", "flights", "bags = 0"),
    IntegrityCheck("flight_key_repeated", "flights", "flights > 1"),
)
_REMARK_CHECK = IntegrityCheck("remark_without_booking", "remarks", "bookings = 0")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each string column: null, distinct and unparseable counts, and maximum length.

    Values are grouped first, so each distinct string is measured and parsed only once.
    """
    string_cols = {
        table: [col_name for col_name, dtype in df.dtypes if dtype == "string"]
        for table, df in tables.items()
    }
    unpivoted = [
        tables[table]
        .unpivot([], list(map(quoted, col_names)), "column_name", "value")
        .withColumns({"table_name": lit(table), "cells": lit(1)})
        for table, col_names in string_cols.items()
    ]
    # Add a zero-count row per column so that empty tables still appear in the profile.
    placeholders = create_literal_df(
        unpivoted[0].sparkSession,
        [
            (table, col_name, 0)
            for table, col_names in string_cols.items()
            for col_name in col_names
        ],
        "table_name string, column_name string, cells int",
    )
    group_cols = ["table_name", "column_name"]
    value_counts = (
        union(*unpivoted, placeholders)
        .groupBy(*group_cols, "value")
        .agg(*sum_columns(["cells"]))
    )

    col_name = col("column_name")
    is_null = col("value").isNull()
    is_unparseable = when(
        col_name.endswith("_local"), local_time("value").isNull()
    ).when(
        col_name.endswith("_minutes") | col_name.isin(*_COUNT_COLUMNS),
        number_or_null("value").isNull(),
    )
    non_null_count = when(is_null, 0).otherwise(col("cells"))
    return value_counts.groupBy(*group_cols).agg(
        F.sum("cells").alias("row_count"),
        F.sum(col("cells") - non_null_count).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).cast("long").alias("max_length"),
        F.sum(is_unparseable.cast("long") * non_null_count).alias("unreadable_count"),
    )


def run_integrity_checks(feeds: Feeds) -> dict[IntegrityCheck, DataFrame]:
    """Run each check, returning `checked_rows` and `failed_rows` per cleaned key of its feed."""
    normalized = {
        "flights": clean_key(feeds.flights),
        "bookings": normalize_bookings(feeds.bookings),
        "bags": clean_key(feeds.bags),
        "remarks": clean_key(feeds.remarks),
    }

    def run_checks(
        checks: Sequence[IntegrityCheck], keys: Sequence[str], *feed_names: str
    ) -> dict[IntegrityCheck, DataFrame]:
        tagged = union(
            *(normalized[feed].select(*keys, lit(1).alias(feed)) for feed in feed_names)
        )
        has_checked_rows = " OR ".join(f"{check.feed} > 0" for check in checks)
        key_counts = materialize(
            tagged.groupBy(*keys).agg(*sum_columns(feed_names)).filter(has_checked_rows)
        )
        return {
            check: key_counts.filter(f"{check.feed} > 0").selectExpr(
                *keys,
                f"{check.feed} AS checked_rows",
                f"IF({check.fails}, {check.feed}, 0) AS failed_rows",
            )
            for check in checks
        }

    flight_results, remark_results = run_concurrently(
        feeds.flights.sparkSession,
        lambda: run_checks(
            _FLIGHT_KEY_CHECKS, FLIGHT_KEY, "flights", "bookings", "bags"
        ),
        lambda: run_checks([_REMARK_CHECK], REMARK_KEY, "bookings", "remarks"),
    )
    return flight_results | remark_results


def count_failures_per_day(results: Mapping[IntegrityCheck, DataFrame]) -> DataFrame:
    """Sum the checked and failed row counts from `run_integrity_checks` per check and day."""
    labeled = (
        df.withColumn("check_name", lit(check.name)) for check, df in results.items()
    )
    per_day = union(*labeled).groupBy("check_name", col(DATE).alias(DAY))
    return per_day.agg(*sum_columns(["checked_rows", "failed_rows"]))


def failed_rows(feeds: Feeds, check: IntegrityCheck, result: DataFrame) -> DataFrame:
    """Return the raw rows that failed a check in `run_integrity_checks`, with the check's name."""
    keys = result.drop("checked_rows", "failed_rows").columns
    failed_keys = Lookup.of(
        result.filter("failed_rows > 0"), keys, demand="checked_rows"
    )
    failed_rows = failed_keys.attach(
        getattr(feeds, check.feed), "_failed", *map(cleaned, keys), how="semi"
    )
    return failed_rows.withColumn("check_name", lit(check.name))


def repeat_inflation(bookings: DataFrame, bags: DataFrame) -> DataFrame:
    """Return measures before and after deduplication for flight keys with duplicate rows."""
    booking_measures = apply_fallbacks(
        extract_raw_booking_measures(_count_duplicates(bookings), "copies"),
        whole_feed=extract_raw_booking_measures(bookings),
    ).selectExpr(
        *FLIGHT_KEY,
        "copies - 1 AS extra_booking_rows",
        "total_pax * copies AS total_pax",
        "total_pax AS total_pax_once",
    )
    bag_measures = flag_transfers(_count_duplicates(bags)).selectExpr(
        *FLIGHT_KEY,
        "copies - 1 AS extra_bag_rows",
        "IF(is_transfer, copies, 0) AS transfer_bags",
        "bigint(is_transfer) AS transfer_bags_once",
    )
    combined = union(booking_measures, bag_measures)
    per_flight = combined.groupBy(*FLIGHT_KEY).agg(
        *sum_columns(combined.drop(*FLIGHT_KEY).columns)
    )
    return per_flight.filter("extra_booking_rows > 0 OR extra_bag_rows > 0")


def _count_duplicates(feed: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row, ignoring the received timestamp."""
    content_cols = [quoted(name) for name in feed.columns if name != RECEIVED_AT]
    return feed.groupBy(*content_cols).agg(count("*").alias("copies"))
