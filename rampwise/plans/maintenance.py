"""Queries that build a stored table, update it and read it back."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rampwise.maintenance import daily_scores, flight_versions
from rampwise.maintenance.daily_scores import DayRange
from rampwise.plans.scores import difficulty_scores
from rampwise.schema import (
    ACTUAL_DEPARTURE,
    CLASS,
    FLIGHT_KEY,
    GROUND_TIME,
    RANK,
    SCORE,
    SEATS,
)
from rampwise.sources.scratch import materialize
from rampwise.sources.store import open_store
from rampwise.sources.tables import read_feeds, read_table, read_tables

# An initial run and a later one that overlaps it by a week. Together they cover every day.
_OVERLAPPING_RUNS = (
    DayRange(last=date(2024, 3, 5), undated=True),
    DayRange(first=date(2024, 2, 28)),
)


def publish_scores_by_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs: Sequence[DayRange] = _OVERLAPPING_RUNS,
) -> DataFrame:
    """Overwrite the score partitions for each day range and return daily control totals."""
    scored_df = materialize(difficulty_scores(spark, data_dir))
    store = open_store(spark, out_dir)
    for day_range in runs:
        daily_scores.overwrite_day_partitions(scored_df, store, day_range)
    return daily_scores.get_published_day_totals(store)


def upsert_flight_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge all corrections, cancellations and additions into the flight table and return it."""
    flights, updates = read_tables(spark, data_dir, "flights", "flight_updates")
    store = open_store(spark, out_dir)
    with store.commit() as commit:
        flight_versions.store_base(commit, flights)
    flight_versions.merge_in_batches(store, updates, batches)
    return flight_versions.get_current_flights(store).drop("sched_dep_hour")


def rescore_changed_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish scores, rescore the days affected by flight updates, and return the result."""
    store = open_store(spark, out_dir)
    daily_scores.publish_rescorable_scores(read_feeds(spark, data_dir), store)
    daily_scores.rescore(read_table(spark, data_dir, "flight_updates"), store)
    return store.read(daily_scores.DAILY_SCORES).select(
        *FLIGHT_KEY, SCORE, RANK, CLASS, "rescored"
    )


def flight_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 flight history; return its validity and most often corrected columns."""
    tables = read_tables(spark, data_dir, "flights", "flight_updates")
    store = open_store(spark, out_dir)
    with store.commit() as commit:
        commit.write(
            flight_versions.FLIGHT_HISTORY,
            flight_versions.build_version_history(*tables),
        )
    validity_cols = ("version_no", "update_id", "valid_from", "valid_to", "is_current")
    history = store.read(flight_versions.FLIGHT_HISTORY)
    return history.select(
        *FLIGHT_KEY, *validity_cols, SEATS, GROUND_TIME, ACTUAL_DEPARTURE
    )
