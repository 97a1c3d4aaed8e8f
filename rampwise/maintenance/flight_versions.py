"""Merging of corrections, cancellations and new flights into the flight table and its history.

The table stores the latest version of each key, keeping cancellations as tombstones. The merge is
idempotent and order-independent, so updates may be late, duplicated or batched arbitrarily, and a
stale upsert never restores a cancelled flight.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct

from rampwise.flights.cleaning import clean_flights, cleaned, deduplicate_flights
from rampwise.functions.columns import column
from rampwise.operators.joins import union
from rampwise.operators.ordered import NearestNonNull, RunningTotal, scan_groups
from rampwise.schema import DATE, DAY, FLIGHT_KEY, FLIGHT_SORT_KEY, ROW_ID
from rampwise.session import run_concurrently
from rampwise.sources.store import Commit, Snapshot, Store, list_partitions

FLIGHT_VERSIONS = "flight_versions"
FLIGHT_HISTORY = "flight_history"
INVALID_UPDATES = "invalid_updates"
# Tie-breakers for merged flights. Flights inserted by an update have no row_id.
MERGED_ORDER = (ROW_ID, "update_id")

_INVALID_REASON_SQL = """CASE WHEN updated_at IS NULL THEN 'no updated_at'
                 WHEN change_type IN ('upsert', 'delete') THEN NULL
                 ELSE 'unknown change_type' END"""
# Both columns are null for base rows, so those rows sort before every update.
_VERSION_ORDER = ("updated_at", "update_id")


def store_base(commit: Commit, flights: DataFrame) -> None:
    """Initialize the flight versions table from the raw flight extract."""
    commit.replace_partitions(FLIGHT_VERSIONS, _build_base_versions(flights), DATE)


def merge_updates(commit: Commit, updates: DataFrame) -> list[str]:
    """Merge valid raw updates, quarantine invalid ones, and return the affected days."""
    versions_df = _build_update_versions(updates)
    affected_days = list_partitions(versions_df, DATE)
    invalid_df = updates.withColumns(
        {"reason": expr(_INVALID_REASON_SQL), DAY: cleaned(DATE)}
    )
    invalid_df = invalid_df.filter(col("reason").isNotNull()).distinct()

    def merge_valid_updates() -> None:
        if affected_days:
            latest_df = _get_latest_versions(
                union(commit.read(FLIGHT_VERSIONS, affected_days), versions_df)
            )
            commit.replace_partitions(FLIGHT_VERSIONS, latest_df, DATE, affected_days)

    run_concurrently(
        commit.spark,
        merge_valid_updates,
        lambda: commit.upsert(INVALID_UPDATES, invalid_df, ["update_id"], DAY),
    )
    return affected_days


def merge_in_batches(store: Store, updates: DataFrame, num_batches: int) -> None:
    """Merge a backlog of updates in arrival order, committing each batch to save progress."""
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return
    ids_per_batch = (max_id - min_id) // num_batches + 1
    for start_id in range(min_id, max_id + 1, ids_per_batch):
        batch_df = updates.filter(
            col("update_id").between(
                start_id, min(start_id + ids_per_batch - 1, max_id)
            )
        )
        with store.commit() as commit:
            merge_updates(commit, batch_df)


def get_current_flights(
    snapshot: Snapshot, days: Collection[str] | None = None
) -> DataFrame:
    """Return non-cancelled flights with the base `row_id` and the latest version's `update_id`."""
    flights = snapshot.read(FLIGHT_VERSIONS, days).filter(~col("cancelled"))
    metadata_cols = (ROW_ID, "cancelled", *_VERSION_ORDER)
    return flights.select(
        *map(column, flights.drop(*metadata_cols).columns), ROW_ID, "update_id"
    )


def build_version_history(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each flight, with version numbers and validity intervals."""
    versions_df = union(
        _build_base_versions(flights), _build_update_versions(updates).distinct()
    )
    scans = {
        "version_no": RunningTotal((~col("cancelled")).cast("long")),
        "valid_to": NearestNonNull(col("updated_at"), later=True),
    }
    return (
        scan_groups(
            versions_df, FLIGHT_KEY, [col(name) for name in _VERSION_ORDER], scans
        )
        .filter(~col("cancelled"))
        .withColumn("is_current", col("valid_to").isNull())
        .withColumnRenamed("updated_at", "valid_from")
        .drop("cancelled")
    )


def _build_base_versions(flights: DataFrame) -> DataFrame:
    version_defaults = {
        "update_id": lit(None).cast("long"),
        "updated_at": lit(None).cast("timestamp_ntz"),
        "cancelled": lit(False),
    }
    return deduplicate_flights(flights).withColumns(version_defaults)


def _build_update_versions(updates: DataFrame) -> DataFrame:
    valid_df = clean_flights(updates.filter(expr(_INVALID_REASON_SQL).isNull()))
    return valid_df.withColumn("cancelled", col("change_type") == "delete").drop(
        "change_type"
    )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    payload = struct(*map(column, versions_df.drop(*FLIGHT_KEY, ROW_ID).columns))
    latest = max_by(payload, struct(*_VERSION_ORDER)).alias("latest")
    merged_df = versions_df.groupBy(*FLIGHT_SORT_KEY).agg(
        latest, F.max(ROW_ID).alias(ROW_ID)
    )
    return merged_df.select(ROW_ID, *FLIGHT_KEY, "latest.*")
