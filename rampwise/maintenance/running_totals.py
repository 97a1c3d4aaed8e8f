"""Incremental per-flight totals, updated on each load without reprocessing earlier loads.

Besides the totals, the store tracks seen legs and tags for deduplication, and request counts per
leg so that a late-arriving booking matches earlier remarks. All tables are append-only: totals are
stored as per-flight deltas, which are summed on read and during compaction. Both variants of every
booking measure are stored, since a later load can change which one applies.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, lit

from rampwise.flights.bags import flag_transfers
from rampwise.flights.bookings import (
    RAW_BOOKING_MEASURES,
    apply_fallbacks,
    extract_raw_booking_measures,
    normalize_bookings,
)
from rampwise.flights.cleaning import clean_flights, clean_key
from rampwise.flights.master import join_flight_totals, sum_per_flight
from rampwise.flights.requests import REMARK_KEY, count_requests
from rampwise.functions.columns import sum_columns
from rampwise.operators.joins import fits_broadcast, join_on, bloom_prefilter, union
from rampwise.schema import BAG_TAG, DATE, FLIGHT_KEY, LOCATOR, require_columns
from rampwise.session import run_concurrently
from rampwise.sources.scratch import materialize, scratch_scope
from rampwise.sources.store import (
    Commit,
    Snapshot,
    Store,
    sum_by_partition,
    list_partitions,
)

FLIGHTS = "flights"
KEY_TOTALS = "key_totals"
SEEN_LEGS = "seen_legs"
SEEN_TAGS = "seen_tags"
SEEN_REQUESTS = "seen_requests"


def store_flights(store: Store, flights: DataFrame) -> None:
    with store.commit() as commit:
        commit.write(FLIGHTS, clean_flights(flights))


def apply_load(
    store: Store, load_id: str, bookings: DataFrame, bags: DataFrame, remarks: DataFrame
) -> bool:
    """Merge a load in a single commit. Skip it and return False if its ID was already applied."""
    applied_loads = store.mark("applied_loads", [])
    if load_id in applied_loads:
        return False
    with scratch_scope(store.spark), store.commit() as commit:
        deltas = run_concurrently(
            store.spark,
            lambda: count_bookings(commit, bookings, remarks),
            lambda: count_bags(commit, bags),
        )
        add_to_totals(commit, deltas)
        commit.set_mark("applied_loads", [*applied_loads, load_id])
    return True


def read_flight_master(store: Store) -> DataFrame:
    """Return the flight master as of the last committed load."""
    totals = apply_fallbacks(read_key_totals(store), whole_feed=store.read(KEY_TOTALS))
    return join_flight_totals(store.read(FLIGHTS), totals)


def get_affected_days(*feeds: DataFrame) -> list[str]:
    """Return the date partitions affected by the given raw or cleaned feeds."""
    distinct_dates = (df.select(DATE).distinct() for df in feeds)
    return list_partitions(union(*map(clean_key, distinct_dates)), DATE)


def read_key_totals(store: Snapshot, days: Collection[str] | None = None) -> DataFrame:
    """Return the current totals per flight key, optionally restricted to `days`."""
    return sum_per_flight(store.read(KEY_TOTALS, days))


def add_to_totals(commit: Commit, deltas: Sequence[DataFrame]) -> None:
    """Sum the deltas by flight key and append one row per affected key to the totals."""
    commit.append(KEY_TOTALS, sum_per_flight(*deltas), DATE, combine=sum_per_flight)


def count_bookings(
    commit: Commit, bookings: DataFrame, remarks: DataFrame
) -> DataFrame:
    """Record legs and requests, and return the booking, leg and request deltas."""
    booking_deltas, days, row_count = _aggregate_feed(
        extract_raw_booking_measures(bookings), sum_columns(RAW_BOOKING_MEASURES)
    )
    new_legs, request_deltas = match_requests(
        commit, normalize_bookings(bookings), remarks, days, row_count
    )
    return union(booking_deltas, new_legs, request_deltas)


def record_new_legs(
    commit: Commit,
    bookings: DataFrame,
    days: Collection[str],
    row_count: int | None = None,
) -> DataFrame:
    """Record previously unseen legs and return them with their `pnr_count` deltas."""
    legs = bookings.select(*FLIGHT_KEY, LOCATOR)
    new_legs = append_new_rows(commit, SEEN_LEGS, legs, days, row_count)
    return new_legs.withColumn("pnr_count", col(LOCATOR).isNotNull().cast("long"))


def match_requests(
    commit: Commit,
    bookings: DataFrame,
    remarks: DataFrame,
    days: Collection[str],
    row_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Record legs and requests, and return the new legs and the newly matched request counts.

    `bookings` is the output of `normalize_bookings` and must fall within `days`. `row_count` is
    its row count, if known. Most legs have no request, so only candidate matches are shuffled.
    """
    require_columns(remarks, REMARK_KEY, "a remark feed that is merged by day")
    request_counts = count_requests(remarks).filter("ssr_total > 0")
    existing_requests = commit.read_or_empty(SEEN_REQUESTS, days, like=request_counts)
    new_legs, new_requests = run_concurrently(
        commit.spark,
        lambda: record_new_legs(commit, bookings, days, row_count),
        lambda: commit.append(SEEN_REQUESTS, request_counts, DATE),
    )

    def join_requests(
        legs: DataFrame, requests: DataFrame, num_requests: int | None = None
    ) -> DataFrame:
        if fits_broadcast(requests):
            return join_on(legs, broadcast(requests), REMARK_KEY, "inner")
        candidate_legs = bloom_prefilter(legs, requests, REMARK_KEY, num_requests)
        return join_on(candidate_legs, requests, REMARK_KEY, "inner")

    # Count each (leg, request) pair once, in the load where the later of the two arrives.
    new_leg_keys = new_legs.drop("pnr_count")
    num_existing_requests = existing_requests.count()
    if num_existing_requests and num_existing_requests > (
        num_new_legs := new_leg_keys.count()
    ):
        candidate_requests = bloom_prefilter(
            existing_requests, new_leg_keys, REMARK_KEY, num_new_legs
        )
        new_leg_matches = join_requests(new_leg_keys, candidate_requests)
    else:
        new_leg_matches = join_requests(
            new_leg_keys, existing_requests, num_existing_requests
        )
    new_request_matches = join_requests(
        commit.read(SEEN_LEGS, get_affected_days(new_requests)), new_requests
    )
    return new_legs, union(new_leg_matches, new_request_matches)


def count_bags(commit: Commit, bags: DataFrame) -> DataFrame:
    """Record previously unseen tags and return the `total_bags` and `transfer_bags` deltas."""
    flagged = flag_transfers(bags)
    tags = flagged.select(*FLIGHT_KEY, BAG_TAG).filter(col(BAG_TAG).isNotNull())
    transfer_bags = count_if("is_transfer").alias("transfer_bags")
    transfers, days, tag_count = _aggregate_feed(
        flagged, [transfer_bags], counted=BAG_TAG
    )
    return union(
        append_new_rows(commit, SEEN_TAGS, tags, days, tag_count).withColumn(
            "total_bags", lit(1)
        ),
        transfers.filter("transfer_bags > 0"),
    )


def append_new_rows(
    commit: Commit,
    table_name: str,
    df: DataFrame,
    days: Collection[str],
    row_count: int | None = None,
) -> DataFrame:
    """Deduplicate `df`, then append and return the rows not already in the table.

    Pass `row_count` (including duplicates), if known, to avoid an extra scan of `df`.
    """
    existing = commit.read_or_empty(table_name, days, like=df)
    if table_name in commit and commit.paths(table_name, days):
        # Bloom-filter the stored partitions by the incoming rows to avoid shuffling them in full.
        existing = bloom_prefilter(existing, df, df.columns, row_count)
    # A single aggregation replaces a distinct and an anti join.
    grouped = union(df, existing.withColumn("_seen", lit(True))).groupBy(*df.columns)
    new_rows = (
        grouped.agg(count("_seen").alias("_seen")).filter("_seen = 0").drop("_seen")
    )
    return commit.append(table_name, new_rows, DATE)


def _aggregate_feed(
    df: DataFrame, measures: Sequence[Column], counted: str = "*"
) -> tuple[DataFrame, list[str], int]:
    """Return `measures` per flight key, the date partitions and `count(counted)` in one scan."""
    count_expr = count(counted).alias("_size")
    per_flight = materialize(df.groupBy(*FLIGHT_KEY).agg(*measures, count_expr))
    counts_by_day = sum_by_partition(per_flight, DATE, "_size")
    return per_flight.drop("_size"), sorted(counts_by_day), sum(counts_by_day.values())
