"""Live passenger counts, request counts and oversale alerts from the booking stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from rampwise.analysis.operations import COHORTS
from rampwise.flights.bookings import (
    RAW_BOOKING_MEASURES,
    apply_fallbacks,
    extract_raw_booking_measures,
    normalize_bookings,
)
from rampwise.flights.cleaning import deduplicate_flights
from rampwise.flights.requests import REQUEST_COUNTS
from rampwise.functions.columns import sum_columns
from rampwise.maintenance.running_totals import (
    add_to_totals,
    get_affected_days,
    read_key_totals,
    match_requests,
    append_new_rows,
)
from rampwise.operators.joins import Lookup, union
from rampwise.operators.ordered import RunningTotal, top_n_per_group, scan_groups
from rampwise.schema import DATE, FLIGHT_KEY, LOCATOR, RECEIVED_AT, SEATS
from rampwise.sources.store import Commit, Store, list_partitions
from rampwise.streaming.sink import start_sink

BOOKING_TOTALS = "booking_totals"
_BOOKED_LEGS = "booked_legs"
_SEATS_ON_SALE = "seats_on_sale"
_SALES = "sales"
_OVERSALE_STATUSES = "oversale_verdicts"


def start_booking_rollup(
    bookings: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain passenger measures and distinct booking counts per flight key.

    Legs are nearly as numerous as bookings and never expire, so they are stored in a table rather
    than in streaming state. Each batch scans the legs for the affected days, then appends the new
    legs and a delta for each changed flight.
    """
    if BOOKING_TOTALS in store and _BOOKED_LEGS not in store:
        raise ValueError(
            f"{store.folder.path} has totals without their legs; use a new store"
        )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        legs_df = batch_df.filter(col(LOCATOR).isNotNull()).select(*FLIGHT_KEY, LOCATOR)
        new_legs_df = append_new_rows(
            commit, _BOOKED_LEGS, legs_df, list_partitions(batch_df, DATE)
        )
        deltas_df = union(
            batch_df.withColumnRenamed(RECEIVED_AT, "last_received_at"),
            new_legs_df.groupBy(*FLIGHT_KEY).agg(count("*").alias("pnr_count")),
        )
        commit.append(
            BOOKING_TOTALS,
            _aggregate_by_flight(deltas_df),
            DATE,
            combine=_aggregate_by_flight,
        )

    measures_df = extract_raw_booking_measures(bookings, RECEIVED_AT)
    return start_sink(measures_df, store, "booking_rollup", process_batch, interval)


def booking_rollup(store: Store) -> DataFrame:
    """Return the current rollup. Fallbacks are applied on read, since any batch can change them."""
    deltas_df = store.read(BOOKING_TOTALS)
    return apply_fallbacks(_aggregate_by_flight(deltas_df), whole_feed=deltas_df)


def _aggregate_by_flight(gains: DataFrame) -> DataFrame:
    last_received_at = F.max("last_received_at").alias("last_received_at")
    return gains.groupBy(*FLIGHT_KEY).agg(
        *sum_columns([*RAW_BOOKING_MEASURES, "pnr_count"]), last_received_at
    )


def start_remark_match(
    bookings: DataFrame, remarks: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain request counts per flight key, whether the remark or the booking arrives first.

    A stream-stream join would keep every raw row of a hot leg key in one state partition, so both
    streams are pre-aggregated per leg instead. Each batch writes and shuffles only its own data,
    but scans the stored legs for the affected days to find matches.
    """
    feeds = {
        "leg": normalize_bookings(bookings).select(*FLIGHT_KEY, LOCATOR),
        "remark": remarks,
    }

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        legs_df, remarks_df = (
            batch_df.dropna(subset=feed).select(f"{feed}.*") for feed in feeds
        )
        _, matches_df = match_requests(
            commit, legs_df, remarks_df, get_affected_days(legs_df)
        )
        add_to_totals(commit, [matches_df])

    combined_df = union(
        *(df.select(struct("*").alias(feed)) for feed, df in feeds.items())
    )
    return start_sink(combined_df, store, "remark_match", process_batch, interval)


def read_request_counts(store: Store) -> DataFrame:
    """Return counts for flight keys with matched requests, flagging those above the threshold."""
    measure, threshold = COHORTS["ssr"]
    counts_df = read_key_totals(store).filter(col(measure) > 0)
    return counts_df.select(
        *FLIGHT_KEY, *REQUEST_COUNTS, (col(measure) > threshold).alias("high_ssr")
    )


def start_oversale_alerts(
    flights: DataFrame, bookings: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain one alert per flight whose running passenger total ever exceeded its seat capacity.

    The total is ordered by receipt time. A late row can shift or retract an alert, so sales are
    stored with their timestamps. Streaming state sums each flight's positive sales as an upper
    bound. Only changed flights whose bound exceeds capacity have their sales reread and their
    status recomputed. Seat capacity is read only on the first start.
    """
    if _SEATS_ON_SALE not in store:
        seats_df = (
            deduplicate_flights(flights)
            .filter(col(SEATS) > 0)
            .select(*FLIGHT_KEY, SEATS)
        )
        with store.commit() as commit:
            commit.replace_partitions(_SEATS_ON_SALE, seats_df, DATE)
    sales_df = extract_raw_booking_measures(bookings, RECEIVED_AT).select(
        *FLIGHT_KEY, RECEIVED_AT, "total_pax"
    )
    totals_df = sales_df.groupBy(*FLIGHT_KEY).agg(
        expr("sum(greatest(total_pax, 0)) AS at_most"), count("*").alias("sales")
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.append(
            _SALES, batch_df.filter("sales IS NULL").select(sales_df.columns), DATE
        )
        updated_totals = Lookup.of(
            batch_df.filter("sales IS NOT NULL").select(totals_df.columns), FLIGHT_KEY
        )
        seats_df = commit.read(
            _SEATS_ON_SALE, list_partitions(updated_totals.rows, DATE)
        )
        candidates_df = (
            updated_totals.attach(seats_df, "sold", *FLIGHT_KEY, how="inner")
            .filter(col("sold.at_most") > col(SEATS))
            .select(*FLIGHT_KEY, SEATS, "sold.sales")
        )
        candidate_lookup = Lookup.of(candidates_df, FLIGHT_KEY, demand="sales")
        history_df = commit.read(_SALES, list_partitions(candidate_lookup.rows, DATE))
        commit.append(
            _OVERSALE_STATUSES,
            _compute_oversale_statuses(history_df, candidate_lookup),
            DATE,
            combine=_get_latest_oversale_statuses,
        )

    return start_sink(
        union(sales_df, totals_df),
        store,
        "oversale_alerts",
        process_batch,
        interval,
        "update",
    )


def oversale_alerts(store: Store) -> DataFrame:
    """Return the current alerts, at most one per flight."""
    return (
        _get_latest_oversale_statuses(store.read(_OVERSALE_STATUSES))
        .dropna(subset="oversold_at")
        .drop("sales")
    )


def _get_latest_oversale_statuses(verdicts: DataFrame) -> DataFrame:
    """Return each flight's latest status, identified by the highest sales count."""
    return top_n_per_group(verdicts, FLIGHT_KEY, [desc("sales")], 1).drop("place")


def _compute_oversale_statuses(
    sales_df: DataFrame, candidate_lookup: Lookup
) -> DataFrame:
    """Compute when each candidate flight first exceeded its seat capacity (null if never)."""
    pax_by_timestamp_df = (
        candidate_lookup.attach(sales_df, "flight", *FLIGHT_KEY, how="inner")
        .groupBy(*FLIGHT_KEY, f"flight.{SEATS}", "flight.sales", RECEIVED_AT)
        .agg(*sum_columns(["total_pax"]))
    )
    running_totals = {"so_far": RunningTotal(col("total_pax"))}
    oversold_at = when(col("so_far") > col(SEATS), col(RECEIVED_AT))
    return (
        scan_groups(pax_by_timestamp_df, FLIGHT_KEY, [col(RECEIVED_AT)], running_totals)
        .groupBy(*FLIGHT_KEY, SEATS, "sales")
        .agg(
            F.min(oversold_at).alias("oversold_at"),
            min_by("so_far", oversold_at).alias("pax_at_alert"),
            F.sum("total_pax").alias("final_pax"),
        )
    )
