"""The flight master table: every flight row joined with its booking, request and bag totals."""

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from rampwise.flights.bags import BAG_COUNTS, bag_rollup
from rampwise.flights.bookings import (
    FALLBACK_COLUMNS,
    PASSENGER_MEASURES,
    apply_fallbacks,
    extract_raw_booking_measures,
    aggregate_by_leg,
)
from rampwise.flights.cleaning import clean_flights, get_flight_partitioning
from rampwise.flights.requests import (
    REQUEST_COUNTS,
    join_request_counts,
    can_join_remarks,
    get_remark_partitioning,
)
from rampwise.functions.columns import sum_columns
from rampwise.operators.joins import join_on, salted_lookup, union
from rampwise.operators.ordered import measure_groups
from rampwise.schema import FLIGHT_KEY, FLIGHT_SORT_KEY, require_columns
from rampwise.session import run_concurrently
from rampwise.sources.scratch import materialize
from rampwise.sources.tables import Feeds

MEASURES = (*PASSENGER_MEASURES, "pnr_count", *REQUEST_COUNTS, *BAG_COUNTS)


def sum_per_flight(*shares: DataFrame, placed_by: Sequence[str] = ()) -> DataFrame:
    """Sum partial aggregates into one row per flight key.

    A single aggregation over their union replaces one join per feed and avoids join
    fan-out.
    """
    combined = union(*shares)
    measure_cols = [
        name
        for name in (*MEASURES, *FALLBACK_COLUMNS.values())
        if name in combined.columns
    ]
    return (
        combined.groupBy(*FLIGHT_KEY, *placed_by)
        .agg(*sum_columns(measure_cols))
        .drop(*placed_by)
    )


def flight_totals(feeds: Feeds, without: Collection[str] = ()) -> DataFrame:
    """Aggregate measures for every flight key with bookings or bags, even if no flight matches.

    Leg aggregates are reused for the booking count and the remark join. Each feed is aggregated by
    flight before the union to keep rows narrow in the large shuffles. Reported and fallback values
    are both summed, then resolved from the materialized totals, so each is parsed only once.
    Spark cannot prune columns across materialization, so callers list unused measures in `without`.
    """
    tasks = []
    if feeds.bookings is not None:
        tasks.append(partial(_compute_booking_totals, feeds.bookings, feeds.remarks))
    if feeds.bags is not None:
        tasks.append(partial(bag_rollup, feeds.bags))
    rollups = run_concurrently(feeds.flights.sparkSession, *tasks)
    unused_cols = (
        *without,
        *(
            FALLBACK_COLUMNS[measure]
            for measure in without
            if measure in FALLBACK_COLUMNS
        ),
    )
    totals = reduce(sum_per_flight, rollups).drop(*unused_cols)
    return totals if feeds.bookings is None else apply_fallbacks(materialize(totals))


def _compute_booking_totals(
    bookings: DataFrame, remarks: DataFrame | None
) -> DataFrame:
    raw_measures = extract_raw_booking_measures(bookings)
    remarks_joinable = can_join_remarks(raw_measures, remarks)
    partitioning = (
        get_remark_partitioning(bookings, remarks)
        if remarks_joinable
        else get_flight_partitioning(bookings)
    )
    legs = aggregate_by_leg(partitioning.place(raw_measures), *partitioning.by)
    if remarks_joinable:
        legs = join_request_counts(legs, bookings, remarks, partitioning)
    return sum_per_flight(legs, placed_by=partitioning.by)


def join_flight_totals(
    flights: DataFrame, totals: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    """Left-join totals to cleaned flights, filling missing measures with 0. `hot` keys are salted."""
    measure_cols = [name for name in MEASURES if name in totals.columns]
    join_fn = join_on if hot is None else partial(salted_lookup, hot=hot)
    return join_fn(flights.drop(*measure_cols), totals, FLIGHT_SORT_KEY).fillna(
        0, measure_cols
    )


def build_flight_master(feeds: Feeds, without: Collection[str] = ()) -> DataFrame:
    """Build one master row per input flight row, dropping unmatched bookings, remarks and bags."""
    require_columns(feeds.flights, FLIGHT_KEY, "the flight feed")
    flights = clean_flights(feeds.flights)
    if feeds.bookings is None and feeds.bags is None:
        return flights
    totals, key_grouping = run_concurrently(
        flights.sparkSession,
        partial(flight_totals, feeds, without),
        partial(measure_groups, flights, FLIGHT_KEY),
    )
    return join_flight_totals(flights, totals, key_grouping.hot)
