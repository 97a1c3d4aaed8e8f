"""Links from an inbound flight to an outbound flight at the same station.

Links are derived from consecutive rows in time order, which avoids self-joins on aircraft, booking
or bag tag.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    struct,
    when,
)

from rampwise.flights.bags import compute_tag_totals
from rampwise.flights.bookings import booking_measures, aggregate_by_leg
from rampwise.flights.cleaning import deduplicate_flights, find_hot_flight_keys
from rampwise.flights.features import with_delays
from rampwise.functions.measures import minutes_between
from rampwise.operators.joins import salted_lookup
from rampwise.operators.ordered import (
    NearestNonNull,
    top_n_per_group,
    measure_groups,
    scan_groups,
    scan_materialized_groups,
)
from rampwise.schema import (
    ACTUAL_ARRIVAL,
    ACTUAL_DEPARTURE,
    ARRIVAL_DELAY,
    BAG_TAG,
    DEPARTURE_DELAY,
    DESTINATION,
    FLIGHT_KEY,
    FLIGHT_TIMES,
    LOCATOR,
    MINIMUM_TURN,
    ORIGIN,
    ROW_ID,
    SCHEDULED_ARRIVAL,
    SCHEDULED_DEPARTURE,
    TAIL_NUMBER,
)
from rampwise.sources.scratch import materialize

MAX_GAP_MINUTES = 1440
# A locator with more legs than this is a seat block, not a journey.
MAX_JOURNEY_LEGS = 8
RISKY_CONNECTION_MINUTES = 30
RUSH_BAG_MINUTES = 45


def build_aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Add the aircraft's previous flight to each flight as the `inbound` struct.

    Flights without a tail number or scheduled departure are dropped. `inbound_row_id` and the
    scheduled `gap_minutes` are null unless the two flights connect.
    """
    valid_flights = with_delays(deduplicate_flights(flights)).dropna(
        subset=[TAIL_NUMBER, SCHEDULED_DEPARTURE]
    )
    detail_columns = [
        ORIGIN,
        DESTINATION,
        *FLIGHT_TIMES,
        MINIMUM_TURN,
        DEPARTURE_DELAY,
        ARRIVAL_DELAY,
    ]
    inbound = struct(
        ROW_ID, DESTINATION, SCHEDULED_ARRIVAL, ACTUAL_ARRIVAL, ARRIVAL_DELAY
    )
    paired = scan_groups(
        valid_flights.select(ROW_ID, TAIL_NUMBER, *detail_columns),
        [TAIL_NUMBER],
        _departure_order(),
        {"inbound": NearestNonNull(inbound)},
    )
    link_columns = {
        "inbound_row_id": col(f"inbound.{ROW_ID}"),
        "gap_minutes": _scheduled_gap(),
    }
    return paired.withColumns(
        {
            name: when(_connects_to_inbound(), value)
            for name, value in link_columns.items()
        }
    )


def build_aircraft_links(flights: DataFrame) -> DataFrame:
    """Link each flight to its aircraft's connecting inbound flight and compute knock-on delay."""
    overlap = minutes_between(SCHEDULED_DEPARTURE, f"inbound.{ACTUAL_ARRIVAL}")
    shortfall = overlap + col(MINIMUM_TURN)
    linked = build_aircraft_rotations(flights).filter(_connects_to_inbound())
    return linked.select(
        ROW_ID,
        "inbound_row_id",
        TAIL_NUMBER,
        col(f"inbound.{ARRIVAL_DELAY}").alias("inbound_arrival_delay"),
        col(DEPARTURE_DELAY).alias("departure_delay"),
        when(shortfall < 0, 0.0).otherwise(shortfall).alias("knock_on_minutes"),
    )


def build_passenger_links(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Aggregate passenger connections by flight pair and flag those with too little time."""
    legs = aggregate_by_leg(booking_measures(bookings)).filter(col(LOCATOR).isNotNull())
    timetable = deduplicate_flights(flights).select(*FLIGHT_KEY, ROW_ID, *FLIGHT_TIMES)
    leg_pax = legs.select(*FLIGHT_KEY, LOCATOR, "total_pax")
    timed_legs = salted_lookup(
        leg_pax, timetable, FLIGHT_KEY, find_hot_flight_keys(bookings)
    )

    # One leg over the limit identifies a seat block, so the rest need not be shuffled. Legs with
    # no matching flight or departure time sort first, so they never separate consecutive legs.
    first_legs = top_n_per_group(
        timed_legs, [LOCATOR], _departure_order(), MAX_JOURNEY_LEGS + 1
    )
    journey_window = Window.partitionBy(LOCATOR)
    arrival = struct(ROW_ID, DESTINATION, SCHEDULED_ARRIVAL, ACTUAL_ARRIVAL)
    timed_arrival = when(col(SCHEDULED_DEPARTURE).isNotNull(), arrival)
    paired = first_legs.withColumns(
        {
            "inbound": lag(timed_arrival).over(
                journey_window.orderBy(*_departure_order())
            ),
            "legs": count("*").over(journey_window),
        }
    )
    link_keys = {
        "inbound_row_id": col(f"inbound.{ROW_ID}"),
        "outbound_row_id": col(ROW_ID),
        "station": col(ORIGIN),
    }
    actual_gap = F.min(minutes_between(f"inbound.{ACTUAL_ARRIVAL}", ACTUAL_DEPARTURE))
    return (
        paired.filter((col("legs") <= MAX_JOURNEY_LEGS) & _connects_to_inbound())
        .withColumns(link_keys)
        .groupBy(*link_keys)
        .agg(
            count("*").alias("bookings"),
            F.sum("total_pax").alias("passengers"),
            F.min(_scheduled_gap()).alias("scheduled_minutes"),
            actual_gap.alias("actual_minutes"),
            coalesce(actual_gap < RISKY_CONNECTION_MINUTES, lit(False)).alias(
                "at_risk"
            ),
        )
    )


def trace_bag_feeders(flights: DataFrame, bags: DataFrame) -> DataFrame:
    """Match transfer bags to feeder flights and aggregate counts and transfer times per flight.

    A bag's feeder is the latest prior arrival of its tag at the station, found by an as-of lookup
    partitioned by tag and station. Placeholder tags cause skew, as they can span the whole schedule.
    """
    events = materialize(_build_bag_events(flights, bags))
    tag_groups = measure_groups(events, [BAG_TAG, "station"])
    order = [col("time"), col("leaves"), col(ROW_ID)]

    def carry_from_last_arrival(value: Column) -> NearestNonNull:
        return NearestNonNull(when(~col("leaves"), value))

    # A flight returning to its origin may be listed as arriving before it departs. It cannot be
    # its own feeder, so also carry forward the second-to-last arrival as a fallback.
    last_scan = {"last": carry_from_last_arrival(struct(ROW_ID, "time"))}
    with_arrivals = scan_materialized_groups(events, tag_groups, order, last_scan)
    before_last_scan = {"before_last": carry_from_last_arrival(col("last"))}
    with_arrivals = scan_materialized_groups(
        tag_groups.prepare(with_arrivals), tag_groups, order, before_last_scan
    )
    departures = with_arrivals.filter("leaves").withColumn(
        "feeder", expr(f"IF(last.{ROW_ID} = {ROW_ID}, before_last, last)")
    )
    gap = col("gap")
    is_traced = gap <= MAX_GAP_MINUTES
    return (
        departures.withColumn("gap", minutes_between("feeder.time", "time"))
        .groupBy(ROW_ID)
        .agg(
            count("*").alias("transfer_tags"),
            count_if(is_traced).alias("traced_tags"),
            count_distinct(when(is_traced, col(f"feeder.{ROW_ID}"))).alias(
                "feeder_flights"
            ),
            F.min(when(is_traced, gap)).alias("tightest_minutes"),
            count_if(gap < RUSH_BAG_MINUTES).alias("rush_tags"),
        )
    )


def _build_bag_events(flights: DataFrame, bags: DataFrame) -> DataFrame:
    """Return one event per tag arrival with a known station and time, and per transfer departure."""
    time_columns = (SCHEDULED_DEPARTURE, SCHEDULED_ARRIVAL)
    timetable = deduplicate_flights(flights).select(*FLIGHT_KEY, ROW_ID, *time_columns)
    tags = compute_tag_totals(bags).filter(col(BAG_TAG).isNotNull())
    matched_tags = salted_lookup(
        tags, timetable, FLIGHT_KEY, find_hot_flight_keys(bags), "inner"
    )
    known_arrival = f"{DESTINATION} IS NOT NULL AND {SCHEDULED_ARRIVAL} IS NOT NULL"
    unpivot_sql = f"""stack(2, false, {DESTINATION}, {SCHEDULED_ARRIVAL}, {known_arrival},
                        true, {ORIGIN}, {SCHEDULED_DEPARTURE}, transfer_bags > 0)"""
    events = matched_tags.selectExpr(
        BAG_TAG, ROW_ID, f"{unpivot_sql} AS (leaves, station, time, counts)"
    )
    return events.filter("counts").drop("counts")


def _departure_order() -> list[Column]:
    return [col(SCHEDULED_DEPARTURE), col(ROW_ID)]


def _scheduled_gap() -> Column:
    return minutes_between(f"inbound.{SCHEDULED_ARRIVAL}", SCHEDULED_DEPARTURE)


def _connects_to_inbound() -> Column:
    """Check that the flight departs from the `inbound` destination within a day of its arrival."""
    same_station = col(f"inbound.{DESTINATION}") == col(ORIGIN)
    return same_station & _scheduled_gap().between(0, MAX_GAP_MINUTES)
