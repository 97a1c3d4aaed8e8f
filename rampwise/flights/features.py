"""Workload features and actual delays per flight. Every step handles missing input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rampwise.flights.master import build_flight_master
from rampwise.flights.requests import CATEGORY_CODES
from rampwise.functions.measures import clipped_ratio, minutes_between
from rampwise.schema import (
    ACTUAL_ARRIVAL,
    ACTUAL_DEPARTURE,
    ARRIVAL_DELAY,
    DATE,
    DAY,
    DEPARTURE_DELAY,
    GROUND_TIME,
    MINIMUM_TURN,
    SCHEDULED_ARRIVAL,
    SCHEDULED_DEPARTURE,
    SEATS,
    has_columns,
)
from rampwise.sources.tables import Feeds

REQUEST_RATIOS = tuple(f"{category}_ratio" for category in CATEGORY_CODES)

_SPECIAL_NEEDS = ("child_count", "lap_child_count", "stroller_users", "ssr_total")
_DELAYS = {
    DEPARTURE_DELAY: (SCHEDULED_DEPARTURE, ACTUAL_DEPARTURE),
    ARRIVAL_DELAY: (SCHEDULED_ARRIVAL, ACTUAL_ARRIVAL),
}


def with_slack(flights: DataFrame) -> DataFrame:
    """Add slack (ground time minus minimum turn time) and its negation, where higher is harder."""
    if not has_columns(flights, GROUND_TIME, MINIMUM_TURN):
        return flights.withColumn("neg_slack_minutes", lit(None).cast("double"))
    ground_time = col(GROUND_TIME)
    min_turn_time = col(MINIMUM_TURN)
    return flights.withColumns(
        {
            "slack_minutes": ground_time - min_turn_time,
            "neg_slack_minutes": min_turn_time - ground_time,
        }
    )


def with_ratios(master: DataFrame) -> DataFrame:
    """Add load factor and transfer, special needs and request ratios; 0 if inputs are missing."""
    special_needs_count = sum(
        (col(name) for name in _SPECIAL_NEEDS if name in master.columns), lit(0.0)
    )
    enriched = master.withColumn("special_needs_numer", special_needs_count)
    ratio_inputs = {
        "pax_load_factor": ("total_pax", SEATS),
        "transfer_bag_ratio": ("transfer_bags", "total_bags"),
        "special_needs_ratio": ("special_needs_numer", "total_pax"),
    } | {
        f"{category}_ratio": (f"ssr_{category}", "total_pax")
        for category in CATEGORY_CODES
    }
    return enriched.withColumns(
        {
            name: (
                clipped_ratio(*input_cols)
                if has_columns(enriched, *input_cols)
                else lit(0.0)
            )
            for name, input_cols in ratio_inputs.items()
        }
    )


def with_delays(flights: DataFrame) -> DataFrame:
    """Add departure and arrival delays in minutes, where the scheduled and actual columns exist."""
    delay_inputs = {
        name: time_cols
        for name, time_cols in _DELAYS.items()
        if has_columns(flights, *time_cols)
    }
    return flights.withColumns(
        {name: minutes_between(*time_cols) for name, time_cols in delay_inputs.items()}
    )


def with_day(flights: DataFrame) -> DataFrame:
    """Add the scoring day from the date column, or scheduled departure if that column is missing."""
    source_col = DATE if DATE in flights.columns else SCHEDULED_DEPARTURE
    return flights.withColumn(DAY, col(source_col).cast("date"))


def with_features(master: DataFrame) -> DataFrame:
    return with_day(with_delays(with_ratios(with_slack(master))))


def build_feature_table(feeds: Feeds) -> DataFrame:
    """Build the flight master and add all features needed for scoring."""
    return with_features(build_flight_master(feeds))


def is_tight_turn(margin_minutes: float) -> Column:
    return col(GROUND_TIME) <= col(MINIMUM_TURN) + margin_minutes
