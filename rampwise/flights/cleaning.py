"""Type casting for the flight feed and normalization of the flight key shared by all feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, hour

from rampwise.functions import parsing
from rampwise.operators.joins import find_skewed_groups
from rampwise.operators.ordered import top_n_per_group
from rampwise.operators.placement import Placement
from rampwise.schema import (
    DATE,
    FLIGHT_KEY,
    FLIGHT_NUMBER,
    FLIGHT_FIGURES,
    FLIGHT_TIMES,
    ROW_ID,
    SCHEDULED_DEPARTURE,
)

_KEY_PARSERS = {FLIGHT_NUMBER: parsing.flight_number, DATE: parsing.local_date}
_FLIGHT_PARSERS = (
    _KEY_PARSERS
    | dict.fromkeys(FLIGHT_TIMES, parsing.local_time)
    | dict.fromkeys(FLIGHT_FIGURES, parsing.number)
)


def cleaned(name: str) -> Column:
    """Parse a raw flight column to its type. Carriers, stations and other strings are unchanged."""
    return _FLIGHT_PARSERS.get(name, col)(name)


def clean_key(rows: DataFrame) -> DataFrame:
    """Normalize the flight number and date columns, if present."""
    return rows.withColumns(
        {name: cleaned(name) for name in _KEY_PARSERS if name in rows.columns}
    )


def clean_flights(flights: DataFrame) -> DataFrame:
    """Cast the known columns that are present and pass the others through.

    Unparseable timestamps become null, but unparseable numbers become 0.
    """
    present_cols = [name for name in _FLIGHT_PARSERS if name in flights.columns]
    typed_flights = flights.withColumns({name: cleaned(name) for name in present_cols})
    if SCHEDULED_DEPARTURE in present_cols:
        return typed_flights.withColumn("sched_dep_hour", hour(SCHEDULED_DEPARTURE))
    return typed_flights


def get_latest_flight_records(flights: DataFrame) -> DataFrame:
    """Return the row with the highest `row_id` for each flight key. Expects cleaned flights."""
    return top_n_per_group(flights, FLIGHT_KEY, [desc(ROW_ID)], 1, "_copy").drop(
        "_copy"
    )


def deduplicate_flights(flights: DataFrame) -> DataFrame:
    """Clean raw flights and deduplicate them by flight key."""
    return get_latest_flight_records(clean_flights(flights))


def find_hot_flight_keys(feed: DataFrame) -> DataFrame:
    """Find the skewed flight keys in a raw feed that need salting in joins."""
    return find_skewed_groups(clean_key(feed), FLIGHT_KEY)


def get_flight_partitioning(*feeds: DataFrame) -> Placement:
    """Return a partitioning that co-locates raw feed rows by cleaned flight number and date."""
    return Placement.of([FLIGHT_NUMBER, DATE], cleaned, *feeds)
