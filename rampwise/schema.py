"""Column names shared by all feeds, and schema definitions for the raw feeds."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ROW_ID = "row_id"
DAY = "day"

CARRIER = "company_id"
FLIGHT_NUMBER = "flight_number"
DATE = "scheduled_departure_date_local"
ORIGIN = "scheduled_departure_station_code"
DESTINATION = "scheduled_arrival_station_code"
FLIGHT_KEY = (CARRIER, FLIGHT_NUMBER, DATE, ORIGIN, DESTINATION)
# Reordered for sorting: Spark's sort is fast only when the first column resolves the comparison.
FLIGHT_SORT_KEY = (FLIGHT_NUMBER, DATE, CARRIER, ORIGIN, DESTINATION)

SCHEDULED_DEPARTURE = "scheduled_departure_datetime_local"
SCHEDULED_ARRIVAL = "scheduled_arrival_datetime_local"
ACTUAL_DEPARTURE = "actual_departure_datetime_local"
ACTUAL_ARRIVAL = "actual_arrival_datetime_local"
FLIGHT_TIMES = (
    SCHEDULED_DEPARTURE,
    SCHEDULED_ARRIVAL,
    ACTUAL_DEPARTURE,
    ACTUAL_ARRIVAL,
)

SEATS = "total_seats"
GROUND_TIME = "scheduled_ground_time_minutes"
ACTUAL_GROUND_TIME = "actual_ground_time_minutes"
MINIMUM_TURN = "minimum_turn_minutes"
FLIGHT_FIGURES = (SEATS, GROUND_TIME, ACTUAL_GROUND_TIME, MINIMUM_TURN)

FLEET_TYPE = "fleet_type"
TAIL_NUMBER = "tail_number"
FLIGHT_COLUMNS = (*FLIGHT_KEY, *FLIGHT_TIMES, *FLIGHT_FIGURES, FLEET_TYPE, TAIL_NUMBER)

LOCATOR = "record_locator"
REQUEST_TEXT = "special_service_request"
BAG_TAG = "bag_tag_unique_number"
BAG_TYPE = "bag_type"
RECEIVED_AT = "received_at"

AIRPORT_CODE = "airport_iata_code"
COUNTRY = "iso_country_code"

DEPARTURE_DELAY = "departure_delay_minutes"
ARRIVAL_DELAY = "arrival_delay_minutes"
WORKLOAD_FEATURES = (
    "neg_slack_minutes",
    "transfer_bag_ratio",
    "special_needs_ratio",
    "pax_load_factor",
)

SCORE = "difficulty_score"
RANK = "daily_rank"
CLASS = "difficulty_class"
EASY = "Easy"
MEDIUM = "Medium"
DIFFICULT = "Difficult"


def _text(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


_RECEIVED = StructField(RECEIVED_AT, TimestampNTZType())
_BOOKING_FIELDS = (
    "total_pax",
    "lap_child_count",
    "is_child",
    "is_basic_economy",
    "is_stroller_user",
)

STREAM_SCHEMAS = {
    "bookings": StructType([*_text(LOCATOR, *FLIGHT_KEY, *_BOOKING_FIELDS), _RECEIVED]),
    "bags": StructType([*_text(BAG_TAG, *FLIGHT_KEY, BAG_TYPE), _RECEIVED]),
    "remarks": StructType(
        [*_text(LOCATOR, FLIGHT_NUMBER, DATE, REQUEST_TEXT), _RECEIVED]
    ),
    "flight_updates": StructType(
        [
            StructField("update_id", LongType()),
            StructField("updated_at", TimestampNTZType()),
            *_text("change_type", *FLIGHT_COLUMNS),
        ]
    ),
}


class MissingColumnsError(KeyError):
    """Raised when an input is missing required columns that have no default."""

    def __str__(self) -> str:
        return self.args[0]


def has_columns(df: DataFrame, *names: str) -> bool:
    return set(names) <= set(df.columns)


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
