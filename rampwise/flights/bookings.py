"""Passenger measures from booking feeds with varying column names and flag formats.

A feed either provides numeric values for a measure or it does not, so the choice between the
reported value and its fallback (a yes/no flag, or one passenger per row) is made once per feed:
the fallback applies when the reported values sum to 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from rampwise.flights.cleaning import clean_flights, clean_key, get_flight_partitioning
from rampwise.functions import parsing
from rampwise.functions.columns import alias_columns, sum_columns
from rampwise.functions.measures import clipped_ratio
from rampwise.operators.joins import join_on, union, with_aggregates
from rampwise.schema import DATE, FLIGHT_KEY, LOCATOR, ROW_ID, SEATS, require_columns
from rampwise.sources.scratch import materialize

# Accepted source column names for each booking field, in order of preference.
COLUMN_ALIASES = {
    LOCATOR: (LOCATOR, "pnr_id", "pnr_number", "pnr"),
    "total_pax": ("total_pax", "pax", "passenger_count", "pnr_pax_count", "pax_count"),
    "lap_child_count": (
        "lap_child_count",
        "lap_infant_count",
        "lap_infants",
        "lap_infant",
    ),
    "basic_economy_pax": ("basic_economy_pax", "basic_economy_count", "basic_econ_pax"),
    "is_basic_economy": ("is_basic_economy", "basic_economy_flag", "is_basic_econ"),
    "is_child": ("is_child", "child_flag", "is_child_flag", "child_indicator"),
    "is_stroller_user": (
        "is_stroller_user",
        "stroller",
        "stroller_flag",
        "stroller_indicator",
    ),
}

# The numeric source column for each measure, and the flag column used as its fallback.
_MEASURE_SOURCE_COLUMNS = {
    "total_pax": "total_pax",
    "lap_child_count": "lap_child_count",
    "basic_economy_pax": "basic_economy_pax",
    "child_count": "is_child",
    "stroller_users": "is_stroller_user",
}
_MEASURE_FLAG_COLUMNS = {
    "basic_economy_pax": "is_basic_economy",
    "child_count": "is_child",
    "stroller_users": "is_stroller_user",
}

PASSENGER_MEASURES = tuple(_MEASURE_SOURCE_COLUMNS)
FALLBACK_COLUMNS = {
    measure: f"{measure}_fallback" for measure in ("total_pax", *_MEASURE_FLAG_COLUMNS)
}
RAW_BOOKING_MEASURES = (*PASSENGER_MEASURES, *FALLBACK_COLUMNS.values())


def normalize_bookings(bookings: DataFrame) -> DataFrame:
    """Normalize the flight key and rename aliased columns to their canonical names."""
    require_columns(bookings, FLIGHT_KEY, "the booking feed")
    rename_map, redundant_cols = {}, []
    for canonical_name, aliases in COLUMN_ALIASES.items():
        present_cols = [name for name in aliases if name in bookings.columns]
        rename_map |= dict.fromkeys(present_cols[:1], canonical_name)
        redundant_cols += present_cols[1:]
    return clean_key(bookings.drop(*redundant_cols).withColumnsRenamed(rename_map))


def extract_raw_booking_measures(
    bookings: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Extract the reported and fallback measures for each booking row. All are additive."""
    normalized = normalize_bookings(bookings)

    def parse_or_zero(parser, field: str) -> Column:
        return parser(field) if field in normalized.columns else lit(0.0)

    measure_exprs = (
        {
            measure: parse_or_zero(parsing.number, field)
            for measure, field in _MEASURE_SOURCE_COLUMNS.items()
        }
        | {FALLBACK_COLUMNS["total_pax"]: lit(1.0)}
        | {
            FALLBACK_COLUMNS[measure]: parse_or_zero(parsing.flag, field)
            for measure, field in _MEASURE_FLAG_COLUMNS.items()
        }
    )
    return normalized.select(
        *get_leg_key(normalized), *alias_columns(measure_exprs), *passthrough_cols
    )


def apply_fallbacks(
    raw_measures: DataFrame, whole_feed: DataFrame | None = None
) -> DataFrame:
    """Replace each measure with its fallback if its reported values sum to 0 across the feed.

    `raw_measures` holds rows or sums from `extract_raw_booking_measures`. If it does not cover
    the entire feed exactly once, pass `whole_feed` to compute the feed-level sums from.
    """
    measures = [
        measure for measure in FALLBACK_COLUMNS if measure in raw_measures.columns
    ]
    fallback_flags = {
        f"_no_{measure}": expr(f"sum({measure}) = 0") for measure in measures
    }
    resolved_measures = {
        name: expr(f"IF(_no_{name}, {FALLBACK_COLUMNS[name]}, {name})")
        for name in measures
    }
    flagged = with_aggregates(raw_measures, [], fallback_flags, taken_from=whole_feed)
    return flagged.withColumns(resolved_measures).drop(
        *fallback_flags, *FALLBACK_COLUMNS.values()
    )


def booking_measures(bookings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the flight key, record locator and five passenger measures for each booking row."""
    return apply_fallbacks(extract_raw_booking_measures(bookings, *passthrough_cols))


def get_leg_key(bookings: DataFrame) -> list[str]:
    """Return the key of a leg (one booking on one flight): flight key plus locator, if present."""
    return [*FLIGHT_KEY, LOCATOR] if LOCATOR in bookings.columns else list(FLIGHT_KEY)


def aggregate_by_leg(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum raw or resolved booking measures per leg; `pnr_count` is a partial count for the flight.

    Counting distinct locators in two stages spreads a hot flight key across many tasks, and
    produces the table that remarks are joined to.
    """
    sum_exprs = sum_columns(name for name in RAW_BOOKING_MEASURES if name in df.columns)
    if LOCATOR in df.columns:
        pnr_count = col(LOCATOR).isNotNull().cast("long")
    else:
        pnr_count = count(DATE)
    return df.groupBy(*get_leg_key(df), *extra_keys).agg(
        *sum_exprs, pnr_count.alias("pnr_count")
    )


def booking_rollup(bookings: DataFrame) -> DataFrame:
    """Aggregate passenger measures and distinct bookings per flight key in one full scan."""
    raw_measures = extract_raw_booking_measures(bookings)
    partitioning = get_flight_partitioning(bookings)
    legs = aggregate_by_leg(partitioning.place(raw_measures), *partitioning.by)
    totals = legs.groupBy(*FLIGHT_KEY, *partitioning.by).agg(
        *sum_columns([*RAW_BOOKING_MEASURES, "pnr_count"])
    )
    return apply_fallbacks(materialize(totals.drop(*partitioning.by)))


def compute_combined_load(
    flights: DataFrame, own_bookings: DataFrame, partner_bookings: DataFrame
) -> DataFrame:
    """Compute each flight's load factor across both booking feeds and flag oversold flights."""
    all_bookings = union(
        *(
            booking_measures(feed).withColumnRenamed("total_pax", measure)
            for measure, feed in (
                ("own_pax", own_bookings),
                ("partner_pax", partner_bookings),
            )
        )
    )
    totals = all_bookings.groupBy(*FLIGHT_KEY).agg(
        *sum_columns(["own_pax", "partner_pax"]),
        count_distinct(LOCATOR).alias("pnr_count"),
    )
    measures = ["own_pax", "partner_pax", "pnr_count"]
    flight_capacity = clean_flights(flights).select(ROW_ID, SEATS, *FLIGHT_KEY)
    flight_loads = join_on(flight_capacity, totals, FLIGHT_KEY).fillna(0, measures)
    return flight_loads.withColumn("pax", col("own_pax") + col("partner_pax")).select(
        ROW_ID,
        SEATS,
        *measures,
        clipped_ratio("pax", SEATS).alias("combined_load_factor"),
        ((col(SEATS) > 0) & (col("pax") > col(SEATS))).alias("oversold"),
    )
