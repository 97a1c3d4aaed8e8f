"""Special service requests (SSR): extract them from remarks and join them to booking legs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, upper

from rampwise.flights.bookings import normalize_bookings, get_leg_key
from rampwise.flights.cleaning import clean_key, get_flight_partitioning
from rampwise.functions.columns import sum_columns
from rampwise.functions.text import contains_word
from rampwise.operators.joins import find_skewed_groups, join_on, salted_lookup, union
from rampwise.operators.placement import DEFAULT_PLACEMENT, Placement
from rampwise.schema import (
    DATE,
    FLIGHT_KEY,
    FLIGHT_NUMBER,
    LOCATOR,
    REQUEST_TEXT,
    require_columns,
)
from rampwise.sources.scratch import materialize

# IATA service request codes by category.
CATEGORY_CODES = {
    "wheelchair": ("WCHC", "WCHR", "WCHS"),
    "umnr": ("UMNR",),
    "medical": ("MEDA", "STCR", "OXYG"),
    "blind": ("BLND",),
    "deaf": ("DEAF",),
    "pet": ("PETC", "SVAN"),
}
# Placeholder remark values (uppercased) that do not count as requests.
EMPTY_REMARKS = ("", "NONE", "NAN")

# The full join key between remarks and booking legs.
REMARK_KEY = (LOCATOR, FLIGHT_NUMBER, DATE)
CATEGORY_FLAGS = tuple(f"is_{category}" for category in CATEGORY_CODES)
REQUEST_FLAGS = ("is_request", *CATEGORY_FLAGS)
REQUEST_COUNTS = ("ssr_total", *(f"ssr_{category}" for category in CATEGORY_CODES))


def flag_requests(remarks: DataFrame) -> DataFrame:
    """Add an `is_request` flag and one flag per SSR category to each remark."""
    text = col("_upper")
    flags = {"is_request": text.isNotNull() & ~text.isin(*EMPTY_REMARKS)} | {
        f"is_{category}": contains_word("_upper", codes)
        for category, codes in CATEGORY_CODES.items()
    }
    normalized_df = clean_key(remarks).withColumn("_upper", upper(REQUEST_TEXT))
    return normalized_df.withColumns(flags).drop("_upper")


def can_join_remarks(bookings: DataFrame, remarks: DataFrame | None) -> bool:
    """Return whether remarks have request text and normalized bookings have a locator column."""
    return (
        remarks is not None
        and REQUEST_TEXT in remarks.columns
        and LOCATOR in bookings.columns
    )


def get_remark_join_key(remarks: DataFrame) -> list[str]:
    """Return the join key: the locator, plus the flight number and date if present."""
    require_columns(remarks, [LOCATOR], "the remark feed")
    return [name for name in REMARK_KEY if name in remarks.columns]


def count_requests(
    remarks: DataFrame, *extra_keys: str, placement: Placement = DEFAULT_PLACEMENT
) -> DataFrame:
    """Count remark rows, total requests and requests by category for each remark join key."""
    counts = (
        count_if(flag).alias(name) for name, flag in zip(REQUEST_COUNTS, REQUEST_FLAGS)
    )
    flagged_df = placement.place(flag_requests(remarks))
    grouped = flagged_df.groupBy(
        *get_remark_join_key(remarks), *extra_keys, *placement.by
    )
    return grouped.agg(count("*").alias("remark_rows"), *counts)


def get_distinct_booking_legs(bookings: DataFrame) -> DataFrame:
    """Return one row per booking and flight, so duplicates cannot fan out the remark join."""
    normalized_df = normalize_bookings(bookings)
    return normalized_df.select(*get_leg_key(normalized_df)).distinct()


def get_remark_partitioning(bookings: DataFrame, remarks: DataFrame) -> Placement:
    """Return a shared partitioning by flight, or the default if remarks lack the full join key."""
    if len(get_remark_join_key(remarks)) < len(REMARK_KEY):
        return DEFAULT_PLACEMENT
    return get_flight_partitioning(bookings, remarks)


def join_request_counts(
    legs: DataFrame,
    bookings: DataFrame,
    remarks: DataFrame,
    placement: Placement = DEFAULT_PLACEMENT,
) -> DataFrame:
    """Join remark and request counts to the `legs` of `bookings`.

    Remarks are pre-aggregated, so each leg matches at most one row. If the join key lacks the
    flight number or date, a seat block becomes a skewed key with a leg on most flights, so its
    legs are salted. Legs already partitioned with `get_remark_partitioning` are not reshuffled.
    """
    keys = get_remark_join_key(remarks)
    counts_df = count_requests(remarks, placement=placement)
    if len(keys) == len(REMARK_KEY):
        joined_df = join_on(legs, counts_df, keys, placed_by=placement.by)
    else:
        joined_df = salted_lookup(
            legs,
            counts_df,
            keys,
            find_skewed_groups(normalize_bookings(bookings), keys),
        )
    return joined_df.fillna(0, ["remark_rows", *REQUEST_COUNTS])


def count_requests_per_leg(bookings: DataFrame, remarks: DataFrame) -> DataFrame:
    """Return remark and request counts for each booking leg."""
    return join_request_counts(get_distinct_booking_legs(bookings), bookings, remarks)


def join_legs_to_remarks(bookings: DataFrame, remarks: DataFrame) -> DataFrame:
    """Left join booking legs to remarks. Unmatched legs get null text and false flags.

    Remarks with skewed keys are salted. That does not work with an outer join, so matched and
    unmatched legs are computed separately.
    """
    keys = get_remark_join_key(remarks)
    legs = materialize(get_distinct_booking_legs(bookings))
    flagged_df = flag_requests(remarks).select(*keys, REQUEST_TEXT, *REQUEST_FLAGS)
    matched_df = salted_lookup(
        flagged_df, legs, keys, find_skewed_groups(flagged_df, keys), "inner"
    )
    unmatched_df = join_on(legs, flagged_df.select(*keys).distinct(), keys, "anti")
    return union(unmatched_df, matched_df).fillna(False, REQUEST_FLAGS)


def aggregate_requests_by_flight(bookings: DataFrame, remarks: DataFrame) -> DataFrame:
    """Return total and per-category request counts for each flight key with bookings."""
    return (
        count_requests_per_leg(bookings, remarks)
        .groupBy(*FLIGHT_KEY)
        .agg(*sum_columns(REQUEST_COUNTS))
    )
