"""Point-in-time scoring from the data available shortly before each departure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from rampwise.config import DEFAULT_CONFIG, ScoringConfig
from rampwise.flights.bags import BAG_COUNTS, flag_transfers
from rampwise.flights.bookings import (
    RAW_BOOKING_MEASURES,
    PASSENGER_MEASURES,
    apply_fallbacks,
    extract_raw_booking_measures,
    normalize_bookings,
)
from rampwise.flights.cleaning import clean_flights, find_hot_flight_keys
from rampwise.flights.features import with_features
from rampwise.flights.requests import (
    REQUEST_COUNTS,
    count_requests,
    get_remark_join_key,
)
from rampwise.flights.scoring import score_flights
from rampwise.functions.columns import sum_columns
from rampwise.operators.joins import (
    find_skewed_groups,
    join_on,
    bloom_prefilter,
    salted_lookup,
    union,
)
from rampwise.operators.ordered import RunningTotal, scan_groups
from rampwise.schema import (
    BAG_TAG,
    CLASS,
    DATE,
    DAY,
    FLIGHT_KEY,
    LOCATOR,
    RECEIVED_AT,
    ROW_ID,
    SCHEDULED_DEPARTURE,
    SCORE,
)
from rampwise.sources.scratch import materialize
from rampwise.sources.tables import Feeds

_MEASURES = (*PASSENGER_MEASURES, *REQUEST_COUNTS, *BAG_COUNTS)
_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"


def scores_before_departure(
    feeds: Feeds, lead_minutes: int = 60, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score each flight as of `lead_minutes` before scheduled departure, and add its final class.

    Each flight gets two snapshots, one at its cutoff and one at the maximum timestamp. Both are
    scored together to avoid aggregating the feeds twice.
    """
    early_cutoff = f"{SCHEDULED_DEPARTURE} - INTERVAL {lead_minutes} MINUTES"
    snapshots = clean_flights(feeds.flights).selectExpr(
        "*",
        f"stack(2, true, {early_cutoff}, false, {_MAX_TIMESTAMP}) AS (is_early, cutoff)",
    )
    features = with_features(_with_measures_at_cutoff(snapshots, feeds))
    required_cols = {ROW_ID, DAY, "is_early", "total_pax", "total_bags", "ssr_total"}
    unused_cols = set(features.columns) - required_cols - set(config.difficulty_weights)
    scored = score_flights(
        features.drop(*unused_cols), config, within=["is_early", DAY]
    )
    early_cols = {
        "early_pax": "total_pax",
        "early_bags": "total_bags",
        "early_ssr": "ssr_total",
        "early_score": SCORE,
        "early_class": CLASS,
    }
    aggs = [
        f"max({source_col}) FILTER (WHERE is_early) AS {alias}"
        for alias, source_col in early_cols.items()
    ]
    aggs.append(f"max({CLASS}) FILTER (WHERE NOT is_early) AS final_class")
    return scored.groupBy(ROW_ID, DAY).agg(*map(expr, aggs))


def _match_requests(
    feeds: Feeds,
    cutoffs: DataFrame,
    cutoff_ranges: DataFrame,
    hot_booking_keys: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return requests per flight key by effective time, and totals of the rest by `cutoff`.

    A remark counts only once its booking has been received. Each leg is either joined to its
    remark timestamps or looks up their running total at each of its flight's cutoffs, whichever
    yields fewer rows. For a seat block with many remarks and many routes, the cost is therefore
    their sum rather than their product.
    """
    keys = get_remark_join_key(feeds.remarks)
    bookings = normalize_bookings(feeds.bookings)
    requests = materialize(
        count_requests(feeds.remarks, RECEIVED_AT).filter("ssr_total > 0")
    )
    candidate_bookings = bloom_prefilter(bookings, requests, keys)
    legs = candidate_bookings.groupBy(*FLIGHT_KEY, LOCATOR).agg(
        F.min(RECEIVED_AT).alias("booked_at")
    )
    timestamp_counts = requests.groupBy(*keys).agg(count("*").alias("times"))
    request_legs = salted_lookup(
        legs, timestamp_counts, keys, find_skewed_groups(bookings, keys), "inner"
    )
    request_legs = materialize(
        salted_lookup(
            request_legs, cutoff_ranges, FLIGHT_KEY, hot_booking_keys, "inner"
        )
    )

    legs_to_join = request_legs.filter("times <= cutoffs")
    joined = salted_lookup(
        requests, legs_to_join, keys, find_skewed_groups(requests, keys), "inner"
    )
    joined = joined.withColumn(RECEIVED_AT, greatest(RECEIVED_AT, "booked_at"))

    legs_to_probe = request_legs.filter("times > cutoffs")
    probes = salted_lookup(
        legs_to_probe, cutoffs, FLIGHT_KEY, hot_booking_keys, "inner"
    )
    probes = probes.filter("booked_at <= cutoff")
    timeline = union(
        requests.selectExpr(
            *keys, *REQUEST_COUNTS, f"{RECEIVED_AT} AS cutoff", "false AS probes"
        ),
        probes.selectExpr(*FLIGHT_KEY, LOCATOR, "cutoff", "true AS probes"),
    ).fillna(0, REQUEST_COUNTS)
    running_totals = {f"_{name}": RunningTotal(col(name)) for name in REQUEST_COUNTS}
    cumulative = scan_groups(
        timeline,
        keys,
        list(map(col, ["cutoff", "probes", *FLIGHT_KEY])),
        running_totals,
    )
    totals = (F.sum(f"_{name}").alias(f"probed_{name}") for name in REQUEST_COUNTS)
    return joined, cumulative.filter("probes").groupBy(*FLIGHT_KEY, "cutoff").agg(
        *totals
    )


def _aggregate_bookings(bookings: DataFrame, cutoff_ranges: DataFrame) -> DataFrame:
    """Aggregate passenger measures per flight key and received time in one scan of the feed.

    Most bookings arrive before their day's first cutoff and so count toward every cutoff. These
    are pre-aggregated to one row per flight before the join to flights.
    """
    first_cutoffs = materialize(
        cutoff_ranges.groupBy(DATE).agg(F.min("opens").alias("opens"))
    )
    events = join_on(
        extract_raw_booking_measures(bookings, RECEIVED_AT), first_cutoffs, [DATE]
    )
    effective_time = expr(
        f"IF({RECEIVED_AT} < opens, opens, {RECEIVED_AT}) AS {RECEIVED_AT}"
    )
    totals = events.groupBy(*FLIGHT_KEY, effective_time).agg(
        *sum_columns(RAW_BOOKING_MEASURES)
    )
    return apply_fallbacks(materialize(totals))


def _compute_measure_deltas(
    feeds: Feeds,
    cutoff_ranges: DataFrame,
    matched_requests: DataFrame,
    hot_booking_keys: DataFrame,
) -> DataFrame:
    """Compute measure deltas per flight key and the `cutoff` at which they take effect.

    Only events between a key's first and last early cutoff need their own timestamps; the rest
    collapse into two rows per key. A bag tag is counted at its first occurrence.
    """
    bags = flag_transfers(feeds.bags)
    tags = (
        bags.dropna(subset=BAG_TAG)
        .groupBy(*FLIGHT_KEY, BAG_TAG)
        .agg(F.min(RECEIVED_AT).alias(RECEIVED_AT), lit(1).alias("total_bags"))
    )
    transfers = bags.filter("is_transfer").withColumn("transfer_bags", lit(1))
    effective_time = (
        f"IF({RECEIVED_AT} <= closes, greatest({RECEIVED_AT}, opens), {_MAX_TIMESTAMP})"
    )

    def aggregate_by_cutoff(events: DataFrame, hot_keys: DataFrame) -> DataFrame:
        measures = [name for name in _MEASURES if name in events.columns]
        projected = events.select(*FLIGHT_KEY, RECEIVED_AT, *measures)
        # The ranges have one small row per key, so use a hash join to avoid sorting the events.
        return (
            salted_lookup(
                projected,
                cutoff_ranges.hint("shuffle_hash"),
                FLIGHT_KEY,
                hot_keys,
                "inner",
            )
            .groupBy(*FLIGHT_KEY, expr(f"{effective_time} AS cutoff"))
            .agg(*sum_columns(measures))
        )

    hot_bag_keys = find_hot_flight_keys(feeds.bags)
    deltas = union(
        aggregate_by_cutoff(
            _aggregate_bookings(feeds.bookings, cutoff_ranges), hot_booking_keys
        ),
        aggregate_by_cutoff(matched_requests, hot_booking_keys),
        aggregate_by_cutoff(tags, hot_bag_keys),
        aggregate_by_cutoff(transfers, hot_bag_keys),
    )
    return deltas.groupBy(*FLIGHT_KEY, "cutoff").agg(*sum_columns(_MEASURES))


def _with_measures_at_cutoff(snapshots: DataFrame, feeds: Feeds) -> DataFrame:
    """Add to each snapshot the cumulative measures for its flight key as of its cutoff.

    Rows with duplicate keys may have different cutoffs, so joining them to the events would be
    many-to-many. Snapshots and deltas are unioned into one timeline per key instead.
    """
    cutoffs = materialize(
        snapshots.dropna(subset="cutoff").select(*FLIGHT_KEY, "cutoff").distinct()
    )
    early_cutoff = expr(f"nullif(cutoff, {_MAX_TIMESTAMP})")
    cutoff_ranges = materialize(
        cutoffs.groupBy(*FLIGHT_KEY).agg(
            F.min(early_cutoff).alias("opens"),
            F.max(early_cutoff).alias("closes"),
            count("*").alias("cutoffs"),
        )
    )
    hot_booking_keys = find_hot_flight_keys(feeds.bookings)
    matched_requests, probed_totals = _match_requests(
        feeds, cutoffs, cutoff_ranges, hot_booking_keys
    )
    deltas = _compute_measure_deltas(
        feeds, cutoff_ranges, matched_requests, hot_booking_keys
    )
    timeline = union(snapshots.drop(*_MEASURES), deltas).fillna(0, _MEASURES)
    # Deltas have a null row_id, so they sort before snapshots with the same cutoff.
    sort_keys = [col("cutoff"), col(ROW_ID)]
    running_totals = {f"_{name}": RunningTotal(col(name)) for name in _MEASURES}
    totals = scan_groups(timeline, FLIGHT_KEY, sort_keys, running_totals).filter(
        col("is_early").isNotNull()
    )
    with_measures = totals.drop(*_MEASURES).withColumnsRenamed(
        dict(zip(running_totals, _MEASURES))
    )
    request_totals = {
        name: expr(f"{name} + coalesce(probed_{name}, 0)") for name in REQUEST_COUNTS
    }
    result = join_on(with_measures, probed_totals, [*FLIGHT_KEY, "cutoff"]).withColumns(
        request_totals
    )
    return result.drop(*(f"probed_{name}" for name in REQUEST_COUNTS))
