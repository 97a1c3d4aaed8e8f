"""Approximate analytics using mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    upper,
    when,
    xxhash64,
)

from rampwise.config import DEFAULT_CONFIG, ScoringConfig
from rampwise.flights.bookings import normalize_bookings
from rampwise.flights.scoring import (
    filter_known_weights,
    get_numeric_columns,
    rank_column,
    compute_weighted_score,
)
from rampwise.functions.columns import column, alias_columns, quoted
from rampwise.functions.measures import quantile_position
from rampwise.operators.distributions import find_frequent_values
from rampwise.operators.joins import join_on, union
from rampwise.schema import (
    BAG_TAG,
    DATE,
    DAY,
    DEPARTURE_DELAY,
    DESTINATION,
    DIFFICULT,
    EASY,
    LOCATOR,
    MEDIUM,
    ORIGIN,
    REQUEST_TEXT,
    ROW_ID,
)
from rampwise.sources.scratch import materialize

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Number of evenly spaced quantiles used to summarize a feature's daily distribution.
NUM_QUANTILE_BOUNDARIES = 255
# Width of the histogram bins used to classify approximate scores.
SCORE_BIN_WIDTH = 0.001


def build_booking_sketches(bookings: DataFrame) -> DataFrame:
    """Build a row count and a HyperLogLog sketch of the locators per day and destination."""
    # Hash the locators first: the sketch skips empty strings, which are valid locators.
    locator_hash = when(col(LOCATOR).isNotNull(), xxhash64(LOCATOR))
    return (
        normalize_bookings(bookings)
        .groupBy(col(DATE).alias(DAY), col(DESTINATION).alias("destination"))
        .agg(
            count("*").alias("booking_rows"),
            hll_sketch_agg(locator_hash, SKETCH_PRECISION).alias("locators"),
        )
    )


def estimate_distinct_bookings(sketches: DataFrame) -> DataFrame:
    """Merge `build_booking_sketches` output into estimates per day, per destination and overall."""
    level = expr(
        f"CASE 0 WHEN grouping({DAY}) THEN 'day' WHEN grouping(destination) THEN 'destination' "
        "ELSE 'all' END"
    )
    aggs = {
        "level": level,
        "booking_rows": F.sum("booking_rows"),
        "approx_bookings": hll_sketch_estimate(hll_union_agg("locators")),
    }
    grouped = sketches.groupingSets([[DAY], ["destination"]], DAY, "destination")
    overall = sketches.agg(*alias_columns(aggs | {"level": lit("all")})).fillna(0)
    merged = union(grouped.agg(*alias_columns(aggs)), overall)
    return merged.select("level", DAY, "destination", "booking_rows", "approx_bookings")


def estimate_delay_quantiles(
    flights: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate departure delay quantiles per departure station and for the whole network."""
    delays = flights.select(col(ORIGIN).alias("origin"), DEPARTURE_DELAY)
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        delays.filter(col(DEPARTURE_DELAY).isNotNull())
        .rollup("origin")
        .agg(
            expr("IF(grouping(origin) = 1, 'all', 'origin') AS level"),
            count("*").alias("n"),
            percentile_approx(DEPARTURE_DELAY, probabilities, QUANTILE_ACCURACY).alias(
                "delays"
            ),
        )
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "delays"))
    exploded = summaries.select("*", by_percentile.alias("percent", "delay_minutes"))
    return exploded.select("level", "origin", "percent", "n", "delay_minutes")


def find_placeholder_values(
    bookings: DataFrame, bags: DataFrame, remarks: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find locators, bag tags and request texts that make up at least `min_share` of their feed."""
    values_by_kind = {
        "locator": normalize_bookings(bookings).select(LOCATOR),
        "tag": bags.select(BAG_TAG),
        "request": remarks.select(upper(REQUEST_TEXT)),
    }
    return union(
        *(
            find_frequent_values(values.toDF("value"), min_share).selectExpr(
                f"'{kind}' AS kind", "value", "count AS approx_count", "total_rows"
            )
            for kind, values in values_by_kind.items()
        )
    )


def compute_approximate_scores(
    features: DataFrame, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute approximate scores and classes without sorting the flights.

    Each feature's percent rank is estimated from its daily quantile boundaries, to within 0.003.
    Class cutoffs come from a score histogram rather than a sketch: a histogram bounds the error
    in value instead of rank, so a cutoff cannot jump across a gap between two scores.
    """
    weights = filter_known_weights(
        config.difficulty_weights, get_numeric_columns(features)
    )
    flights = materialize(
        features.select(*map(column, dict.fromkeys([ROW_ID, DAY, *weights])))
    )
    score = when(col(DAY).isNotNull(), compute_weighted_score(weights))
    ranked = _with_approximate_ranks(flights, list(weights))
    scored = materialize(ranked.select(ROW_ID, DAY, score.alias("approx_score")))

    binned = scored.withColumn("step", floor(col("approx_score") / SCORE_BIN_WIDTH))
    cutoffs = materialize(_compute_cutoff_bins(binned, config.classification_quantiles))
    label = (
        when(col("step") >= col("difficult_from"), DIFFICULT)
        .when(col("step") <= col("easy_up_to"), EASY)
        .when(col("step").isNotNull(), MEDIUM)
    )
    with_cutoffs = join_on(binned, cutoffs, [DAY])
    return with_cutoffs.select(ROW_ID, DAY, "approx_score", label.alias("approx_class"))


def _with_approximate_ranks(
    flights: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    probabilities = ", ".join(
        f"{(i + 0.5) / NUM_QUANTILE_BOUNDARIES}D"
        for i in range(NUM_QUANTILE_BOUNDARIES)
    )

    def build_summary(value: str) -> Column:
        return expr(
            f"""struct(percentile_approx({value}, array({probabilities}), {QUANTILE_ACCURACY}) AS ladder,
                       count({value}) AS size, min({value}) <=> max({value}) AS constant)"""
        )

    summaries = {
        f"_day_{i}": build_summary(quoted(name)) for i, name in enumerate(feature_cols)
    }
    per_day = flights.groupBy(DAY).agg(
        count("*").alias("_flights"), *alias_columns(summaries)
    )
    ranked = join_on(flights, materialize(per_day), [DAY])
    for summary_col, name in zip(summaries, feature_cols):
        value, boundaries = quoted(name), f"{summary_col}.ladder"
        ranked = _search_quantile_boundaries(ranked, "_below", boundaries, f"< {value}")
        ranked = _search_quantile_boundaries(
            ranked, "_up_to", boundaries, f"<= {value}"
        )
        midrank = f"(_below + _up_to) / {2 * NUM_QUANTILE_BOUNDARIES} + 0.5D / {summary_col}.size"
        rank = f"CASE WHEN {summary_col}.constant THEN 0.0D WHEN {value} IS NOT NULL THEN {midrank} END"
        ranked = ranked.withColumn(rank_column(name), expr(rank))
    return ranked


def _search_quantile_boundaries(
    df: DataFrame, output_col: str, boundaries: str, predicate: str
) -> DataFrame:
    """Add the count of leading boundaries that satisfy `predicate`, using binary search.

    Each search step is one projection. A higher-order function would fall back from codegen and
    copy the boundary arrays for every row.
    """
    result = df.withColumn(output_col, lit(0))
    for power in reversed(range(NUM_QUANTILE_BOUNDARIES.bit_length())):
        next_index = f"{output_col} + {2**power}"
        step = f"IF(try_element_at({boundaries}, {next_index}) {predicate}, {next_index}, {output_col})"
        result = result.withColumn(output_col, expr(step))
    return result


def _compute_cutoff_bins(
    binned: DataFrame, quantiles: tuple[float, float]
) -> DataFrame:
    """Find the bins containing each day's two cutoffs. The score range bounds the bins per day."""
    day_window = Window.partitionBy(DAY)
    bin_counts = (
        binned.filter(col("step").isNotNull())
        .groupBy(DAY, "step")
        .count()
        .withColumn("through", F.sum("count").over(day_window.orderBy("step")))
        .withColumn("size", F.sum("count").over(day_window))
    )
    low, high = (quantile_position(quantile, col("size")) for quantile in quantiles)
    return bin_counts.groupBy(DAY).agg(
        F.min(when(col("through") > floor(low), col("step"))).alias("easy_up_to"),
        F.min(when(col("through") > ceil(high), col("step"))).alias("difficult_from"),
    )
