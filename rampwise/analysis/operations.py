"""Standard ground operations metrics: delay, tight turns, bags, load and special needs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from rampwise.config import DEFAULT_CONFIG, ScoringConfig
from rampwise.flights.cleaning import clean_flights
from rampwise.flights.features import (
    REQUEST_RATIOS,
    is_tight_turn,
    with_day,
    with_slack,
)
from rampwise.functions.columns import alias_columns
from rampwise.functions.measures import percent, percent_of_rows
from rampwise.functions.parsing import number_or_null
from rampwise.operators.distributions import (
    describe,
    histogram,
    metric_quantiles,
    summary_aggregates,
)
from rampwise.operators.joins import join_on, with_aggregates
from rampwise.operators.ranking import exact_quantiles
from rampwise.operators.regression import (
    is_complete,
    simple_regression_slope,
    two_feature_slopes,
)
from rampwise.schema import (
    ARRIVAL_DELAY,
    CLASS,
    DAY,
    DEPARTURE_DELAY,
    DESTINATION,
    GROUND_TIME,
    MINIMUM_TURN,
    ORIGIN,
    ROW_ID,
    SCORE,
    has_columns,
)
from rampwise.sources.scratch import materialize

MIN_DELAYS_FOR_FIT = 6
SUMMARY_INPUTS = (
    DEPARTURE_DELAY,
    GROUND_TIME,
    MINIMUM_TURN,
    "total_bags",
    "transfer_bags",
    "pax_load_factor",
    "special_needs_ratio",
    *REQUEST_RATIOS,
)

# Cohort name -> (column, threshold). Flights above the threshold form the high group.
COHORTS = {"transfer": ("transfer_bag_ratio", 0.3), "ssr": ("ssr_total", 10)}
HISTOGRAM_METRICS = (DEPARTURE_DELAY, "slack_minutes")
SCATTER_CHARTS = {
    "load_vs_delay": ("pax_load_factor", DEPARTURE_DELAY),
    "transfer_vs_difficulty": ("transfer_bag_ratio", SCORE),
}

Metrics = dict[str, Column]


def is_late(config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    return col(DEPARTURE_DELAY) > config.late_departure_threshold_minutes


def build_delay_metrics(config: ScoringConfig = DEFAULT_CONFIG) -> Metrics:
    return {
        "avg_departure_delay_minutes": avg(DEPARTURE_DELAY),
        "pct_departures_late": percent(
            count_if(is_late(config)), count(DEPARTURE_DELAY)
        ),
    }


def build_turn_metrics(config: ScoringConfig = DEFAULT_CONFIG) -> Metrics:
    is_tight = is_tight_turn(config.tight_turn_margin_minutes)
    return {
        "n_flights_tight_turn": count_if(is_tight),
        "pct_flights_tight_turn": percent_of_rows(is_tight),
    }


def build_bag_metrics() -> Metrics:
    """Build the mean transfer bag ratio.

    Unlike the scoring feature, this ratio is not clipped and excludes flights without bags.
    """
    ratio = expr("IF(total_bags > 0, transfer_bags / total_bags, NULL)")
    return {"avg_transfer_bag_ratio": avg(ratio)}


def build_load_metrics() -> Metrics:
    return {"avg_load_factor": avg("pax_load_factor")}


def build_load_regression_metrics() -> Metrics:
    """Build the slope of a simple regression of departure delay on load factor."""
    slope = simple_regression_slope("pax_load_factor", DEPARTURE_DELAY)
    return {
        "load_vs_delay_slope": when(_has_enough_delay_samples("pax_load_factor"), slope)
    }


def build_multiple_regression_metrics() -> Metrics:
    """Build the coefficients of a regression of delay on special needs ratio and load factor."""
    feature_cols = ("special_needs_ratio", "pax_load_factor")
    slopes = (
        when(_has_enough_delay_samples(*feature_cols), s)
        for s in two_feature_slopes(*feature_cols, DEPARTURE_DELAY)
    )
    return dict(zip(("delay_coeff_special_needs", "delay_coeff_load_factor"), slopes))


def build_delay_regression_metrics() -> Metrics:
    return build_load_regression_metrics() | build_multiple_regression_metrics()


def _has_enough_delay_samples(*feature_cols: str) -> Column:
    return count_if(is_complete([*feature_cols, DEPARTURE_DELAY])) >= MIN_DELAYS_FOR_FIT


def build_standard_metrics(
    features: DataFrame, config: ScoringConfig = DEFAULT_CONFIG
) -> Metrics:
    """Build every standard metric whose input columns are present in `features`."""
    candidates = (
        ([DEPARTURE_DELAY], build_delay_metrics(config)),
        ([GROUND_TIME, MINIMUM_TURN], build_turn_metrics(config)),
        (["transfer_bags", "total_bags"], build_bag_metrics()),
        (["pax_load_factor"], build_load_metrics()),
        ([DEPARTURE_DELAY, "pax_load_factor"], build_load_regression_metrics()),
        (
            [DEPARTURE_DELAY, "pax_load_factor", "special_needs_ratio"],
            build_multiple_regression_metrics(),
        ),
    )
    available = (
        metrics
        for input_cols, metrics in candidates
        if has_columns(features, *input_cols)
    )
    return {name: metric for metrics in available for name, metric in metrics.items()}


def profile_request_ratios(features: DataFrame) -> DataFrame:
    """Describe the distribution of each request ratio over all flights. Scans the input twice."""
    return describe(features, REQUEST_RATIOS)


def build_nested_summary(
    features: DataFrame, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row of standard metrics, with a `describe`-style struct per request ratio present.

    The input should be materialized: it is scanned once for quantiles and once for everything else.
    """
    ratios = [name for name in REQUEST_RATIOS if name in features.columns]
    ratio_stats = {
        ratio: struct(*alias_columns(summary_aggregates(ratio))) for ratio in ratios
    }
    metrics = (
        {"_flights": count("*")}
        | build_standard_metrics(features, config)
        | ratio_stats
    )
    summary = features.agg(*alias_columns(metrics)).drop("_flights")
    if not ratios:
        return summary
    quantiles = {
        f"_{ratio}_{percentile}": expr(
            f"max(IF(metric = '{ratio}', {percentile}, NULL))"
        )
        for ratio in ratios
        for percentile in ("p50", "p90")
    }
    ratio_structs = {
        ratio: expr(f"struct({ratio}.*, _{ratio}_p50 AS p50, _{ratio}_p90 AS p90)")
        for ratio in ratios
    }
    with_quantiles = with_aggregates(
        summary, [], quantiles, taken_from=metric_quantiles(features, ratios)
    )
    return with_quantiles.withColumns(ratio_structs).drop(*quantiles)


def compute_daily_station_metrics(
    features: DataFrame, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the standard delay, turn, bag and load metrics per day and departure station."""
    metrics = {"flights": count("*"), "known_delays": count(DEPARTURE_DELAY)}
    metrics |= (
        build_delay_metrics(config)
        | build_turn_metrics(config)
        | build_bag_metrics()
        | build_load_metrics()
    )
    return features.groupBy(DAY, col(ORIGIN).alias("origin")).agg(
        *alias_columns(metrics)
    )


def find_tight_turns(
    flights: DataFrame, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find raw flights with too little ground time, flagging possible parse failures."""
    is_parseable = (
        number_or_null(GROUND_TIME).isNotNull()
        & number_or_null(MINIMUM_TURN).isNotNull()
    )
    cleaned = with_day(
        with_slack(clean_flights(flights.withColumn("inputs_readable", is_parseable)))
    )
    return cleaned.filter(is_tight_turn(config.tight_turn_margin_minutes)).select(
        ROW_ID,
        DAY,
        col(ORIGIN).alias("origin"),
        col(DESTINATION).alias("destination"),
        "slack_minutes",
        (col("slack_minutes") < 0).alias("below_minimum"),
        "inputs_readable",
    )


def build_cohort_metrics(cohort: str) -> Metrics:
    """Build metrics comparing departure delay in a cohort's high group with all other flights."""
    col_name, threshold = COHORTS[cohort]
    is_high = col(col_name) > threshold
    delay = col(DEPARTURE_DELAY)
    high = when(is_high, delay)
    low = when(is_high, None).otherwise(delay)
    return {
        "high_flights": count(high),
        "low_flights": count(low),
        "high_delay": avg(high),
        "low_delay": avg(low),
        "delay_difference": avg(high) - avg(low),
    }


def compute_cohort_delay_impact(
    features: DataFrame, cohorts: Sequence[str] = tuple(COHORTS)
) -> DataFrame:
    """Compute one row of `build_cohort_metrics` results per cohort in a single pass."""
    structs = (
        struct(lit(name).alias("cohort"), *alias_columns(build_cohort_metrics(name)))
        for name in cohorts
    )
    return features.agg(array(*structs).alias("cohorts")).select(inline("cohorts"))


def summarize_delay_by_class(
    scored: DataFrame, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize departure and arrival delays per difficulty class."""
    delays = materialize(scored.select(CLASS, DEPARTURE_DELAY, ARRIVAL_DELAY))
    class_stats = delays.groupBy(CLASS).agg(
        count("*").alias("flights"),
        count(DEPARTURE_DELAY).alias("known_delays"),
        avg(DEPARTURE_DELAY).alias("avg_departure_delay"),
        count_if(is_late(config)).alias("late"),
        avg(ARRIVAL_DELAY).alias("avg_arrival_delay"),
    )
    quantiles = exact_quantiles(
        delays, [CLASS], DEPARTURE_DELAY, {"p50_delay": 0.5, "p90_delay": 0.9}
    )
    global_window = (
        Window.partitionBy()
    )  # Safe without partitioning: at most four class rows.
    return join_on(class_stats, quantiles, [CLASS]).select(
        CLASS,
        "flights",
        "known_delays",
        "avg_departure_delay",
        "p50_delay",
        "p90_delay",
        percent(col("late"), col("known_delays")).alias("pct_late"),
        percent(col("late"), F.sum("late").over(global_window)).alias(
            "pct_of_all_late"
        ),
        "avg_arrival_delay",
    )


def compute_histograms(
    features: DataFrame, metrics: Sequence[str] = HISTOGRAM_METRICS
) -> DataFrame | None:
    """Count flights per histogram bin for each metric present, or return None if there are none."""
    present = [name for name in metrics if name in features.columns]
    return (
        histogram(features, present).withColumnRenamed("count", "flights")
        if present
        else None
    )


def build_scatter_points(scored: DataFrame) -> DataFrame:
    """Return one point per flight and scatter chart, dropping points with a missing coordinate."""
    points = (
        expr(f"struct('{chart}' AS chart, {ROW_ID}, {x} AS x, {y} AS y)")
        for chart, (x, y) in SCATTER_CHARTS.items()
        if has_columns(scored, x, y)
    )
    return scored.select(inline(array(*points))).dropna(subset=["x", "y"])
