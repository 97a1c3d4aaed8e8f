"""Queries on delay, turns, load and station workload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rampwise.analysis import operations, stability, turn_times, workload
from rampwise.flights.features import REQUEST_RATIOS
from rampwise.functions.columns import alias_columns
from rampwise.operators.distributions import correlations
from rampwise.plans.inputs import load_features, load_schedule_features, compute_scores
from rampwise.schema import (
    ARRIVAL_DELAY,
    CARRIER,
    DEPARTURE_DELAY,
    DESTINATION,
    ORIGIN,
    SCORE,
    WORKLOAD_FEATURES,
)
from rampwise.sources.outputs import Outputs
from rampwise.sources.scratch import materialize
from rampwise.sources.tables import read_table


def nested_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the summary metrics and request ratio profile as JSON and read them back."""
    flights = materialize(
        load_features(spark, data_dir).select(*operations.SUMMARY_INPUTS)
    )
    outputs = Outputs(spark, out_dir)
    with outputs.release() as release:
        release.write("eda_summary", operations.build_nested_summary(flights), "json")
    return outputs.read("eda_summary")


def eda_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the scalar summary metrics: delay, tight turns, bags, load and special needs."""
    return nested_summary(spark, data_dir, out_dir).drop(*REQUEST_RATIOS)


def delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean departure delay and the percentage of late departures."""
    return load_schedule_features(spark, data_dir).agg(
        *alias_columns(operations.build_delay_metrics())
    )


def avg_transfer_bag_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean transfer bag ratio across flights that have bags."""
    return load_features(spark, data_dir, "bags").agg(
        *alias_columns(operations.build_bag_metrics())
    )


def avg_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean load factor, including empty flights."""
    return load_features(spark, data_dir, "bookings").agg(
        *alias_columns(operations.build_load_metrics())
    )


def delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress departure delay on load factor, and on special needs controlling for load factor."""
    flights = load_features(spark, data_dir, "bookings", "remarks")
    return flights.agg(
        count(DEPARTURE_DELAY).alias("n"),
        *alias_columns(operations.build_delay_regression_metrics())
    )


def load_delay_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear regression slope of departure delay, in minutes, on load factor."""
    flights = load_features(spark, data_dir, "bookings")
    return flights.agg(*alias_columns(operations.build_load_regression_metrics()))


def daily_operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard delay, turn, bag and load metrics per departure station and day."""
    return operations.compute_daily_station_metrics(
        load_features(spark, data_dir, "bookings", "bags")
    )


def tight_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights scheduled with insufficient ground time."""
    return operations.find_tight_turns(read_table(spark, data_dir, "flights"))


def ssr_ratio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each request ratio across all flights."""
    ratios = load_features(spark, data_dir, "bookings", "remarks").select(
        *REQUEST_RATIOS
    )
    return operations.profile_request_ratios(materialize(ratios))


def cohort_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delays in the high-transfer-bag and high-request cohorts with other flights."""
    return operations.compute_cohort_delay_impact(load_features(spark, data_dir))


def transfer_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay impact for the transfer bag cohort only, which needs no bookings or remarks."""
    return operations.compute_cohort_delay_impact(
        load_features(spark, data_dir, "bags"), ["transfer"]
    )


def ssr_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay impact for the service request cohort only, which needs no bag data."""
    flights = load_features(spark, data_dir, "bookings", "remarks")
    return operations.compute_cohort_delay_impact(flights, ["ssr"])


def delay_slack_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of departure delay and ground slack with 30 equal-width bins."""
    return operations.compute_histograms(load_schedule_features(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of delay, slack and the three workload ratios with 30 equal-width bins."""
    metrics = (*operations.HISTOGRAM_METRICS, *WORKLOAD_FEATURES[1:])
    flights = materialize(load_features(spark, data_dir).select(*metrics))
    return operations.compute_histograms(flights, metrics)


def scatter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scatter plot points for load vs. delay and transfer ratio vs. difficulty."""
    return operations.build_scatter_points(
        compute_scores(spark, data_dir, DEPARTURE_DELAY)
    )


def score_delay_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual departure and arrival delays by difficulty class to validate the score."""
    return operations.summarize_delay_by_class(
        compute_scores(spark, data_dir, DEPARTURE_DELAY, ARRIVAL_DELAY)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of the features, score and delay."""
    scored_df = compute_scores(spark, data_dir, DEPARTURE_DELAY)
    return correlations(scored_df, [*WORKLOAD_FEATURES, SCORE, DEPARTURE_DELAY])


def station_hour_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passengers, bags, assistance and Difficult flights by station and departure hour."""
    scored_df = compute_scores(
        spark, data_dir, ORIGIN, "sched_dep_hour", *workload.HOURLY_MEASURES
    )
    return workload.compute_hourly_workload(scored_df)


def peak_concurrent_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent turns (teams needed) and the time of the peak per station and day."""
    return workload.peak_concurrent_turns(read_table(spark, data_dir, "flights"))


def operations_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, difficulty and delay by carrier, station and day, with all subtotals."""
    input_cols = (
        CARRIER,
        ORIGIN,
        DESTINATION,
        DEPARTURE_DELAY,
        *workload.CUBE_MEASURES,
    )
    return workload.operations_cube(compute_scores(spark, data_dir, *input_cols))


def minimum_turn_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ground times of on-time turns with the stated minimum, by fleet type and station."""
    return turn_times.minimum_turn_review(load_schedule_features(spark, data_dir))


def feature_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a feature's distribution drifts from that of the previous week."""
    return stability.compute_feature_drift(load_features(spark, data_dir))
