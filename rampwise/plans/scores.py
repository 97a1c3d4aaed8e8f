"""Queries that score, rank and classify flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rampwise.analysis import replay, score_views
from rampwise.config import DEFAULT_WEIGHTS, ScoringConfig
from rampwise.flights import profiles
from rampwise.flights.extra_features import (
    EXTENDED_WEIGHTS,
    EXTRA_FEATURES,
    with_extra_features,
)
from rampwise.flights.scoring import (
    get_daily_top_flights,
    rank_column,
    score_flights,
    score_materialized_features,
    compute_weighted_score,
    with_feature_ranks,
)
from rampwise.operators.joins import with_aggregates
from rampwise.operators.ordered import measure_groups
from rampwise.plans.inputs import load_features, compute_scores, load_scoring_input
from rampwise.schema import (
    CARRIER,
    CLASS,
    DAY,
    DEPARTURE_DELAY,
    DESTINATION,
    FLIGHT_KEY,
    FLIGHT_NUMBER,
    ORIGIN,
    RANK,
    ROW_ID,
    SCORE,
    WORKLOAD_FEATURES,
)
from rampwise.sources.scratch import materialize
from rampwise.sources.tables import read_feeds, read_table


def daily_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent rank of each workload feature, partitioned by day."""
    flights = materialize(load_scoring_input(spark, data_dir))
    ranked = with_feature_ranks(
        flights, measure_groups(flights, [DAY]), list(DEFAULT_WEIGHTS)
    )
    return ranked.select(ROW_ID, DAY, *map(rank_column, DEFAULT_WEIGHTS))


def weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's feature ranks and their weighted sum."""
    return daily_percent_rank(spark, data_dir).withColumn(
        SCORE, compute_weighted_score(DEFAULT_WEIGHTS)
    )


def difficulty_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's difficulty score, rank and class within its day."""
    scored = compute_scores(spark, data_dir, *FLIGHT_KEY)
    return scored.select(ROW_ID, *FLIGHT_KEY, DAY, SCORE, RANK, CLASS)


def daily_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's flights by descending difficulty score."""
    return compute_scores(spark, data_dir).select(ROW_ID, DAY, SCORE, RANK)


def difficulty_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each flight as Easy, Medium or Difficult using daily score quantiles."""
    return compute_scores(spark, data_dir).select(ROW_ID, DAY, SCORE, CLASS)


def daily_top_difficult(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most difficult flights per day, with their features."""
    service_cols = (CARRIER, FLIGHT_NUMBER, ORIGIN, DESTINATION)
    top_flights = get_daily_top_flights(compute_scores(spark, data_dir, *service_cols))
    return top_flights.select(
        DAY, RANK, ROW_ID, *service_cols, *WORKLOAD_FEATURES, SCORE, CLASS
    )


def station_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flight relative to departures from the same station on the same day."""
    group_cols = [DAY, "origin"]
    features = load_scoring_input(spark, data_dir, ORIGIN)
    flights = materialize(features.withColumnRenamed(ORIGIN, "origin"))
    scored = score_materialized_features(flights, within=group_cols)
    dated_flights = flights.filter(col(DAY).isNotNull())
    with_counts = with_aggregates(
        scored, group_cols, {"station_flights": count("*")}, dated_flights
    )
    station_rank = col(RANK).alias("station_rank")
    return with_counts.select(
        ROW_ID, *group_cols, "station_flights", SCORE, station_rank, CLASS
    )


def score_added_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score flights with extra features: basic economy share, tight turn, international route."""
    airports = read_table(spark, data_dir, "airports")
    extended_features = with_extra_features(load_features(spark, data_dir), airports)
    flights = extended_features.select(ROW_ID, DAY, *EXTENDED_WEIGHTS)
    return score_flights(flights, ScoringConfig(EXTENDED_WEIGHTS)).select(
        ROW_ID,
        DAY,
        *EXTRA_FEATURES,
        *map(rank_column, EXTRA_FEATURES),
        SCORE,
        RANK,
        CLASS
    )


def profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flight under every weight profile in the `score_weights` table."""
    weights = profiles.read_profiles(read_table(spark, data_dir, "score_weights"))
    return profiles.profile_scores(load_features(spark, data_dir), weights)


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights whose class, rank or top-N membership changes under each weight profile."""
    weights = profiles.read_profiles(read_table(spark, data_dir, "score_weights"))
    return profiles.weight_sensitivity(load_features(spark, data_dir), weights)


def daily_class_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's two score thresholds and flight counts per class."""
    return score_views.compute_class_cutoffs(compute_scores(spark, data_dir))


def flight_main_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each Difficult flight's score by feature and identify the top contributor."""
    return score_views.find_main_drivers(compute_scores(spark, data_dir))


def difficult_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled services classified as Difficult on three or more consecutive days."""
    return score_views.find_difficult_streaks(
        compute_scores(spark, data_dir, *FLIGHT_KEY)
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 flights per day and class, with weights, for charts that cannot plot every row."""
    sample = score_views.draw_stratified_sample(
        compute_scores(spark, data_dir, DEPARTURE_DELAY)
    )
    plot_cols = (SCORE, "pax_load_factor", "transfer_bag_ratio", DEPARTURE_DELAY)
    return sample.select(
        ROW_ID, DAY, CLASS, "stratum_flights", "sample_weight", *plot_cols
    )


def scores_before_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's score as of one hour before departure, along with its final class."""
    return replay.scores_before_departure(read_feeds(spark, data_dir))
