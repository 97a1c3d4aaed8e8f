"""Score analysis: class cutoffs, feature contributions, streaks and stratified samples."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from rampwise.config import DEFAULT_CONFIG, ScoringConfig
from rampwise.flights.scoring import is_difficult, rank_column
from rampwise.functions.columns import column, alias_columns
from rampwise.functions.measures import interpolated_quantile
from rampwise.operators.joins import with_aggregates
from rampwise.operators.ordered import top_n_per_group
from rampwise.schema import (
    CARRIER,
    CLASS,
    DAY,
    DESTINATION,
    DIFFICULT,
    EASY,
    FLIGHT_NUMBER,
    MEDIUM,
    ORIGIN,
    RANK,
    ROW_ID,
    SCORE,
)
from rampwise.sources.scratch import materialize

# Maps each feature to the output column for its contribution to the score.
SCORE_COMPONENTS = {
    "neg_slack_minutes": "slack_part",
    "transfer_bag_ratio": "transfer_part",
    "special_needs_ratio": "special_needs_part",
    "pax_load_factor": "load_part",
}


def compute_class_cutoffs(
    scored: DataFrame, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute daily interpolated cutoffs and class sizes, reusing the daily rank to avoid a sort."""
    ranked = materialize(
        scored.filter(col(DAY).isNotNull()).select(DAY, SCORE, RANK, CLASS)
    )
    score_count = col("scores")
    ascending_rank = score_count - col(RANK) + 1
    easy_cutoff, difficult_cutoff = (
        interpolated_quantile(quantile, col(SCORE), ascending_rank, score_count)
        for quantile in config.classification_quantiles
    )
    metrics = {
        "flights": count("*"),
        "easy_cut": easy_cutoff,
        "difficult_cut": difficult_cutoff,
    }
    for label in (EASY, MEDIUM, DIFFICULT):
        metrics[f"{label.lower()}_flights"] = count_if(col(CLASS) == label)
    with_counts = with_aggregates(ranked, [DAY], {"scores": count(SCORE)})
    return with_counts.groupBy(DAY).agg(*alias_columns(metrics))


def find_main_drivers(
    scored: DataFrame,
    config: ScoringConfig = DEFAULT_CONFIG,
    components: Mapping[str, str] = SCORE_COMPONENTS,
) -> DataFrame:
    """Break down each Difficult flight's score by feature and identify the largest contribution.

    Ties go to the first feature in `components`.
    """
    weights = config.difficulty_weights
    contributions = {
        alias: column(rank_column(name)) * weights[name]
        for name, alias in components.items()
    }
    breakdown = scored.filter(is_difficult()).select(
        ROW_ID, DAY, SCORE, *alias_columns(contributions)
    )
    max_contribution = when(col(SCORE) != 0, array_max(array(*contributions)))
    main_driver = coalesce(
        *(
            when(col(alias) == max_contribution, name)
            for name, alias in components.items()
        )
    )
    return breakdown.withColumns(
        {
            "main_driver": main_driver,
            "main_driver_share": try_divide(max_contribution, col(SCORE)),
        }
    )


def find_difficult_streaks(scored: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive days on which a scheduled service was Difficult.

    Each service is first aggregated to one row per day, so the date range bounds each window.
    """
    service_key = [CARRIER, FLIGHT_NUMBER, "origin", "destination"]
    difficult_days = (
        scored.filter(is_difficult())
        .select(CARRIER, FLIGHT_NUMBER, ORIGIN, DESTINATION, DAY, SCORE)
        .toDF(*service_key, DAY, SCORE)
        .groupBy(*service_key, DAY)
        .agg(F.sum(SCORE).alias("score_sum"), count("*").alias("flights"))
    )
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = unix_date(DAY) - row_number().over(
        Window.partitionBy(*service_key).orderBy(DAY)
    )
    return (
        difficult_days.withColumn("run", streak_id)
        .groupBy(*service_key, "run")
        .agg(
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
            count("*").alias("days"),
            (F.sum("score_sum") / F.sum("flights")).alias("avg_difficulty"),
        )
        .filter(col("days") >= min_days)
        .drop("run")
    )


def draw_stratified_sample(
    scored: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample from each day and class, with inverse-probability weights.

    Rows are selected by a hash of `row_id`, so input order and partitioning have no effect.
    """
    stratum_cols = [DAY, CLASS]
    flights = materialize(scored.filter(col(DAY).isNotNull()))
    hash_order = [xxhash64(lit(seed), ROW_ID), col(ROW_ID)]
    sampled = top_n_per_group(
        flights, stratum_cols, hash_order, per_stratum, "_draw"
    ).drop("_draw")
    with_counts = with_aggregates(
        sampled, stratum_cols, {"stratum_flights": count("*")}, taken_from=flights
    )
    stratum_size = col("stratum_flights")
    return with_counts.withColumn(
        "sample_weight", stratum_size / least(stratum_size, lit(per_stratum))
    )
