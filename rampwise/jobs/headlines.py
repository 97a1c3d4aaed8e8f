"""Headline metrics for turnarounds, delays, load factor and the most difficult destinations."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rampwise.analysis.destinations import get_top_destinations
from rampwise.analysis.operations import (
    COHORTS,
    build_cohort_metrics,
    build_load_metrics,
    build_turn_metrics,
)
from rampwise.config import DEFAULT_CONFIG, ScoringConfig
from rampwise.functions.columns import create_literal_df, alias_columns
from rampwise.jobs.scored_table import read_scored
from rampwise.operators.joins import union
from rampwise.schema import (
    DEPARTURE_DELAY,
    DESTINATION,
    GROUND_TIME,
    MINIMUM_TURN,
    SCORE,
)

logger = logging.getLogger(__name__)

_HEADLINE_SCHEMA = "metric string, place bigint, destination string, figure double"


def run_headlines(
    spark: SparkSession, scored_path: str, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    return compute_headline_metrics(read_scored(spark, scored_path), config)


def compute_headline_metrics(
    scored: DataFrame, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per metric value. Metrics with missing columns are skipped with a warning."""

    def has_required_columns(metric: str, required_cols: list[str]) -> bool:
        missing_cols = [name for name in required_cols if name not in scored.columns]
        if missing_cols:
            logger.warning(
                "skipping %s: the scored table lacks %s",
                metric,
                ", ".join(missing_cols),
            )
        return not missing_cols

    tight_turn_pct = build_turn_metrics(config)["pct_flights_tight_turn"]
    candidates = [
        ("pct_tight_turn", [GROUND_TIME, MINIMUM_TURN], tight_turn_pct),
        (
            "avg_load_factor",
            ["pax_load_factor"],
            build_load_metrics()["avg_load_factor"],
        ),
    ]
    for cohort, (measure, _) in COHORTS.items():
        delay_difference = build_cohort_metrics(cohort)["delay_difference"]
        candidates.append(
            (f"{cohort}_delay_impact", [measure, DEPARTURE_DELAY], delay_difference)
        )
    metrics = {
        metric: expr
        for metric, cols, expr in candidates
        if has_required_columns(metric, cols)
    }

    metric_dfs = [create_literal_df(scored.sparkSession, [], _HEADLINE_SCHEMA)]
    if metrics:
        overall_df = scored.agg(*alias_columns(metrics)).unpivot(
            [], list(metrics), "metric", "figure"
        )
        metric_dfs.append(overall_df.withColumn("place", lit(1)))
    if has_required_columns("top_destination", [DESTINATION, SCORE]):
        top_df = (
            get_top_destinations(scored)
            .drop("flights")
            .withColumnRenamed("avg_difficulty", "figure")
        )
        metric_dfs.append(top_df.withColumn("metric", lit("top_destination")))
    return union(*metric_dfs)
