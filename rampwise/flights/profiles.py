"""Scoring under multiple weight profiles at once, and weight sensitivity analysis."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, inline, lit, struct

from rampwise.config import DEFAULT_CONFIG, ScoringConfig
from rampwise.flights.scoring import (
    DAILY_TOP_FLIGHTS,
    filter_known_weights,
    get_numeric_columns,
    compute_weighted_score,
    with_feature_ranks,
    with_standing,
)
from rampwise.operators.ordered import Grouping, measure_groups
from rampwise.schema import CLASS, DAY, RANK, ROW_ID, SCORE
from rampwise.sources.scratch import materialize

PROFILE = "profile_name"
MAX_TERMS = 10_000

Profiles = Mapping[str, Mapping[str, float]]


def read_profiles(score_weights: DataFrame) -> Profiles:
    """Collect each profile's weights in term order. The driver needs them to build the query plan."""
    profiles = defaultdict(dict)
    terms = score_weights.take(MAX_TERMS + 1)
    if len(terms) > MAX_TERMS:
        raise ValueError(f"the weight profiles have more than {MAX_TERMS} terms")
    for term in sorted(terms, key=lambda term: (term.term_no, term.feature)):
        profiles[term.profile_name][term.feature] = term.weight
    return dict(profiles)


def profile_scores(
    features: DataFrame, profiles: Profiles, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the score, daily rank and class for each profile and flight."""
    ranked, day_grouping = _rank_profile_features(features, list(profiles.values()))
    return _score_profiles(
        ranked, day_grouping, profiles, config, get_numeric_columns(features)
    )


def weight_sensitivity(
    features: DataFrame, profiles: Profiles, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare class, rank and top-list membership under each profile with the `config` baseline."""
    numeric_cols = get_numeric_columns(features)
    dated_features = features.filter(col(DAY).isNotNull())
    ranked, day_grouping = _rank_profile_features(
        dated_features, [config.difficulty_weights, *profiles.values()]
    )
    baseline = with_standing(
        ranked.withColumn(
            SCORE,
            compute_weighted_score(
                filter_known_weights(config.difficulty_weights, numeric_cols)
            ),
        ),
        day_grouping,
        config.classification_quantiles,
    ).withColumnsRenamed({RANK: "base_rank", CLASS: "base_class"})
    comparison = _score_profiles(
        baseline,
        day_grouping,
        profiles,
        config,
        numeric_cols,
        keep=["base_rank", "base_class"],
    )

    rank_shift = F.abs(col(RANK) - col("base_rank"))
    in_both_top_lists = (col(RANK) <= DAILY_TOP_FLIGHTS) & (
        col("base_rank") <= DAILY_TOP_FLIGHTS
    )
    return comparison.groupBy(
        PROFILE, "base_class", col(CLASS).alias("profile_class")
    ).agg(
        count("*").alias("flights"),
        avg(rank_shift).alias("avg_abs_rank_shift"),
        F.max(rank_shift).alias("max_abs_rank_shift"),
        count_if(in_both_top_lists).alias("kept_in_top_list"),
    )


def _rank_profile_features(
    features: DataFrame, weight_sets: Sequence[Mapping[str, float]]
) -> tuple[DataFrame, Grouping]:
    """Rank each referenced feature once, even if multiple weight sets use it."""
    referenced_features = {name for weights in weight_sets for name in weights}
    feature_cols = [
        name for name in get_numeric_columns(features) if name in referenced_features
    ]
    materialized = materialize(
        features.select(*dict.fromkeys([ROW_ID, DAY, *feature_cols]))
    )
    day_grouping = measure_groups(materialized, [DAY])
    return with_feature_ranks(materialized, day_grouping, feature_cols), day_grouping


def _score_profiles(
    ranked: DataFrame,
    day_grouping: Grouping,
    profiles: Profiles,
    config: ScoringConfig,
    numeric_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    scores = array(
        *(
            struct(
                lit(name),
                compute_weighted_score(filter_known_weights(weights, numeric_cols)),
            )
            for name, weights in profiles.items()
        )
    ).cast(f"array<struct<{PROFILE}: string, {SCORE}: double>>")
    scored = ranked.select(ROW_ID, DAY, *keep, inline(scores))
    profile_grouping = replace(
        day_grouping,
        keys=(PROFILE, DAY),
        table_rows=day_grouping.table_rows * len(profiles),
    )
    classified = with_standing(
        scored, profile_grouping, config.classification_quantiles
    )
    return classified.select(PROFILE, ROW_ID, DAY, SCORE, RANK, CLASS, *keep)
