"""Difficulty scoring: a weighted sum of feature percent ranks among flights on the same day."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    floor,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from rampwise.config import DEFAULT_CONFIG, ScoringConfig
from rampwise.functions.columns import column, quoted, get_unique_column_name
from rampwise.functions.measures import quantile_position
from rampwise.functions.parsing import number_or_null
from rampwise.operators.ordered import Grouping, measure_groups, with_row_numbers
from rampwise.operators.ranking import with_group_aggregates, with_percent_ranks
from rampwise.schema import CLASS, DAY, DIFFICULT, EASY, MEDIUM, RANK, ROW_ID, SCORE
from rampwise.sources.scratch import materialize

DAILY_TOP_FLIGHTS = 15


def rank_column(feature: str) -> str:
    return f"{feature}_pr"


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def filter_known_weights(
    weights: Mapping[str, float], known_features: Sequence[str]
) -> dict[str, float]:
    """Drop weights for unknown features, which rank 0 and so do not affect the score."""
    return {name: weight for name, weight in weights.items() if name in known_features}


def score_flights(
    features: DataFrame,
    config: ScoringConfig = DEFAULT_CONFIG,
    within: Sequence[str] = (DAY,),
    ties_by: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Add feature ranks, the difficulty score, the daily rank and the difficulty class.

    Flights are ranked in groups defined by the `within` columns, which include the day. Flights
    with a null day are kept but not scored. Ties are broken by `ties_by`, nulls last.
    """
    return score_materialized_features(materialize(features), config, within, ties_by)


def score_materialized_features(
    features: DataFrame,
    config: ScoringConfig = DEFAULT_CONFIG,
    within: Sequence[str] = (DAY,),
    ties_by: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Score a feature table that is already cheap to scan repeatedly. See `score_flights`.

    Each feature needs its own sort and window, both of which copy every row field by field.
    Passthrough columns are packed into a single struct to reduce that cost.
    """
    weights = config.difficulty_weights

    def score_groups(flights: DataFrame, grouping: Grouping) -> DataFrame:
        ranked_df = with_feature_ranks(flights, grouping, list(weights))
        scored = ranked_df.withColumn(SCORE, compute_weighted_score(weights))
        return with_standing(scored, grouping, config.classification_quantiles, ties_by)

    grouping = measure_groups(features, within)
    scoring_cols = (
        *within,
        *ties_by,
        *weights,
        *map(rank_column, weights),
        DAY,
        SCORE,
        RANK,
        CLASS,
    )
    passthrough_cols = features.drop(*scoring_cols).columns
    struct_col = get_unique_column_name(features, "others")
    if not passthrough_cols:
        return grouping.by_size(features, score_groups)
    packed_df = features.withColumn(
        struct_col, struct(*map(column, passthrough_cols))
    ).drop(*passthrough_cols)
    scored = (
        grouping.by_size(packed_df, score_groups)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )
    positions = {
        name.lower(): position for position, name in enumerate(features.columns)
    }
    ordered_cols = sorted(
        scored.columns, key=lambda name: positions.get(name.lower(), len(positions))
    )
    return scored.select(*map(column, ordered_cols))


def cast_feature_to_double(df: DataFrame, name: str) -> Column:
    """Cast to double: true/false (boolean or string) become 1/0; NaN and invalid values, null."""
    if isinstance(df.schema[name].dataType, NumericType | BooleanType):
        return expr(f"nanvl(double({quoted(name)}), NULL)")
    boolean_sql = f"CASE lower(string({quoted(name)})) WHEN 'true' THEN 1D WHEN 'false' THEN 0D END"
    return coalesce(number_or_null(name), expr(boolean_sql))


def with_feature_ranks(
    df: DataFrame, grouping: Grouping, features: Sequence[str]
) -> DataFrame:
    """Add the percent rank of each feature after casting it to double. Missing features rank 0."""
    values = {
        rank_column(name): cast_feature_to_double(df, name)
        for name in features
        if name in df.columns
    }
    rank_mapping = {rank_col: rank_col for rank_col in values}

    def finalize_rank(rank_col: str) -> Column:
        return (
            expr(f"IF({DAY} IS NULL, NULL, {quoted(rank_col)})")
            if rank_col in values
            else lit(0.0)
        )

    ranked_df = grouping.by_size(
        df.withColumns(values), partial(with_percent_ranks, ranks=rank_mapping)
    )
    return ranked_df.withColumns(
        {rank_col: finalize_rank(rank_col) for rank_col in map(rank_column, features)}
    )


def compute_weighted_score(weights: Mapping[str, float]) -> Column:
    """Sum the weighted ranks in the given order, since floating-point rounding affects ties."""
    terms = (
        column(rank_column(name)) * float(weight) for name, weight in weights.items()
    )
    return sum(terms, lit(0.0))


def with_standing(
    scored: DataFrame,
    grouping: Grouping,
    quantiles: tuple[float, float],
    ties_by: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Add each row's rank by descending score and its difficulty class, ignoring null scores.

    Comparing a score with an interpolated quantile is equivalent to comparing it with the nearest
    actual score on that side. Thresholds are therefore selected by rank, so rounding errors cannot
    change a class.
    """
    if grouping.hot is not None:
        rank_and_classify = partial(with_standing, quantiles=quantiles, ties_by=ties_by)
        return grouping.by_size(materialize(scored), rank_and_classify)
    score = col(SCORE)
    has_day = col(DAY).isNotNull()
    sort_keys = [score.isNull(), -score]
    for name in ties_by:
        sort_keys += [isnull(name), col(name)]
    ranked_df = with_row_numbers(
        scored, grouping, sort_keys, RANK, counts={"_scores": score}
    )

    score_count = col("_scores")
    low, high = (quantile_position(quantile, score_count) for quantile in quantiles)
    ascending_index = score_count - col(RANK)
    thresholds = {
        "_easy_up_to": F.max(when(ascending_index == floor(low), score)),
        "_difficult_from": F.max(when(ascending_index == ceil(high), score)),
    }
    label = (
        when(score >= col("_difficult_from"), DIFFICULT)
        .when(score <= col("_easy_up_to"), EASY)
        .when(score.isNotNull() | (score_count == 0), MEDIUM)
    )
    output_cols = {
        RANK: when(has_day & score.isNotNull(), col(RANK)),
        CLASS: when(has_day, label),
    }
    return (
        with_group_aggregates(ranked_df, grouping, thresholds)
        .withColumns(output_cols)
        .drop("_scores", *thresholds)
    )


def get_daily_top_flights(
    scored: DataFrame, top_n: int = DAILY_TOP_FLIGHTS
) -> DataFrame:
    """Return the `top_n` most difficult flights for each day."""
    return scored.filter(col(RANK) <= top_n)


def is_difficult() -> Column:
    return col(CLASS) == DIFFICULT
