"""Difficulty metrics by destination and by destination country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    lit,
    try_divide,
    unix_date,
)

from rampwise.flights.scoring import is_difficult
from rampwise.functions.columns import alias_columns
from rampwise.functions.measures import (
    order_alphabetically,
    order_descending,
    percent,
    percent_of_rows,
)
from rampwise.operators.joins import join_on
from rampwise.operators.ranking import top_n_rows, with_global_row_numbers
from rampwise.schema import (
    AIRPORT_CODE,
    COUNTRY,
    DAY,
    DESTINATION,
    SCORE,
    require_columns,
)

TOP_DESTINATIONS = 5

_FEATURE_AVG_COLUMNS = {
    "avg_neg_slack": "neg_slack_minutes",
    "avg_transfer_bag_ratio": "transfer_bag_ratio",
    "avg_special_needs_ratio": "special_needs_ratio",
    "avg_pax_load_factor": "pax_load_factor",
}


def with_destination(flights: DataFrame) -> DataFrame:
    require_columns(flights, [DESTINATION], "the scored table")
    return flights.withColumn("destination", col(DESTINATION))


def build_difficulty_metrics() -> dict[str, Column]:
    """Build the difficulty aggregates. Unscored flights are excluded only from the mean."""
    return {
        "flights": F.count("*"),
        "avg_difficulty": avg(SCORE),
        "pct_difficult": percent_of_rows(is_difficult()),
    }


def order_by_difficulty_desc(name_col: str) -> list[Column]:
    """Return sort keys for descending mean difficulty, breaking ties by `name_col`."""
    return [*order_descending("avg_difficulty"), *order_alphabetically(name_col)]


def summarize_by_destination(scored: DataFrame, limit: int | None = None) -> DataFrame:
    """Aggregate difficulty and feature means per destination, ranked by descending difficulty."""
    metrics = build_difficulty_metrics() | {
        alias: avg(name) for alias, name in _FEATURE_AVG_COLUMNS.items()
    }
    summary = (
        with_destination(scored).groupBy("destination").agg(*alias_columns(metrics))
    )
    ranked = with_global_row_numbers(
        summary, order_by_difficulty_desc("destination"), limit
    )
    return ranked.select("destination", "place", *metrics)


def summarize_by_destination_and_day(scored: DataFrame) -> DataFrame:
    return (
        with_destination(scored)
        .groupBy(DAY, "destination")
        .agg(*alias_columns(build_difficulty_metrics()))
    )


def get_top_destinations(scored: DataFrame, count: int = TOP_DESTINATIONS) -> DataFrame:
    """Return the non-null destinations with the highest mean score, regardless of flight count."""
    avg_scores = (
        with_destination(scored)
        .filter(col("destination").isNotNull())
        .groupBy("destination")
        .agg(avg(SCORE).alias("avg_difficulty"), F.count("*").alias("flights"))
    )
    top = top_n_rows(avg_scores, order_by_difficulty_desc("destination"), count)
    return top.select("place", "destination", "avg_difficulty", "flights")


def get_flights_to_top_destinations(
    scored: DataFrame, count: int = TOP_DESTINATIONS
) -> DataFrame:
    """Return flights to the top destinations, with the destination's rank. Scans `scored` twice."""
    top = get_top_destinations(scored, count).select("destination", "place")
    return with_destination(scored).drop("place").join(broadcast(top), "destination")


def with_country(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Left join the country on `destination`. Duplicate airport codes yield one row per match."""
    country_lookup = airports.select(
        col(AIRPORT_CODE).alias("destination"), lit(True).alias("listed"), COUNTRY
    )
    return join_on(df, country_lookup, ["destination"]).fillna(False, ["listed"])


def summarize_by_country(
    scored: DataFrame, airports: DataFrame, limit: int | None = None
) -> DataFrame:
    """Summarize difficulty per country, pre-aggregating by destination before the lookup."""
    per_destination = (
        with_destination(scored).groupBy("destination").agg(*_build_additive_aggs())
    )
    metrics = {
        "flights": F.sum("flights"),
        "avg_difficulty": try_divide(F.sum("score_sum"), F.sum("scores")),
        "pct_difficult": percent(F.sum("difficult"), F.sum("flights")),
    }
    summary = (
        with_country(per_destination, airports)
        .groupBy(COUNTRY)
        .agg(*alias_columns(metrics))
    )
    return with_global_row_numbers(
        summary, order_by_difficulty_desc(COUNTRY), limit
    ).select(COUNTRY, "place", *metrics)


def compute_weekly_trend(scored: DataFrame) -> DataFrame:
    """Compare each destination's trailing 7 days with the prior 7, for every day it is served.

    The windows run over daily aggregates, so each partition has at most one row per calendar day.
    """
    daily = (
        with_destination(scored)
        .dropna(subset=["destination", DAY])
        .groupBy("destination", DAY)
        .agg(*_build_additive_aggs())
    )
    window = Window.partitionBy("destination").orderBy(unix_date(DAY))
    week = window.rangeBetween(-6, 0)
    prior_week = window.rangeBetween(-13, -7)
    flight_count = F.sum("flights").over(week)
    mean = F.sum("score_sum").over(week) / F.sum("scores").over(week)
    prior_mean = F.sum("score_sum").over(prior_week) / F.sum("scores").over(prior_week)
    metrics = {
        "flights_7d": flight_count,
        "avg_difficulty_7d": mean,
        "pct_difficult_7d": percent(F.sum("difficult").over(week), flight_count),
        "prior_avg_difficulty": prior_mean,
        "trend": mean - prior_mean,
    }
    return daily.select("destination", DAY, *alias_columns(metrics))


def _build_additive_aggs() -> list[Column]:
    return [
        F.count("*").alias("flights"),
        F.count(SCORE).alias("scores"),
        F.sum(SCORE).alias("score_sum"),
        count_if(is_difficult()).alias("difficult"),
    ]
