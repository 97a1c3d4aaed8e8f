"""Comparison of stated minimum turn times with the actual ground times of on-time flights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from rampwise.functions.measures import percent
from rampwise.operators.joins import join_on
from rampwise.operators.ranking import exact_quantiles
from rampwise.schema import (
    ACTUAL_GROUND_TIME,
    DEPARTURE_DELAY,
    FLEET_TYPE,
    MINIMUM_TURN,
    ORIGIN,
)
from rampwise.sources.scratch import materialize


def minimum_turn_review(flights: DataFrame) -> DataFrame:
    """Compare on-time flights' ground times with the minimum turn time, by fleet type and station.

    Only turns with a positive actual ground time and minimum are included. The minimum is too high
    if many on-time turns are shorter, and unverified if even the fastest take longer.
    """
    group_keys = [FLEET_TYPE, "origin"]
    is_on_time = col(DEPARTURE_DELAY) <= 0
    ground_time = col(ACTUAL_GROUND_TIME)
    min_turn_time = col(MINIMUM_TURN)
    turns = materialize(
        flights.filter((ground_time > 0) & (min_turn_time > 0)).select(
            FLEET_TYPE,
            col(ORIGIN).alias("origin"),
            when(is_on_time, ground_time).alias("ground"),
            when(is_on_time, min_turn_time).alias("minimum"),
            when(is_on_time, ground_time - min_turn_time).alias("excess"),
        )
    )
    below_minimum_count = count_if(col("excess") < 0)
    turn_stats = turns.groupBy(*group_keys).agg(
        count("*").alias("turns"),
        count("ground").alias("punctual_turns"),
        avg("minimum").alias("avg_minimum_turn"),
        below_minimum_count.alias("below_minimum_turns"),
        percent(below_minimum_count, count("ground")).alias("pct_below_minimum"),
    )
    quantiles = {
        "ground": {"p10_ground_minutes": 0.1, "p50_ground_minutes": 0.5},
        "excess": {"p50_excess_minutes": 0.5},
    }
    for value_col, probabilities in quantiles.items():
        turn_stats = join_on(
            turn_stats,
            exact_quantiles(turns, group_keys, value_col, probabilities),
            group_keys,
        )
    trailing_cols = ("below_minimum_turns", "pct_below_minimum")
    return turn_stats.select(*turn_stats.drop(*trailing_cols).columns, *trailing_cols)
