"""Workload per station, for staffing and reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping,
    min_by,
    row_number,
    struct,
    try_divide,
)

from rampwise.flights.cleaning import clean_flights, get_latest_flight_records
from rampwise.flights.scoring import is_difficult
from rampwise.functions.columns import alias_columns, sum_columns
from rampwise.functions.measures import percent
from rampwise.operators.ordered import RunningTotal, scan_groups
from rampwise.schema import (
    CARRIER,
    DATE,
    DAY,
    DEPARTURE_DELAY,
    DESTINATION,
    MINIMUM_TURN,
    ORIGIN,
    SCHEDULED_DEPARTURE,
    SCORE,
)

HOURLY_MEASURES = (
    "total_pax",
    "total_bags",
    "transfer_bags",
    "ssr_wheelchair",
    "ssr_umnr",
)
CUBE_MEASURES = ("total_pax", "total_bags", "ssr_total")
MAX_TURN_MINUTES = 1440


def compute_hourly_workload(scored: DataFrame) -> DataFrame:
    """Sum passengers, bags, assistance and Difficult flights by station and hour; flag daily peaks."""
    hourly_totals = (
        scored.dropna(subset=[ORIGIN, DAY, "sched_dep_hour"])
        .groupBy(col(ORIGIN).alias("origin"), DAY, "sched_dep_hour")
        .agg(
            count("*").alias("flights"),
            count_if(is_difficult()).alias("difficult_flights"),
            *sum_columns(HOURLY_MEASURES),
        )
    )
    peak_window = Window.partitionBy("origin", DAY).orderBy(
        desc("difficult_flights"), desc("total_pax"), "sched_dep_hour"
    )
    return hourly_totals.withColumn("is_peak", row_number().over(peak_window) == 1)


def peak_concurrent_turns(flights: DataFrame) -> DataFrame:
    """Return the peak number of concurrent turns per station and day, and when it first occurs.

    Each turn lasts the minimum turn time and ends at scheduled departure. A sweep line nets start
    and end events per timestamp and takes their running total, which avoids a self-join.
    """
    min_turn_time = col(MINIMUM_TURN)
    turns = get_latest_flight_records(
        clean_flights(flights)
        .dropna(subset=[ORIGIN, DATE, SCHEDULED_DEPARTURE])
        .filter((min_turn_time > 0) & (min_turn_time <= MAX_TURN_MINUTES))
    )
    start_expr = (
        f"{SCHEDULED_DEPARTURE} - make_dt_interval(0, 0, int(ceil({MINIMUM_TURN})))"
    )
    group_keys = ["origin", DAY]
    deltas = (
        turns.selectExpr(
            f"{ORIGIN} AS origin",
            f"{DATE} AS {DAY}",
            f"stack(2, {start_expr}, 1, {SCHEDULED_DEPARTURE}, -1) AS (instant, change)",
        )
        .groupBy(*group_keys, "instant")
        .agg(F.sum("change").alias("change"), expr("count_if(change > 0) AS starts"))
    )
    running_totals = {"under_way": RunningTotal(col("change"))}
    concurrent_turns = scan_groups(deltas, group_keys, [col("instant")], running_totals)
    return concurrent_turns.groupBy(*group_keys).agg(
        F.sum("starts").alias("turns"),
        F.max("under_way").alias("peak_turns"),
        min_by("instant", struct(-col("under_way"), "instant")).alias("peak_at"),
    )


def operations_cube(scored: DataFrame) -> DataFrame:
    """Build a cube of traffic, difficulty and delay metrics by carrier, origin and day.

    Flights are pre-aggregated by route and day to reduce the number of rows the cube expands.
    """
    dimension_by_flag = {
        "all_carriers": CARRIER,
        "all_origins": "origin",
        "all_days": DAY,
    }
    dimensions = list(dimension_by_flag.values())
    route_totals = (
        scored.withColumn("origin", col(ORIGIN))
        .groupBy(*dimensions, DESTINATION)
        .agg(
            count("*").alias("flights"),
            count_if(is_difficult()).alias("difficult"),
            count(SCORE).alias("scores"),
            count(DEPARTURE_DELAY).alias("delays"),
            *sum_columns([*CUBE_MEASURES, SCORE, DEPARTURE_DELAY]),
        )
    )
    grouping_flags = {
        flag: grouping(name) == 1 for flag, name in dimension_by_flag.items()
    }
    metrics = {
        "flights": F.sum("flights"),
        "destinations": count_distinct(DESTINATION),
        **{name: F.sum(name) for name in CUBE_MEASURES},
        "avg_difficulty": try_divide(F.sum(SCORE), F.sum("scores")),
        "pct_difficult": percent(F.sum("difficult"), F.sum("flights")),
        "avg_departure_delay": try_divide(F.sum(DEPARTURE_DELAY), F.sum("delays")),
    }
    cube = route_totals.cube(*dimensions).agg(*alias_columns(grouping_flags | metrics))
    return cube.select(*grouping_flags, *dimensions, *metrics)
