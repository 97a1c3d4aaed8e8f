"""Stability checks: feature drift and sampling uncertainty in the destination ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    expr,
    inline,
    sqrt,
    stddev_pop,
    struct,
)

from rampwise.analysis.destinations import (
    TOP_DESTINATIONS,
    order_by_difficulty_desc,
    with_destination,
)
from rampwise.functions.columns import quoted, sum_columns
from rampwise.operators.joins import Lookup, join_on
from rampwise.operators.ordered import (
    RunningTotal,
    top_n_per_group,
    measure_groups,
    scan_materialized_groups,
)
from rampwise.operators.ranking import with_global_row_numbers
from rampwise.schema import DAY, SCORE, WORKLOAD_FEATURES
from rampwise.sources.scratch import materialize

# The Kolmogorov-Smirnov coefficient for a significance level of 1%.
DRIFT_COEFFICIENT = 1.63


def compute_feature_drift(
    flights: DataFrame,
    features: Sequence[str] = WORKLOAD_FEATURES,
    baseline_days: int = 7,
) -> DataFrame:
    """Compare each feature's daily distribution with that of the preceding `baseline_days`.

    Daily ranks mask shifts that affect a whole day, such as a failed feed. `distance` is the
    exact two-sample Kolmogorov-Smirnov statistic, and `drifted` is true if it exceeds
    `threshold`. Distance and threshold are null without a baseline. Values are pre-aggregated
    into counts, so only each day's distinct values are exploded across the following days.
    """
    group_keys = [DAY, "feature"]
    values = flights.dropna(subset=DAY).unpivot(
        [DAY], list(map(quoted, features)), "feature", "x"
    )
    value_counts = materialize(
        values.dropna(subset="x")
        .groupBy(*group_keys, "x")
        .count()
        .withColumn("age", expr(f"explode(sequence(0, {baseline_days}))"))
        .groupBy(date_add(DAY, "age").alias(DAY), "feature", "x")
        .agg(
            expr("sum(IF(age = 0, count, 0)) AS n"),
            expr("sum(IF(age > 0, count, 0)) AS baseline_n"),
        )
    )
    totals = value_counts.groupBy(*group_keys).agg(
        *sum_columns(["n", "baseline_n"]), count("*").alias("steps")
    )
    sample_sizes = Lookup.of(totals.filter("n > 0"), group_keys, demand="steps")
    running_totals = {
        "own": RunningTotal(col("n")),
        "earlier": RunningTotal(col("baseline_n")),
    }
    cumulative_counts = scan_materialized_groups(
        value_counts,
        measure_groups(value_counts, group_keys),
        [col("x")],
        running_totals,
    )
    threshold = sqrt(expr("1 / n + try_divide(1, baseline_n)")) * DRIFT_COEFFICIENT
    return (
        sample_sizes.attach(cumulative_counts, "all", *group_keys, how="inner")
        .groupBy(*group_keys, "all.n", "all.baseline_n")
        .agg(
            expr(
                "max(abs(own / all.n - try_divide(earlier, all.baseline_n))) AS distance"
            )
        )
        .withColumn("threshold", threshold)
        .withColumn("drifted", expr("coalesce(distance > threshold, false)"))
    )


def bootstrap_destination_ranks(
    scored: DataFrame,
    resamples: int = 2_000,
    top_n: int = TOP_DESTINATIONS,
    seed: int = 0,
) -> DataFrame:
    """Estimate each destination's probability of ranking among the `top_n` most difficult.

    Scores are daily ranks, so the bootstrap resamples whole days. `top_five_chance` is the fraction
    of resamples with the destination in the top N (standard error at most 0.011 by default).
    `std_error` is the standard deviation of its mean score across the resamples that contain it.

    Flights are pre-aggregated by destination and day, so resampling cost is independent of flight
    volume. Sampling is hash-based, which makes reruns deterministic.
    """
    daily_totals = materialize(
        with_destination(scored)
        .dropna(subset=[SCORE, "destination"])
        .groupBy("destination", DAY)
        .agg(count("*").alias("flights"), F.sum(SCORE).alias("total"))
    )
    days = with_global_row_numbers(daily_totals.groupBy(DAY).count(), [col(DAY)])
    day_count = days.count()
    draws = scored.sparkSession.range(resamples * day_count).selectExpr(
        f"int(id % {resamples}) AS resample",
        f"pmod(xxhash64({seed}, id), {day_count}) + 1 AS place",
    )
    draws_by_day = (
        draws.groupBy("place", "resample")
        .agg(count("*").alias("times"))
        .groupBy("place")
        .agg(collect_list(struct("resample", "times")).alias("draws"))
        .join(days, "place")
    )
    resample_means = materialize(
        Lookup.of(draws_by_day, [DAY], demand="count")
        .attach(daily_totals, "drawn", DAY)
        .repartition(scored.sparkSession.sparkContext.defaultParallelism, "destination")
        .select("destination", "flights", "total", inline("drawn.draws"))
        .groupBy("destination", "resample")
        .agg(expr("sum(times * total) / sum(times * flights) AS avg_difficulty"))
    )
    top_ranked = top_n_per_group(
        resample_means, ["resample"], order_by_difficulty_desc("destination"), top_n
    )
    probabilities = top_ranked.groupBy("destination").agg(
        (count("*") / resamples).alias("top_five_chance")
    )
    std_errors = resample_means.groupBy("destination").agg(
        stddev_pop("avg_difficulty").alias("std_error")
    )
    observed = daily_totals.groupBy("destination").agg(
        F.sum("flights").alias("flights"),
        count("*").alias("days"),
        (F.sum("total") / F.sum("flights")).alias("avg_difficulty"),
    )
    estimates = join_on(
        join_on(observed, probabilities, ["destination"]), std_errors, ["destination"]
    )
    return estimates.fillna(0.0, ["top_five_chance", "std_error"])
