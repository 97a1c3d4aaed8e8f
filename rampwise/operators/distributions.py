"""Histograms, z-scores, correlations and frequent values."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from rampwise.functions.columns import column, create_literal_df, alias_columns, quoted
from rampwise.operators.joins import join_on, with_aggregates
from rampwise.operators.ranking import exact_quantiles, percent_ranks_by_lookup
from rampwise.operators.regression import is_complete
from rampwise.sources.scratch import materialize


def unpivot_metrics(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into (`metric`, `value`) rows, dropping null values."""
    unpivoted_df = df.unpivot([], [quoted(name) for name in metrics], "metric", "value")
    return unpivoted_df.filter(col("value").isNotNull())


def histogram(df: DataFrame, metrics: Sequence[str], bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram over each metric's range, including empty bins.

    The last bin includes the maximum. A constant metric's range is padded by 0.5 on each side.
    """
    values_df = unpivot_metrics(df, metrics)
    padding = "IF(min(value) = max(value), 0.5D, 0.0D)"
    bounds = expr(f"min(value) - {padding} AS lo"), expr(
        f"max(value) + {padding} AS hi"
    )
    metric_bounds_df = broadcast(materialize(values_df.groupBy("metric").agg(*bounds)))
    bin_index = expr(
        f"int(least(floor(try_divide((value - lo) * {bins}, hi - lo)), {bins - 1}))"
    )
    binned_df = values_df.join(metric_bounds_df, "metric").withColumn("bin", bin_index)
    counts_df = binned_df.groupBy("metric", "bin").count()
    all_bins_df = metric_bounds_df.withColumn(
        "bin", expr(f"explode(sequence(0, {bins - 1}))")
    )
    return all_bins_df.join(broadcast(counts_df), ["metric", "bin"], "left").selectExpr(
        "metric",
        "bin",
        f"lo + bin * (hi - lo) / {bins} AS lower_edge",
        f"lo + (bin + 1) * (hi - lo) / {bins} AS upper_edge",
        "coalesce(count, 0) AS count",
    )


def summary_aggregates(col_name: str) -> dict[str, Column]:
    """Build aggregates for a column's count, mean, sample standard deviation, min and max."""
    aggregates = {"n": "count", "mean_value": "avg", "std_value": "stddev_samp"}
    aggregates |= {"min_value": "min", "max_value": "max"}
    return {
        alias: expr(f"{func}({quoted(col_name)})") for alias, func in aggregates.items()
    }


def metric_quantiles(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the exact `p50` and `p90` of each `metric` with non-null values, in one pass."""
    return exact_quantiles(
        unpivot_metrics(df, metrics), ["metric"], "value", {"p50": 0.5, "p90": 0.9}
    )


def describe(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return `summary_aggregates` and `metric_quantiles` for each metric. Reads `df` twice."""
    stats = (
        struct(lit(m).alias("metric"), *alias_columns(summary_aggregates(m)))
        for m in metrics
    )
    summary_df = df.agg(array(*stats).alias("figures")).select(inline("figures"))
    return join_on(summary_df, metric_quantiles(df, metrics), ["metric"])


def with_z_scores(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``<name>_z`` columns using each group's population standard deviation. Reads `df` twice.

    The z-score is 0 if the group is constant or its variance overflows.
    """
    aggregates, z_scores = {}, {}
    for i, name in enumerate(columns):
        value = quoted(name)
        mean = f"_mean_{i}"
        stddev = f"_spread_{i}"
        aggregates[mean] = avg(value)
        aggregates[stddev] = expr(
            f"IF(min({value}) < max({value}), stddev_pop({value}), 0.0D)"
        )
        is_valid = f"{stddev} > 0 AND {stddev} < double('inf')"
        z_scores[f"{name}_z"] = expr(
            f"IF({is_valid}, ({value} - {mean}) / {stddev}, 0.0D)"
        )
    return with_aggregates(df, keys, aggregates).withColumns(z_scores).drop(*aggregates)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations per column pair, using pairwise-complete rows.

    Ranks depend on which rows are included. Pairs with the same null-containing columns form one
    population and share their ranks, so the table is ranked once per population, not per pair.
    """
    input_df = materialize(df.select(*map(column, columns)))
    null_counts = input_df.agg(
        *(count_if(column(name).isNull()) for name in columns)
    ).first()
    cols_with_nulls = {
        name for name, null_count in zip(columns, null_counts) if null_count
    }
    null_cols_by_pair = {
        pair: tuple(name for name in pair if name in cols_with_nulls)
        for pair in itertools.combinations(columns, 2)
    }
    population_ids = {
        cols: i for i, cols in enumerate(dict.fromkeys(null_cols_by_pair.values()))
    }

    memberships = (
        when(is_complete(cols), population_id) if cols else lit(population_id)
        for cols, population_id in population_ids.items()
    )
    exploded_df = input_df.withColumn(
        "_population", explode(array_compact(array(*memberships)))
    )
    rank_cols = {name: f"_rank_{i}" for i, name in enumerate(columns)}
    ranked_df = percent_ranks_by_lookup(exploded_df, ["_population"], rank_cols)

    def build_pair_stats(col_a: str, col_b: str) -> Column:
        fields = {
            "variable_a": lit(col_a),
            "variable_b": lit(col_b),
            "_own": lit(population_ids[null_cols_by_pair[col_a, col_b]]),
            "pearson": _pearson(col_a, col_b),
            "spearman": _pearson(rank_cols[col_a], rank_cols[col_b]),
        }
        return struct(*alias_columns(fields))

    stats_df = (
        ranked_df.groupBy("_population")
        .agg(
            count("*").alias("n"),
            array(*itertools.starmap(build_pair_stats, null_cols_by_pair)).alias(
                "pairs"
            ),
        )
        .select("_population", "n", inline("pairs"))
        .filter("_own = _population")
    )
    join_keys = ["variable_a", "variable_b"]
    pairs_df = create_literal_df(
        df.sparkSession, null_cols_by_pair, "variable_a string, variable_b string"
    )
    result_df = join_on(pairs_df, stats_df, join_keys).fillna(0, ["n"])
    return result_df.select(*join_keys, "n", "pearson", "spearman")


def find_frequent_values(df: DataFrame, min_support: float) -> DataFrame:
    """Return each `value` whose fraction of the non-null rows is at least `min_support`.

    A fixed-size Misra-Gries sketch finds candidates with no false negatives. A second pass counts
    only those candidates, so infrequent values are never shuffled.
    """
    non_null_df = df.filter(col("value").isNotNull()).select("value")
    sketch_df = non_null_df.stat.freqItems(["value"], support=min_support / 2)
    candidates_df = sketch_df.select(explode(sketch_df.columns[0]).alias("candidate"))
    counts_df = (
        non_null_df.join(
            broadcast(candidates_df), col("value") == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias("value"))
        .count()
    )
    # The sketch size bounds this list: one row per candidate plus one for all other values.
    collected_df = counts_df.selectExpr(
        "sum(count) AS total_rows", "collect_list(struct(*)) AS all"
    )
    return collected_df.select(inline("all"), "total_rows").filter(
        col("value").isNotNull() & (col("count") / col("total_rows") >= min_support)
    )


def _pearson(col_a: str, col_b: str) -> Column:
    """Build a `corr` aggregate that returns null, not an error or noise, for a constant column."""
    x, y = quoted(col_a), quoted(col_b)
    return expr(
        f"""IF(min({x}) < max({x}) AND min({y}) < max({y}),
               try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"""
    )
