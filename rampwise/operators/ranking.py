"""Exact ranks and quantiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, posexplode

from rampwise.functions.columns import column, quoted
from rampwise.functions.measures import interpolated_quantile
from rampwise.operators.joins import Lookup, with_aggregates
from rampwise.operators.ordered import (
    Grouping,
    RunningTotal,
    measure_groups,
    scan_materialized_groups,
    with_row_numbers,
)
from rampwise.sources.scratch import materialize


def with_group_aggregates(
    rows: DataFrame, grouping: Grouping, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-group aggregates to each row. Oversized groups use two scans instead of a window."""
    if grouping.oversized:
        return with_aggregates(rows, grouping.keys, aggregates)
    window = Window.partitionBy(*grouping.keys)
    return rows.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )


def with_global_row_numbers(
    rows: DataFrame, order_by: Sequence[Column], limit: int | None = None
) -> DataFrame:
    """Add a 1-based row number, `place`, by ascending `order_by`. Keep `limit` rows if given."""
    if limit is not None:
        return top_n_rows(rows, order_by, limit)
    materialized_df = materialize(rows)
    return with_row_numbers(
        materialized_df, measure_groups(materialized_df, []), order_by, "place"
    )


def top_n_rows(rows: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows of `with_global_row_numbers` without a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return rows.orderBy(*order_by).limit(n).withColumn("place", row_number)


def with_percent_ranks(
    rows: DataFrame, grouping: Grouping, ranks: Mapping[str, str]
) -> DataFrame:
    """Add percent ranks within each group. `ranks` maps input columns to output columns.

    A percent rank is the average rank of tied values divided by the group's non-null count:
    10, 20, 20, 40 give 0.25, 0.625, 0.625, 1. If a group has at most one distinct non-null value,
    every row ranks 0; otherwise null values get a null rank. Values are compared as doubles.
    """
    if grouping.oversized and ranks:
        return percent_ranks_by_lookup(rows, grouping.keys, ranks)
    partition_spec = (
        f"PARTITION BY {', '.join(map(quoted, grouping.keys))}" if grouping.keys else ""
    )

    def percent_rank(value: str) -> Column:
        ordered_spec = f"{partition_spec} ORDER BY {value} NULLS LAST"
        return expr(f"""CASE
              WHEN min({value}) OVER ({partition_spec}) <=> max({value}) OVER ({partition_spec}) THEN 0.0D
              WHEN {value} IS NOT NULL
                THEN (rank() OVER ({ordered_spec}) + count({value}) OVER ({ordered_spec})) / 2.0D
                     / count({value}) OVER ({partition_spec})
            END""")

    double_cols = {
        rank_col: column(input_col).cast("double")
        for input_col, rank_col in ranks.items()
    }
    return rows.withColumns(double_cols).withColumns(
        {rank_col: percent_rank(quoted(rank_col)) for rank_col in double_cols}
    )


def percent_ranks_by_lookup(
    rows: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Compute `with_percent_ranks` for groups of any size. Scans `rows` twice without sorting it.

    The distinct values of all columns are ranked in one pass, then joined back to the rows.
    Ratios of small counts have low cardinality, so the lookup table is usually small enough to
    broadcast. Otherwise the join salts the most frequent values.
    """
    value_array = array(*(column(input_col).cast("double") for input_col in ranks))
    exploded_df = rows.select(*keys, posexplode(value_array).alias("_column", "_value"))
    rank_expr = expr(
        """CASE WHEN _commonest = _size THEN 0.0D
                WHEN _value IS NOT NULL THEN (2 * _through - _ties + 1) / 2.0D / _size END"""
    )
    cumulative_df = _cumulative_value_counts(exploded_df, [*keys, "_column"])
    join_keys = [*keys, "_column", "_value"]
    lookup = Lookup.of(
        cumulative_df.select(*join_keys, "_rows", rank_expr.alias("_rank")),
        join_keys,
        "_rows",
    )
    for col_index, (input_col, rank_col) in enumerate(ranks.items()):
        joined_df = lookup.attach(
            rows, "_entry", *keys, lit(col_index), column(input_col).cast("double")
        )
        rows = joined_df.withColumn(rank_col, col("_entry._rank")).drop("_entry")
    return rows


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row of linearly interpolated quantiles for each group with non-null values.

    Spark's `percentile` gives the same results, but holds a group's values in one task's memory.
    """
    non_null_df = rows.select(*keys, column(value_col).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    quantile_inputs = [col(name) for name in ("_value", "_through", "_size")]
    quantile_exprs = (
        interpolated_quantile(q, *quantile_inputs).alias(name)
        for name, q in quantiles.items()
    )
    return (
        _cumulative_value_counts(non_null_df, keys).groupBy(*keys).agg(*quantile_exprs)
    )


def _cumulative_value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return cumulative counts per group and distinct `_value`, aggregating ties before sorting.

    `_ties` is the value's count, `_through` the inclusive running total, `_size` the group total,
    and `_commonest` the count of the group's most frequent value. Only `_rows` counts nulls.
    """
    count_exprs = (count("_value").alias("_ties"), count("*").alias("_rows"))
    counts_df = materialize(df.groupBy(*keys, "_value").agg(*count_exprs))
    grouping = measure_groups(counts_df, keys)
    cumulative_df = scan_materialized_groups(
        counts_df, grouping, [col("_value")], {"_through": RunningTotal(col("_ties"))}
    )
    group_aggs = {"_size": F.sum("_ties"), "_commonest": F.max("_ties")}
    if grouping.oversized:
        return with_aggregates(cumulative_df, keys, group_aggs, taken_from=counts_df)
    return with_group_aggregates(cumulative_df, grouping, group_aggs)
