"""Row numbers, running totals and lag/lead values within ordered groups of any size.

A window function processes each group in one task. That is the cheapest plan for small groups, but
becomes a bottleneck when one day, aircraft or placeholder tag holds a large share of the table.
Group sizes are therefore measured first. Oversized groups are range partitioned into consecutive
slices, and each slice is processed independently, then combined with a carry value from the other
slices of its group. Both plans return the same rows, regardless of the slice boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    last,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from rampwise.functions.columns import alias_columns
from rampwise.operators.joins import find_skewed_groups, join_on, union
from rampwise.session import get_max_task_rows
from rampwise.sources.scratch import materialize

# Maximum number of range partitions. Beyond this limit, each slice holds more rows.
MAX_SLICES = 20_000


@dataclass(frozen=True)
class Grouping:
    """Grouping keys with the size and skew statistics computed by `measure_groups`."""

    keys: tuple[str, ...]
    table_rows: int
    oversized: bool
    # Groups too large for one task, set when the table may also contain smaller groups.
    hot: DataFrame | None = None

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` if the plans for this grouping will read it more than once."""
        return materialize(rows) if self.oversized else rows

    def by_size(
        self, rows: DataFrame, transform: Callable[[DataFrame, "Grouping"], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to small and oversized groups separately, slicing only the latter."""
        if self.hot is None:
            return transform(rows, self)
        join_keys = self.hot.drop("_tasks").columns
        base_grouping = replace(self, hot=None)
        small_df, skewed_df = (
            join_on(rows, self.hot, join_keys, how) for how in ("anti", "semi")
        )
        return union(
            transform(small_df, replace(base_grouping, oversized=False)),
            transform(skewed_df, base_grouping),
        )


def measure_groups(rows: DataFrame, keys: Sequence[str]) -> Grouping:
    """Check whether any group is too large for one task. `rows` should be materialized."""
    row_count = rows.count()
    oversized = row_count > get_max_task_rows(rows.sparkSession)
    if not (oversized and keys):
        return Grouping(tuple(keys), row_count, oversized)
    skewed_df = find_skewed_groups(rows, keys)
    oversized = not skewed_df.isEmpty()
    return Grouping(tuple(keys), row_count, oversized, skewed_df if oversized else None)


class Scan(Protocol):
    """A window computation that can be evaluated per slice and merged across a group."""

    def along(self, keys: Sequence[str], order_by: Sequence[Column]) -> Column:
        """Return the window expression over rows partitioned by `keys`."""

    def of_slice(self, sort_key: Column) -> Column:
        """Return the aggregate that summarizes a slice. `sort_key` increases in row order."""

    def from_other_slices(
        self, summary: Column, keys: Sequence[str], slice_id: Column
    ) -> Column:
        """Compute a slice's carry value from a table with one `summary` per slice."""

    def combine(self, local: Column, carry: Column) -> Column:
        """Merge the slice-local result with the carry value to produce the final result."""


@dataclass(frozen=True, eq=False)
class RunningTotal:
    """Cumulative sum of a non-null value within a group, including the current row."""

    value: Column

    def along(self, keys: Sequence[str], order_by: Sequence[Column]) -> Column:
        return F.sum(self.value).over(_preceding_window(keys, order_by, own=True))

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def from_other_slices(
        self, summary: Column, keys: Sequence[str], slice_id: Column
    ) -> Column:
        return F.sum(summary).over(_preceding_window(keys, [slice_id]))

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(carry + local, local)


@dataclass(frozen=True, eq=False)
class RunningMin:
    """Cumulative minimum within a group, including the current row."""

    value: Column

    def along(self, keys: Sequence[str], order_by: Sequence[Column]) -> Column:
        return F.min(self.value).over(_preceding_window(keys, order_by, own=True))

    def of_slice(self, sort_key: Column) -> Column:
        return F.min(self.value)

    def from_other_slices(
        self, summary: Column, keys: Sequence[str], slice_id: Column
    ) -> Column:
        return F.min(summary).over(_preceding_window(keys, [slice_id]))

    def combine(self, local: Column, carry: Column) -> Column:
        return least(carry, local)


@dataclass(frozen=True, eq=False)
class NearestNonNull:
    """The previous non-null value within a group, or the next one if `later` is set."""

    value: Column
    later: bool = False

    def along(self, keys: Sequence[str], order_by: Sequence[Column]) -> Column:
        sort_cols = [key.desc() for key in order_by] if self.later else order_by
        return last(self.value, ignorenulls=True).over(
            _preceding_window(keys, sort_cols)
        )

    def of_slice(self, sort_key: Column) -> Column:
        agg_func = min_by if self.later else max_by
        return agg_func(self.value, when(self.value.isNotNull(), sort_key))

    def from_other_slices(
        self, summary: Column, keys: Sequence[str], slice_id: Column
    ) -> Column:
        return NearestNonNull(summary, self.later).along(keys, [slice_id])

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(local, carry)


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Add one column per scan, computed per group in ascending `order_by` order (nulls first)."""
    input_df = materialize(rows)
    return scan_materialized_groups(
        input_df, measure_groups(input_df, keys), order_by, scans
    )


def scan_materialized_groups(
    rows: DataFrame,
    grouping: Grouping,
    order_by: Sequence[Column],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Run `scan_groups` on already materialized and measured rows. `order_by` must have no ties."""

    def apply_scans(subset_df: DataFrame, subset_grouping: Grouping) -> DataFrame:
        if subset_grouping.oversized:
            return _scan_slices(subset_df, subset_grouping, order_by, scans)
        return subset_df.withColumns(
            {
                name: scan.along(subset_grouping.keys, order_by)
                for name, scan in scans.items()
            }
        )

    return grouping.by_size(rows, apply_scans)


def with_row_numbers(
    rows: DataFrame,
    grouping: Grouping,
    order_by: Sequence[Column],
    output_col: str,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add 1-based row numbers per group. For oversized groups, the result is cheap to reread.

    Each entry in `counts` adds a column with the group's non-null count of that expression.
    """
    keys = grouping.keys
    window = Window.partitionBy(*grouping.keys)
    counts = {name: F.count(value) for name, value in (counts or {}).items()}
    if not grouping.oversized:
        window_cols = {name: count.over(window) for name, count in counts.items()}
        row_number = F.row_number().over(window.orderBy(*order_by)).cast("long")
        return rows.withColumns({output_col: row_number} | window_cols)

    # The generated IDs are consecutive within a partition, so each slice only needs a local sort.
    sorted_df = _with_slice_ids(rows, grouping, order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed_df = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    slice_stats_df = indexed_df.groupBy(*keys, "_slice").agg(
        *alias_columns({"_id": F.min("_id"), "_n": F.count("*")} | counts)
    )
    preceding_count = RunningTotal(col("_n")).along(keys, [col("_slice")]) - col("_n")
    window_cols = {"_shift": preceding_count - col("_id") + 1} | {
        c: F.sum(c).over(window) for c in counts
    }
    offsets_df = materialize(
        slice_stats_df.select(*keys, "_slice", *alias_columns(window_cols))
    )
    numbered_df = join_on(indexed_df, offsets_df, [*keys, "_slice"]).withColumn(
        output_col, expr("_id + _shift")
    )
    return numbered_df.drop("_slice", "_id", "_shift")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group, with their row numbers in `rank_col`.

    Spark pushes this limit into each map task before the shuffle (up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group is never fully shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
    return top_df.withColumn(rank_col, col(rank_col).cast("long"))


def _preceding_window(
    keys: Sequence[str], order_by: Sequence[Column], own: bool = False
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, 0 if own else -1)


def _with_slice_ids(
    rows: DataFrame, grouping: Grouping, order_by: Sequence[Column]
) -> DataFrame:
    """Add the ordered range partition ID `_slice`. Bounds are sampled, so materialize the result."""
    num_slices = min(
        math.ceil(2 * grouping.table_rows / get_max_task_rows(rows.sparkSession)),
        MAX_SLICES,
    )
    partitioned_df = rows.repartitionByRange(
        max(num_slices, 1), *grouping.keys, *order_by
    )
    return partitioned_df.withColumn("_slice", spark_partition_id())


def _scan_slices(
    rows: DataFrame,
    grouping: Grouping,
    order_by: Sequence[Column],
    scans: Mapping[str, Scan],
) -> DataFrame:
    keys = grouping.keys
    slice_keys = [*grouping.keys, "_slice"]
    summaries, carry_exprs, output_exprs = [], {}, {}
    for i, (name, scan) in enumerate(scans.items()):
        carry_col = f"_carry_{i}"
        summaries.append(scan.of_slice(struct(*order_by)).alias(carry_col))
        carry_exprs[carry_col] = scan.from_other_slices(
            col(carry_col), keys, col("_slice")
        )
        output_exprs[name] = scan.combine(
            scan.along(slice_keys, order_by), col(carry_col)
        )

    sliced_df = materialize(_with_slice_ids(rows, grouping, order_by))
    # Safe to broadcast: at most one row per slice plus one per skewed group, and both are capped.
    carry_df = broadcast(
        sliced_df.groupBy(*slice_keys).agg(*summaries).withColumns(carry_exprs)
    )
    return (
        join_on(sliced_df, carry_df, slice_keys)
        .withColumns(output_exprs)
        .drop("_slice", *carry_exprs)
    )
