"""Prefix sums over a whole table, or over groups of any size, from per-partition totals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from rampwise.functions.columns import get_unique_column_name
from rampwise.operators.joins import join_on
from rampwise.sources.scratch import materialize


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort into range partitions. Unlike `orderBy`, this can split skewed keys across them."""
    salt_col = get_unique_column_name(df, "origin")
    ranged_df = df.withColumn(salt_col, spark_partition_id()).repartitionByRange(
        *order_by, salt_col
    )
    return ranged_df.sortWithinPartitions(*order_by).drop(salt_col)


def exclusive_prefix_sum(value: Column | str, window: WindowSpec) -> Column:
    """Sum `value` over the preceding rows of the window, returning 0 for the first row."""
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


@dataclass(frozen=True)
class SortedTable:
    """A sorted, materialized DataFrame and the names of its two added columns.

    `part` is the range partition ID. `position` increases monotonically across the table and is
    consecutive within a partition. Partition bounds are sampled, so both columns are stable only
    once the rows are materialized.
    """

    rows: DataFrame
    part: str
    position: str

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[Column | str]) -> "SortedTable":
        part = get_unique_column_name(df, "part")
        position = get_unique_column_name(df, "position")
        id_cols = {part: spark_partition_id(), position: monotonically_increasing_id()}
        return cls(
            materialize(range_partition_and_sort(df, order_by).withColumns(id_cols)),
            part,
            position,
        )

    def prefix_sums(
        self, value_col: str, keys: Sequence[str] = (), *extra_cols: str
    ) -> DataFrame:
        """Return each row's `part`, `position`, `value` and exclusive prefix sum, `before`.

        Sums are grouped by `keys`, which must be the table's leading sort columns. The output also
        includes `keys` and `extra_cols`. Each task sums one partition and adds the group's
        broadcast total from earlier partitions.
        """
        aliases = {"part": self.part, "position": self.position, "value": value_col}
        values_df = self.rows.select(*keys, *extra_cols, *aliases.values()).toDF(
            *keys, *extra_cols, *aliases
        )
        partition_keys = [*keys, "part"]
        offset = exclusive_prefix_sum(
            "total", Window.partitionBy(*keys).orderBy("part")
        )
        # At most one row per partition, since only its first group can start in an earlier one.
        offsets_df = (
            values_df.groupBy(*partition_keys)
            .agg(F.sum("value").alias("total"))
            .select(*partition_keys, offset.alias("carried"))
            .filter("carried != 0")
        )
        local_sum = exclusive_prefix_sum(
            "value", Window.partitionBy(*partition_keys).orderBy("position")
        )
        prefix_sum = local_sum + coalesce("carried", lit(0))
        joined_df = join_on(values_df, broadcast(offsets_df), partition_keys)
        return joined_df.withColumn("before", prefix_sum).drop("carried")
