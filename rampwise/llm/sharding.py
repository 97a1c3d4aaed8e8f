"""Split data into contiguous shards of nearly equal byte size, using only DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    expr,
    octet_length,
    struct,
)

from rampwise.functions.columns import get_unique_column_name
from rampwise.llm.columns import text_or_empty
from rampwise.llm.prefix_sums import SortedTable, exclusive_prefix_sum

# Per-document storage overhead in a shard, in addition to the text.
RECORD_OVERHEAD_BYTES = 16


def record_size() -> Column:
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def shard_documents(documents: DataFrame, num_shards: int) -> DataFrame:
    """Add each document's `size`, `shard` and `slot`, ordered by `doc_id`.

    Null IDs sort first, and ties are broken by text checksum. Duplicate rows each get their own
    slot. A null text counts as zero bytes. See `assign_shards` for details.
    """
    sized_df = documents.withColumn("size", record_size())
    return assign_shards(sized_df, num_shards, ["doc_id", crc32(text_or_empty())])


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `shard` (0 to `num_shards` - 1) and `slot`, a consecutive zero-based index within it.

    Every row must have a positive `size`. Rows are sorted by `order_by`, their cumulative size is
    split into equal ranges, and each row is assigned to the shard containing its midpoint. A shard
    therefore differs from the mean size by at most the largest row, and can be empty only next to
    a row larger than a shard. Tied rows get adjacent slots. Empty input returns no rows.

    Rows are shuffled once and returned in shard order. The prefix sums read only the sizes.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    table = SortedTable.of(df, order_by)
    total_size = table.rows.agg(F.sum("size")).first()[0] or 1
    shard_sql = f"int(CAST(2 * before + value AS DECIMAL(27, 0)) * {num_shards} div {2 * total_size})"
    first_slot = exclusive_prefix_sum(
        "rows", Window.partitionBy("shard").orderBy("part")
    )
    range_col = get_unique_column_name(table.rows, "stretch")
    # One row range per (partition, shard) pair. Both are contiguous, so there are fewer ranges
    # than partitions plus shards.
    ranges_df = (
        table.prefix_sums("size")
        .groupBy("part", expr(shard_sql).alias("shard"))
        .agg(F.min("position").alias("start"), count("*").alias("rows"))
        .withColumn("first_slot", first_slot)
        .select(struct("*").alias(range_col))
    )
    row_range = col(range_col)
    offset = col(table.position) - row_range["start"]
    in_range = (col(table.part) == row_range["part"]) & offset.between(
        0, row_range["rows"] - 1
    )
    return (
        table.rows.join(broadcast(ranges_df), in_range)
        .withColumns(
            {"shard": row_range["shard"], "slot": row_range["first_slot"] + offset}
        )
        .drop(range_col, table.part, table.position)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to the new directory `path`, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
