"""Null-safe equi-joins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rampwise.functions.columns import (
    column,
    alias_columns,
    quoted,
    get_unique_column_name,
)
from rampwise.session import get_max_broadcast_bytes, get_max_task_rows
from rampwise.sources.scratch import materialize

# Caps the broadcast list of skewed groups at N. Any group left out has under 1/N of the rows.
MAX_SKEWED_GROUPS = 20_000
# Expected number of sampled rows for a group that exactly fills one task.
SAMPLES_PER_TASK = 400
# Salts are hashed to tasks, so several small buckets balance load better than one task-sized one.
SALTS_PER_TASK = 4
# Broadcast size of one 64-bit Bloom filter word, and the number of keys that saturates a word.
FILTER_WORD_BYTES = 32
MAX_KEYS_PER_WORD = 40
# Equal values of these types have equal hashes.
_HASH_COMPATIBLE_TYPES = {"string", "date", "int", "bigint"}


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    placed_by: Sequence[str] = (),
) -> DataFrame:
    """Run a null-safe left, inner, semi or anti join, keeping one copy of each shared key column.

    When `right` has one row per key, as it does for nearly every caller, a skewed key on the left
    causes no fan-out, and adaptive query execution (AQE) splits its partition across tasks.
    `placed_by` lists additional non-null join keys by which both sides are already partitioned.
    """
    operators = dict.fromkeys(keys, "<=>") | dict.fromkeys(placed_by, "=")
    right_keys = {
        key: get_unique_column_name(left, f"right_{i}")
        for i, key in enumerate(operators)
    }
    condition = expr(
        " AND ".join(
            f"{quoted(key)} {operators[key]} {right_keys[key]}" for key in operators
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def union(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    taken_from: DataFrame | None = None,
) -> DataFrame:
    """Add each group's aggregates to its rows without shuffling the whole group to one task.

    With no keys, the aggregates are global. They are computed from `taken_from` if given, or else
    from a second scan of `df`. Grouped aggregates are materialized first, so Spark knows their
    actual size and can broadcast them instead of shuffling `df`.
    """
    source_df = df if taken_from is None else taken_from
    if keys:
        return join_on(
            df,
            materialize(source_df.groupBy(*keys).agg(*alias_columns(aggregates))),
            keys,
        )
    global_aggs = source_df.agg(struct(*alias_columns(aggregates))).scalar()
    return (
        df.withColumn("_overall", global_aggs)
        .select("*", "_overall.*")
        .drop("_overall")
    )


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample `df` to find groups large enough to fill a task and estimate the `_tasks` they need."""
    max_task_rows = get_max_task_rows(df.sparkSession)
    fraction = min(1.0, SAMPLES_PER_TASK / max_task_rows)
    sample_df = df.select(*keys).sample(fraction, seed=0)
    sizes_df = sample_df.groupBy(*keys).agg(
        (count("*") / (fraction * max_task_rows)).alias("_tasks")
    )
    # The 25% margin is five standard deviations of the sampling error.
    skewed_df = (
        sizes_df.filter(col("_tasks") > 0.75)
        .orderBy(desc("_tasks"))
        .limit(MAX_SKEWED_GROUPS)
    )
    return broadcast(materialize(skewed_df))


def salted_lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Run `join_on` against a table with few rows per key, salting the left side's skewed keys.

    AQE measures skew in compressed bytes, and rows sharing a key compress so well that millions
    can still reach one task. Here each skewed key gets a number of salt buckets proportional to
    its row count. Left rows are assigned by a hash of their columns and partition ID, and right
    rows are replicated per salt. `hot` is the `find_skewed_groups` result for `left` or its raw
    input; it affects only load balancing, never the result.
    """
    if hot.isEmpty():
        return join_on(left, right, keys, how)
    tasks_col = get_unique_column_name(left, "tasks")
    salt_col = get_unique_column_name(left, "salt")
    hot = hot.withColumnRenamed("_tasks", tasks_col)
    num_salts = coalesce(ceil(col(tasks_col) * SALTS_PER_TASK), lit(1))
    hashable_cols = (
        name
        for name, dtype in left.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    row_salt = pmod(
        xxhash64(spark_partition_id(), *map(quoted, hashable_cols)), num_salts
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_df = join_on(left, hot, keys).withColumn(salt_col, row_salt).drop(tasks_col)
    replicated_df = (
        join_on(right, hot, keys).withColumn(salt_col, all_salts).drop(tasks_col)
    )
    return join_on(salted_df, replicated_df, [*keys, salt_col], how).drop(salt_col)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key, plus its size and skew statistics.

    A small lookup is broadcast, so the larger side of the join is not shuffled. Otherwise both
    sides are shuffled and skewed keys are salted. Both strategies return the same result.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    small: bool
    hot: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], demand: str | None = None
    ) -> "Lookup":
        """Materialize `df`. Its `demand` column estimates how many rows will join to each key."""
        spark = df.sparkSession
        lookup_df = materialize(df)
        num_tasks = (
            (col(demand) if demand else lit(1)) / get_max_task_rows(spark)
        ).alias("_tasks")
        size_bytes, max_tasks = lookup_df.agg(
            _table_bytes(lookup_df), F.max(num_tasks)
        ).first()
        can_broadcast = (size_bytes or 0) <= get_max_broadcast_bytes(spark)
        skewed_df = None
        if (max_tasks or 0) > 1:
            oversized_df = lookup_df.select(*keys, num_tasks).filter("_tasks > 1")
            skewed_df = broadcast(
                materialize(
                    oversized_df.orderBy(desc("_tasks")).limit(MAX_SKEWED_GROUPS)
                )
            )
        return cls(lookup_df, tuple(keys), can_broadcast, skewed_df)

    def attach(
        self,
        left: DataFrame,
        output_col: str,
        *left_keys: Column | str,
        how: str = "left",
    ) -> DataFrame:
        """Add the row matching `left_keys` as the struct `output_col`, or null if none matches."""
        keys = [get_unique_column_name(left, f"key_{i}") for i in range(len(self.keys))]
        key_exprs = (column(key) if isinstance(key, str) else key for key in left_keys)
        probe_df = left.withColumns(dict(zip(keys, key_exprs, strict=True)))
        lookup_df = self.rows.select(*self.keys, struct("*")).toDF(*keys, output_col)
        if self.small:
            joined_df = join_on(probe_df, broadcast(lookup_df), keys, how)
        elif self.hot is None:
            joined_df = join_on(probe_df, lookup_df, keys, how)
        else:
            joined_df = salted_lookup(
                probe_df, lookup_df, keys, self.hot.toDF(*keys, "_tasks"), how
            )
        return joined_df.drop(*keys)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int | None = None
) -> DataFrame:
    """Keep rows whose keys occur in `keys_df`, plus some false positives, without shuffling `df`.

    Use this to shrink a large table before an exact join or aggregation. Each key sets three bits
    in one word of a Bloom filter, whose size is capped at the broadcast limit. If there are too
    many keys for the filter to be selective, all rows are returned. Reads `keys_df` twice, or once
    if its row count is passed as `key_count`.
    """
    key_dtypes = df.select(*keys).dtypes
    if (
        key_dtypes != keys_df.select(*keys).dtypes
        or not {dtype for _, dtype in key_dtypes} <= _HASH_COMPATIBLE_TYPES
    ):
        return df
    num_items = keys_df.count() if key_count is None else key_count
    max_words = get_max_broadcast_bytes(df.sparkSession) // FILTER_WORD_BYTES
    if num_items >= max_words * MAX_KEYS_PER_WORD:
        return df
    num_words = min(max(num_items // 4, 1 << 16), max_words)
    hash_col, word_col, bits_col = (
        get_unique_column_name(df, name) for name in ("hash", "word", "bits")
    )
    key_hash = xxhash64(*map(column, keys)).alias(hash_col)
    word_index = expr(f"shiftrightunsigned({hash_col}, 18) % {num_words}")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_col} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_df = (
        keys_df.select(key_hash)
        .groupBy(word_index.alias(word_col))
        .agg(bit_or(bitmask).alias(bits_col))
    )
    might_contain = (word_index == col(word_col)) & (
        bitwise_not(bits_col).bitwiseAND(bitmask) == 0
    )
    return (
        df.select("*", key_hash)
        .join(broadcast(bloom_df), might_contain)
        .drop(hash_col, word_col, bits_col)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast limit. Reads it once."""
    return (df.agg(_table_bytes(df)).first()[0] or 0) <= get_max_broadcast_bytes(
        df.sparkSession
    )


def _table_bytes(df: DataFrame) -> Column:
    return F.sum(
        sum(_estimate_bytes(column(field.name), field.dataType) for field in df.schema)
    )


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the size in bytes of a value in a broadcast row."""
    if isinstance(dtype, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(dtype, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        zero = lit(0).cast("long")
        payload_bytes = aggregate(
            value,
            zero,
            lambda acc, item: acc + _estimate_bytes(item, dtype.elementType),
        )
    else:
        return lit(8)
    return 8 + coalesce(payload_bytes, lit(0))
