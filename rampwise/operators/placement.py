"""Co-partition data so a chain of aggregations and joins with common keys needs only one shuffle.

Spark reshuffles whenever a step's keys differ from the previous step's. That is worthwhile when
each step reduces the row count. But booking legs and bag tags average barely more than one row, so
their feeds would be shuffled at nearly full size two or three times before reaching flight grain.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod

from rampwise.operators.joins import SAMPLES_PER_TASK, union
from rampwise.session import get_max_task_rows

# Maximum number of partitions. Beyond this limit, each task processes more rows.
MAX_TASKS = 20_000

_TASK = "_task"


@dataclass(frozen=True)
class Placement:
    """Hash partitioning by `keys` into `tasks` partitions. Zero tasks disables repartitioning."""

    keys: tuple[str, ...] = ()
    tasks: int = 0

    @classmethod
    def of(
        cls,
        keys: Sequence[str],
        normalize_key: Callable[[str], Column],
        *feeds: DataFrame,
    ) -> "Placement":
        """Size partitions from a sample of the raw feeds. `normalize_key` unifies their key types.

        If any group is too large for one task, repartitioning is skipped and each step aggregates
        and shuffles by its own keys. The sample affects only the plan, never the result.
        """
        spark = feeds[0].sparkSession
        max_task_rows = get_max_task_rows(spark)
        fraction = min(1.0, SAMPLES_PER_TASK / max_task_rows)
        key_exprs = [normalize_key(key).alias(key) for key in keys]
        sample_df = union(
            *(feed.sample(fraction, seed=0).select(*key_exprs) for feed in feeds)
        )
        sizes_df = sample_df.groupBy(*keys).agg(
            (count("*") / (fraction * max_task_rows)).alias("_tasks")
        )
        total_tasks, max_group_tasks = sizes_df.agg(
            F.sum("_tasks"), F.max("_tasks")
        ).first()
        if total_tasks is None or total_tasks <= 1 or max_group_tasks > 1:
            return cls()
        num_partitions = max(
            math.ceil(total_tasks), spark.sparkContext.defaultParallelism
        )
        return cls(tuple(keys), min(num_partitions, MAX_TASKS))

    @property
    def by(self) -> tuple[str, ...]:
        """Extra grouping or join keys that preserve this partitioning and avoid a shuffle."""
        return (_TASK,) if self.tasks else ()

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition by ID, since Spark reshuffles a join hashed on only a subset of its keys."""
        if not self.tasks:
            return df
        partition_id = coalesce(pmod(F.hash(*self.keys), lit(self.tasks)), lit(0))
        return df.withColumn(_TASK, partition_id).repartitionById(self.tasks, _TASK)


DEFAULT_PLACEMENT = Placement()
