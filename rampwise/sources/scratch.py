"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

Results that are read multiple times, or produced at the end of an iteration, are written as
Parquet. Unlike cached data, they survive executor loss, support column pruning on later reads,
and give the planner accurate size statistics for choosing a join strategy.
"""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from rampwise.sources.files import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "RAMPWISE_LOCAL_SCRATCH"

_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse, which is also shared.

    In local mode, the `RAMPWISE_LOCAL_SCRATCH` environment variable overrides the fallback.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] == "local":
        root = os.environ.get(LOCAL_FOLDER_VARIABLE)
    return root or spark.conf.get("spark.sql.warehouse.dir")


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a shared directory, deleted when the enclosing `scratch_scope` or process exits."""
    scope_dir = _scope.get()
    if scope_dir:
        return OwnedFolder(spark, scope_dir.path, "rampwise")
    scratch_dir = OwnedFolder(spark, _get_shared_root(spark), "rampwise")
    scratch_dir.remove_at_exit()
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in long runs."""
    scratch_dir = create_scratch_folder(spark)
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Truncate lineage by writing `df` to Parquet and reading it back, using `spark` if given."""
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark).path}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def keeps_only_its_result(
    compute: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @wraps(compute)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = f"{create_scratch_folder(spark).path}/rows"
        with scratch_scope(spark):
            result = compute(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper
