"""Helpers for comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, SparkSession

from rampwise.plans.sql import build_statement


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(sql)


def run_named_sql(data_dir: str, name: str) -> duckdb.DuckDBPyRelation:
    """Run the named SQL statement in DuckDB and return its result."""
    return run_sql(data_dir, build_statement(name))


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance=1e-9
):
    """Assert that the rows match in any order, comparing floats within the tolerance."""

    def sort_key(row: Sequence) -> tuple:
        exact = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        rounded = [
            round(value, 5) + 0.0 if isinstance(value, float) else value
            for value in row
        ]
        return exact, repr(rounded)

    def is_close(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(is_close, left, right)
        ), f"{left} is not {right}"


def assert_matches(actual_df: DataFrame, expected: duckdb.DuckDBPyRelation):
    assert sorted(actual_df.columns) == sorted(expected.columns)
    aligned = expected.select(*(f'"{name}"' for name in actual_df.columns))
    assert_same_rows(actual_df.collect(), aligned.fetchall())


def collect_column(df: DataFrame, column: str, order: str = "row_id") -> list:
    return [row[column] for row in df.orderBy(order).collect()]


def physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


class StageRows(NamedTuple):
    written: int
    shuffled: int
    most_received_by_a_task: int
    read: int


@contextmanager
def stages_during(spark: SparkSession) -> Iterator[list[StageRows]]:
    """Yield a list that is populated on exit with row counts for each stage run in the block."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    stage_rows = []
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield stage_rows
    sc.listenerBus().waitUntilEmpty()
    status_store = sc.statusStore()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, sc.dagScheduler().numTotalJobs())
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            tasks = status_store.taskList(
                stage_id, 0, 1000 if stage.shuffleReadRecords() else 1
            )
            metrics = (tasks.apply(i).taskMetrics().get() for i in range(tasks.size()))
            max_task_rows = max(
                (m.shuffleReadMetrics().recordsRead() for m in metrics), default=0
            )
            written = stage.outputRecords()
            shuffled = stage.shuffleWriteRecords()
            stage_rows.append(
                StageRows(written, shuffled, max_task_rows, stage.inputRecords())
            )
