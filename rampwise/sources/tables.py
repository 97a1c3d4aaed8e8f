"""Read the raw feeds from a directory of Parquet tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rampwise.session import run_concurrently
from rampwise.sources.files import Location


@dataclass(frozen=True)
class Feeds:
    """Raw inputs for scoring. If a feed is None, its measures are omitted."""

    flights: DataFrame
    bookings: DataFrame | None = None
    bags: DataFrame | None = None
    remarks: DataFrame | None = None


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Location(spark, f"{data_dir}/{name}.parquet").exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"missing table: {path}") from error
        raise


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables, running file listing and schema inference concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_feeds(spark: SparkSession, data_dir: str, *only: str) -> Feeds:
    """Read flights plus the feeds named in `only` (default: bookings, bags and remarks)."""
    names = ("flights", *(only or ("bookings", "bags", "remarks")))
    return Feeds(**dict(zip(names, read_tables(spark, data_dir, *names))))
