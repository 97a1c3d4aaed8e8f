"""Data quality and ingestion queries for the raw feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rampwise.analysis import quality
from rampwise.session import run_concurrently
from rampwise.sources import deliveries
from rampwise.sources.store import open_store
from rampwise.sources.tables import read_feeds, read_table, read_tables


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, distinct and unparseable values in each raw string column."""
    return quality.profile_columns(vars(read_feeds(spark, data_dir)))


def orphan_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count rows dropped or zero-filled by the joins per day, and quarantine the dropped rows."""
    feeds = read_feeds(spark, data_dir)
    results = quality.run_integrity_checks(feeds)
    with open_store(spark, out_dir).commit() as commit:

        def quarantine(check: quality.IntegrityCheck) -> None:
            commit.write(
                f"orphan_{check.feed}",
                quality.failed_rows(feeds, check, results[check]),
            )

        quarantine_checks = (check for check in results if check.feed != "flights")
        run_concurrently(
            spark, *(partial(quarantine, check) for check in quarantine_checks)
        )
    return quality.count_failures_per_day(results)


def repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose passenger or transfer bag counts are inflated by duplicate rows."""
    return quality.repeat_inflation(*read_tables(spark, data_dir, "bookings", "bags"))


def validate_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing key columns and invalid line counts for each delivered flight file."""
    lines = read_table(spark, data_dir, "flight_csv_lines")
    return deliveries.build_delivery_report(deliveries.inspect_lines(lines))


def ingest_flight_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the delivered flight files into one typed table, and return that table."""
    store = open_store(spark, out_dir)
    deliveries.load_deliveries(read_table(spark, data_dir, "flight_csv_lines"), store)
    return store.read(deliveries.DELIVERED_FLIGHTS).drop(deliveries.FILE_BUCKET)
