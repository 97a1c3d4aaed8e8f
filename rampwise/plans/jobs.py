"""Queries that run the batch jobs on Parquet tables and read their outputs back."""

from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from rampwise.flights.features import with_features
from rampwise.flights.master import join_flight_totals, flight_totals
from rampwise.flights.scoring import score_flights
from rampwise.jobs.export import EXPORT, export_scores
from rampwise.jobs.full_run import HEADLINES, RunStopped, run_all, stop_after
from rampwise.jobs.headlines import run_headlines
from rampwise.jobs.republish import CHANGE_LIST, republish
from rampwise.jobs.score import SCORED_TABLE
from rampwise.maintenance.flight_versions import (
    MERGED_ORDER,
    get_current_flights,
    merge_updates,
    store_base,
)
from rampwise.operators.joins import union
from rampwise.plans.inputs import load_features, compute_scores
from rampwise.schema import FLIGHT_KEY, SCHEDULED_DEPARTURE, SCORE
from rampwise.session import run_concurrently
from rampwise.sources.outputs import Outputs
from rampwise.sources.scratch import materialize
from rampwise.sources.store import open_store
from rampwise.sources.tables import read_feeds, read_table, read_tables

# Maps each published output to the column summed for its control total.
CONTROL_COLUMNS = {
    "difficulty_scores": SCORE,
    "daily_top_difficult": SCORE,
    "station_summary": "avg_difficulty",
    "station_daily_summary": "avg_difficulty",
    "country_summary": "avg_difficulty",
    "driver_coefficients": "coef",
    "destination_driver_coeffs": "coef",
    HEADLINES: "figure",
}


def headline_numbers_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the scored table, then compute the headline metrics from the stored copy."""
    outputs = Outputs(spark, out_dir)
    with outputs.release() as release:
        release.write(SCORED_TABLE, score_flights(load_features(spark, data_dir)))
    return run_headlines(spark, outputs.folder.path)


def formatted_score_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the score export file and return its rows."""
    outputs = Outputs(spark, out_dir)
    scored_df = materialize(
        compute_scores(spark, data_dir, *FLIGHT_KEY, SCHEDULED_DEPARTURE)
    )
    export_scores(scored_df, outputs)
    return outputs.read(EXPORT)


def republish_outputs_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all outputs, republish them after merging flight updates, and return the changes."""
    feeds = read_feeds(spark, data_dir)
    airports, updates = read_tables(spark, data_dir, "airports", "flight_updates")
    version_store = open_store(spark)
    outputs = Outputs(spark, out_dir)

    def build_flight_snapshots() -> list[DataFrame]:
        snapshots = []
        for write_fn, df in ((store_base, feeds.flights), (merge_updates, updates)):
            with version_store.commit() as commit:
                write_fn(commit, df)
            snapshots.append(get_current_flights(version_store))
        return snapshots

    totals, flight_snapshots = run_concurrently(
        spark, partial(flight_totals, feeds), build_flight_snapshots
    )
    for flights in flight_snapshots:
        features = with_features(join_flight_totals(flights, totals))
        republish(features, airports, outputs, ties_by=MERGED_ORDER)
    return outputs.read(CHANGE_LIST)


def full_run_with_restart(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[str] = ("scoring", "station_daily_summary"),
) -> DataFrame:
    """Test recovery: stop the full run after each of `stops`, resume, and return control totals."""
    load_feeds = partial(read_feeds, spark, data_dir)
    airports = read_table(spark, data_dir, "airports")
    out_dir = Outputs(spark).folder.path
    for step in stops:
        with suppress(RunStopped):
            run_all(
                load_feeds,
                airports,
                Outputs(spark, out_dir),
                "drill",
                progress=stop_after(step),
            )
    outputs = Outputs(spark, out_dir)
    run_all(load_feeds, airports, outputs, "drill")
    return union(
        *(
            outputs.read(name).agg(
                lit(name).alias("output_name"),
                count("*").alias("row_count"),
                F.sum(control_col).alias("total"),
            )
            for name, control_col in CONTROL_COLUMNS.items()
        )
    )
