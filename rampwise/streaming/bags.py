"""Streaming bag deduplication and windowed bag counts per station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from rampwise.analysis.operations import COHORTS
from rampwise.flights.bags import flag_transfers
from rampwise.schema import BAG_TAG, DATE, DAY, FLIGHT_KEY, ORIGIN, RECEIVED_AT
from rampwise.session import run_concurrently
from rampwise.sources.store import Commit, Store
from rampwise.streaming.sink import start_sink

BAG_SIGHTINGS = "tagged_bags"
UNTAGGED_BAGS = "untagged_bags"
BAG_WINDOWS = "bag_windows"


def start_bag_dedup(
    bags: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate tagged bags per flight and write raw untagged rows to a separate table.

    Duplicates must be detected however late they arrive. Each batch appends one row per bag without
    reading stored data. Rows are merged on read by `tagged_bags`, and permanently on compaction.
    """
    has_tag = col(BAG_TAG).isNotNull()

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        tagged_df = flag_transfers(batch_df.filter(has_tag)).selectExpr(
            "*",
            "1L AS messages",
            f"{RECEIVED_AT} AS first_received_at",
            f"{RECEIVED_AT} AS last_received_at",
        )
        untagged_df = batch_df.filter(~has_tag).withColumn(
            "received_on", col(RECEIVED_AT).cast("date")
        )
        run_concurrently(
            store.spark,
            lambda: commit.append(
                BAG_SIGHTINGS,
                _aggregate_by_bag(tagged_df),
                DATE,
                combine=_aggregate_by_bag,
            ),
            lambda: commit.append(UNTAGGED_BAGS, untagged_df, "received_on"),
        )

    return start_sink(bags, store, BAG_SIGHTINGS, process_batch, interval)


def tagged_bags(store: Store) -> DataFrame:
    """Return the current bag table, with one row per flight key and tag."""
    return _aggregate_by_bag(store.read(BAG_SIGHTINGS))


def _aggregate_by_bag(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*FLIGHT_KEY, BAG_TAG).agg(
        F.sum("messages").alias("messages"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        bool_or("is_transfer").alias("is_transfer"),
    )


def start_bag_windows(
    bags: DataFrame,
    store: Store,
    interval: str | None = None,
    length: str = "60 minutes",
    step: str = "15 minutes",
) -> StreamingQuery:
    """Maintain sliding-window counts of bags and transfer bags received per departure station.

    This is a streaming aggregation in update mode: rows are partially aggregated before the
    shuffle, state grows with stations and time rather than with bag volume, and each batch emits
    only the windows it updated.
    """
    _, transfer_threshold = COHORTS["transfer"]
    window_counts_df = (
        flag_transfers(bags)
        .groupBy(col(ORIGIN).alias("origin"), window(RECEIVED_AT, length, step))
        .agg(
            count("*").alias("bag_rows"), count_if("is_transfer").alias("transfer_rows")
        )
        .selectExpr(
            "origin",
            "window.start AS window_start",
            "window.end AS window_end",
            "bag_rows",
            "transfer_rows",
            f"transfer_rows / bag_rows > {transfer_threshold}D AS high_transfer",
            f"date(window.start) AS {DAY}",
        )
    )

    def upsert_windows(commit: Commit, batch_df: DataFrame) -> None:
        commit.upsert(BAG_WINDOWS, batch_df, ["origin", "window_start"], DAY)

    return start_sink(
        window_counts_df, store, BAG_WINDOWS, upsert_windows, interval, "update"
    )


def bag_windows(store: Store) -> DataFrame:
    return store.read(BAG_WINDOWS).drop(DAY)
