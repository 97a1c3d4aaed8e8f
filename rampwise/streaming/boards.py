"""Live boards of delays per station and each day's top flights by difficulty.

Each batch is committed atomically with the board partitions it affects, so a board never reflects
a partial batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from rampwise.analysis.operations import build_delay_metrics
from rampwise.config import DEFAULT_CONFIG, ScoringConfig
from rampwise.flights.bags import BAG_COUNTS
from rampwise.flights.features import with_day, with_delays, with_features
from rampwise.flights.master import join_flight_totals, build_flight_master
from rampwise.flights.scoring import get_daily_top_flights, score_flights
from rampwise.functions.columns import alias_columns
from rampwise.maintenance.flight_versions import (
    get_current_flights,
    merge_updates,
    store_base,
)
from rampwise.maintenance.running_totals import (
    add_to_totals,
    count_bags,
    get_affected_days,
    read_key_totals,
)
from rampwise.schema import DATE, DAY, ORIGIN
from rampwise.sources.scratch import scratch_scope
from rampwise.sources.store import Commit, Store
from rampwise.sources.tables import Feeds
from rampwise.streaming.sink import start_sink

DELAY_BOARD = "delay_board"
TOP_BOARD = "top_board"
_BOOKED_FLIGHTS = "booked_flights"


def start_delay_board(
    flights: DataFrame,
    updates: DataFrame,
    store: Store,
    interval: str | None = None,
    config: ScoringConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Maintain daily delay metrics per station as corrections and cancellations arrive."""

    def refresh_board(commit: Commit, days: list[str] | None) -> None:
        count_metrics = {"flights": count("*"), "updated_flights": count("update_id")}
        board_df = (
            with_day(with_delays(get_current_flights(commit, days)))
            .groupBy(DAY, col(ORIGIN).alias("origin"))
            .agg(*alias_columns(count_metrics | build_delay_metrics(config)))
        )
        commit.replace_partitions(DELAY_BOARD, board_df, DAY, days)

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        if days := merge_updates(commit, batch_df):
            refresh_board(commit, days)

    if DELAY_BOARD not in store:
        with store.commit() as commit:
            store_base(commit, flights)
            refresh_board(commit, None)
    return start_sink(updates, store, DELAY_BOARD, process_batch, interval)


def start_top_board(
    booked: Feeds,
    bags: DataFrame,
    store: Store,
    interval: str | None = None,
    config: ScoringConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Maintain each day's top flights by difficulty as bags are checked in.

    `booked` holds the flights, bookings and remarks, which are aggregated only on the first start.
    A single bag can change every rank for its day, so each batch rescores the affected days.
    """

    def refresh_board(
        commit: Commit, master_df: DataFrame, days: list[str] | None
    ) -> None:
        board_df = get_daily_top_flights(
            score_flights(with_features(master_df), config)
        )
        commit.replace_partitions(TOP_BOARD, board_df, DAY, days)

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        if days := get_affected_days(batch_df):
            add_to_totals(commit, [count_bags(commit, batch_df)])
            flights_df = commit.read(_BOOKED_FLIGHTS, days)
            totals_df = read_key_totals(commit, days)
            refresh_board(commit, join_flight_totals(flights_df, totals_df), days)

    if TOP_BOARD not in store:
        with scratch_scope(store.spark), store.commit() as commit:
            commit.replace_partitions(
                _BOOKED_FLIGHTS, build_flight_master(booked), DATE
            )
            zero_bag_counts = dict.fromkeys(BAG_COUNTS, lit(0).cast("long"))
            refresh_board(
                commit, commit.read(_BOOKED_FLIGHTS).withColumns(zero_bag_counts), None
            )
    return start_sink(bags, store, TOP_BOARD, process_batch, interval)
