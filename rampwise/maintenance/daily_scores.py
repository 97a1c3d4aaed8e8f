"""Daily scores table maintenance: date range backfills and rescoring after flight corrections."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from rampwise.config import DEFAULT_CONFIG, ScoringConfig
from rampwise.flights.features import with_features
from rampwise.flights.master import join_flight_totals, flight_totals
from rampwise.flights.scoring import is_difficult, score_flights
from rampwise.maintenance.flight_versions import (
    MERGED_ORDER,
    get_current_flights,
    merge_updates,
    store_base,
)
from rampwise.schema import DATE, DAY, RANK, ROW_ID, SCORE
from rampwise.session import run_concurrently
from rampwise.sources.scratch import scratch_scope
from rampwise.sources.store import NULL_PARTITION, Commit, Store
from rampwise.sources.tables import Feeds

DAILY_SCORES = "daily_scores"
_KEY_TOTALS = "scoring_totals"


@dataclass(frozen=True)
class DayRange:
    """Inclusive date range from `first` to `last`, optionally including flights with a null date."""

    first: date = date.min
    last: date = date.max
    undated: bool = False

    def holds(self, day: Column) -> Column:
        start_date, end_date = (
            lit(str(bound)).cast("date") for bound in (self.first, self.last)
        )
        return day.between(start_date, end_date) | (day.isNull() & lit(self.undated))

    def holds_partition(self, partition_value: str) -> bool:
        if partition_value == NULL_PARTITION:
            return self.undated
        return self.first <= date.fromisoformat(partition_value) <= self.last


def overwrite_day_partitions(
    scored_df: DataFrame, store: Store, day_range: DayRange
) -> None:
    """Overwrite the partitions in `day_range` from `scored_df`, leaving the others unchanged."""
    target_partitions = list(
        filter(day_range.holds_partition, store.partitions(DAILY_SCORES))
    )
    with store.commit() as commit:
        commit.replace_partitions(
            DAILY_SCORES,
            scored_df.filter(day_range.holds(col(DAY))),
            DAY,
            target_partitions,
        )


def get_published_day_totals(store: Store) -> DataFrame:
    """Return control totals for each published day."""
    return (
        store.read(DAILY_SCORES)
        .groupBy(DAY)
        .agg(
            count("*").alias("flights"),
            count_distinct(ROW_ID).alias("distinct_row_ids"),
            count(SCORE).alias("scored_flights"),
            count_if(is_difficult()).alias("difficult_flights"),
            F.sum(SCORE).alias("score_sum"),
            F.max(RANK).alias("max_daily_rank"),
        )
    )


def publish_rescorable_scores(
    feeds: Feeds, store: Store, config: ScoringConfig = DEFAULT_CONFIG
) -> None:
    """Publish deduplicated flight scores and the state `rescore` needs to run without the feeds."""
    with scratch_scope(store.spark), store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: store_base(commit, feeds.flights),
            lambda: commit.replace_partitions(_KEY_TOTALS, flight_totals(feeds), DATE),
        )
        _score_days(commit, None, config)


def is_rescorable(store: Store) -> bool:
    return _KEY_TOTALS in store


def rescore(
    updates: DataFrame, store: Store, config: ScoringConfig = DEFAULT_CONFIG
) -> None:
    """Apply flight updates and rescore only the days affected by valid updates."""
    with scratch_scope(store.spark), store.commit() as commit:
        if affected_days := merge_updates(commit, updates):
            _score_days(commit, affected_days, config)


def _score_days(commit: Commit, days: list[str] | None, config: ScoringConfig) -> None:
    master_df = join_flight_totals(
        get_current_flights(commit, days), commit.read(_KEY_TOTALS, days)
    )
    scored_df = score_flights(with_features(master_df), config, ties_by=MERGED_ORDER)
    flagged_df = scored_df.withColumn("rescored", lit(days is not None))
    commit.replace_partitions(DAILY_SCORES, flagged_df, DAY, days)
