"""The feature and score tables used as input by most queries."""

from pyspark.sql import DataFrame, SparkSession

from rampwise.flights.features import REQUEST_RATIOS, build_feature_table, with_features
from rampwise.flights.master import build_flight_master
from rampwise.flights.requests import REQUEST_COUNTS
from rampwise.flights.scoring import score_flights
from rampwise.schema import DAY, ROW_ID, WORKLOAD_FEATURES
from rampwise.sources.tables import Feeds, read_feeds, read_table

# Measures not used by any workload feature, mapped to the columns that depend on them.
_DETAIL_COLUMNS = {"basic_economy_pax": {"basic_economy_pax"}} | {
    count_col: {count_col, ratio_col}
    for count_col, ratio_col in zip(REQUEST_COUNTS[1:], REQUEST_RATIOS)
}


def load_features(spark: SparkSession, data_dir: str, *feed_names: str) -> DataFrame:
    """Build the feature table from flights and `feed_names`, or all feeds if none are given."""
    return build_feature_table(read_feeds(spark, data_dir, *feed_names))


def load_schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features that depend only on the flights table: slack, delays and day."""
    return build_feature_table(Feeds(read_table(spark, data_dir, "flights")))


def load_scoring_input(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load only the scoring columns and `extra_cols`, since scoring materializes its input."""
    columns = dict.fromkeys([ROW_ID, DAY, *WORKLOAD_FEATURES, *extra_cols])
    unused_measures = [
        measure
        for measure, dependents in _DETAIL_COLUMNS.items()
        if dependents.isdisjoint(extra_cols)
    ]
    return with_features(
        build_flight_master(read_feeds(spark, data_dir), unused_measures)
    ).select(*columns)


def compute_scores(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return score_flights(load_scoring_input(spark, data_dir, *extra_cols))
