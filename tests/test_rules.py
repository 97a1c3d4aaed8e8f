"""Test business rule edge cases on datasets small enough to verify manually."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rampwise.analysis.operations import compute_cohort_delay_impact, compute_histograms
from rampwise.analysis.score_views import find_difficult_streaks
from rampwise.config import ScoringConfig
from rampwise.flights.bags import bag_rollup
from rampwise.flights.bookings import booking_rollup
from rampwise.flights.features import build_feature_table, with_day
from rampwise.flights.scoring import score_materialized_features
from rampwise.schema import (
    CLASS,
    DATE,
    DAY,
    DEPARTURE_DELAY,
    FLIGHT_KEY,
    FLIGHT_NUMBER,
    RANK,
    SCHEDULED_DEPARTURE,
    SCORE,
)
from rampwise.sources.tables import Feeds
from tests.support import collect_column

FLIGHT = dict(zip(FLIGHT_KEY, ["XX", "1", "2024-01-01", "HUB", "AAA"]))


def feed(spark, *rows: dict):
    return spark.createDataFrame([FLIGHT | row for row in rows])


def score_one_day(spark, values: list, quantiles=(0.25, 0.75)):
    df = spark.createDataFrame(list(enumerate(values)), "row_id long, x double")
    single_day_df = df.withColumn(DAY, lit(date(2024, 1, 1)))
    return score_materialized_features(
        single_day_df, ScoringConfig({"x": 1}, quantiles)
    )


@pytest.mark.parametrize(
    ("stated", "passengers"),
    [(("0", "0"), [1, 1]), (("0", "3"), [0, 3]), (("-2", "2"), [1, 1])],
)
def test_passenger_count_falls_back_only_if_feed_total_is_zero(
    spark, stated, passengers
):
    df = feed(
        spark, *({FLIGHT_NUMBER: str(n), "pax": pax} for n, pax in enumerate(stated))
    )
    assert collect_column(booking_rollup(df), "total_pax", FLIGHT_NUMBER) == passengers


def test_text_flags_are_ignored_when_column_contains_numeric_count(spark):
    bookings_df = feed(spark, *({"is_child": value} for value in ("Y", "Y", "1")))
    assert booking_rollup(bookings_df).first().child_count == 1


def test_rollups_fall_back_to_row_counts_without_locators_or_tags(spark):
    bookings_df = feed(spark, {}, {}, {DATE: "TBD"})
    assert collect_column(booking_rollup(bookings_df), "pnr_count", DATE) == [0, 2]
    bags_df = feed(spark, {"bag_type": "non-transfer"}, {"bag_type": "Origin"})
    assert bag_rollup(bags_df).drop(*FLIGHT_KEY).collect() == [(2, 1)]


def test_remark_feed_counts_zero_if_empty_and_is_ignored_without_text_column(spark):
    flights_df = feed(spark, {})
    bookings_df = feed(spark, {"record_locator": "R1"})
    remarks_df = feed(
        spark, {"record_locator": "R1", "special_service_request": "WCHR"}
    )
    assert (
        build_feature_table(Feeds(flights_df, bookings_df, remarks=remarks_df.limit(0)))
        .first()
        .ssr_total
        == 0
    )
    without_text = Feeds(
        flights_df, bookings_df, remarks=remarks_df.drop("special_service_request")
    )
    assert "ssr_total" not in build_feature_table(without_text).columns


def test_day_falls_back_to_departure_only_if_date_column_is_missing(spark):
    schema = f"{DATE} date, {SCHEDULED_DEPARTURE} timestamp_ntz"
    flights_df = spark.createDataFrame([(None, datetime(2024, 1, 1, 23, 59))], schema)
    assert with_day(flights_df).first().day is None
    assert with_day(flights_df.drop(DATE)).first().day == date(2024, 1, 1)


def test_ties_share_score_and_class_but_not_rank(spark):
    scored_df = score_one_day(spark, [10.0, 20.0, 20.0, 40.0, None, float("nan")])
    assert collect_column(scored_df, SCORE) == [0.25, 0.625, 0.625, 1, None, None]
    assert collect_column(scored_df, RANK) == [4, 2, 3, 1, None, None]
    assert collect_column(scored_df, CLASS) == [
        "Easy",
        "Medium",
        "Medium",
        "Difficult",
        None,
        None,
    ]


def test_day_with_constant_features_classifies_all_flights_as_difficult(spark):
    scored_df = score_one_day(spark, [7.0, 7.0, None])
    assert scored_df.select(SCORE, CLASS).collect() == [(0, "Difficult")] * 3


def test_day_with_only_null_scores_classifies_all_flights_as_medium(spark):
    df = spark.createDataFrame([(1, 1, None), (2, 2, None), (3, None, 1), (4, None, 2)])
    flights_df = df.toDF("row_id", "x", "y").withColumn(DAY, lit(date(2024, 1, 1)))
    scored_df = score_materialized_features(flights_df, ScoringConfig({"x": 1, "y": 0}))
    assert (
        scored_df.select(SCORE, RANK, CLASS).collect() == [(None, None, "Medium")] * 4
    )


def test_easy_and_difficult_thresholds_are_inclusive(spark):
    # In double precision, 0.29 * 100 is just under 29 and 0.55 * 100 is just over 55.
    scored_df = score_one_day(
        spark, [float(n) for n in range(101)], quantiles=(0.29, 0.55)
    )
    assert (
        collect_column(scored_df, CLASS)
        == ["Easy"] * 30 + ["Medium"] * 25 + ["Difficult"] * 46
    )


def test_cohort_thresholds_are_exclusive(spark):
    columns = ["transfer_bag_ratio", "ssr_total", DEPARTURE_DELAY]
    df = spark.createDataFrame(
        [(0.3, 10, 8.0), (0.31, None, 2.0), (0.9, 11, None)], columns
    )
    expected = [("transfer", 1, 1, 2, 8, -6), ("ssr", 0, 2, None, 5, None)]
    assert compute_cohort_delay_impact(df).collect() == expected


def test_histograms_include_max_in_last_bin_and_widen_zero_width_range(spark):
    df = spark.createDataFrame(
        [(0.0, 4.0), (9.0, 4.0)], [DEPARTURE_DELAY, "slack_minutes"]
    )
    non_empty_df = (
        compute_histograms(df).filter("flights > 0").select("metric", "bin", "flights")
    )
    expected = {
        (DEPARTURE_DELAY, 0, 1),
        (DEPARTURE_DELAY, 29, 1),
        ("slack_minutes", 15, 2),
    }
    assert set(non_empty_df.collect()) == expected


def test_streak_ends_on_missing_or_non_difficult_day(spark):
    days = [(day, "Difficult") for day in (1, 2, 2, 3, 5, 6, 8, 9, 10, 11)]
    days += [(2, "Easy"), (7, "Medium")]
    df = feed(
        spark, *({DAY: date(2024, 1, d), CLASS: label, SCORE: 0.5} for d, label in days)
    )
    streaks_df = find_difficult_streaks(df).select(
        F.day("first_day"), F.day("last_day"), "days"
    )
    assert sorted(streaks_df.collect()) == [(1, 3, 3), (8, 11, 4)]


def test_booleans_and_large_integers_rank_as_doubles_for_any_group_size(
    spark, either_plan
):
    df = spark.range(104).selectExpr(
        "id AS row_id",
        "date_add(DATE '2024-01-01', int(id >= 4)) AS day",
        "id % 4 = 3 AS flag",
        "string(id % 4 = 3) AS text",
        f"{2**60} + id AS huge",
    )
    scored_df = score_materialized_features(
        df, ScoringConfig({"flag": 1, "text": 1, "huge": 1})
    )
    assert scored_df.dtypes[:5] == df.dtypes
    for col in ("flag_pr", "text_pr"):
        assert (
            collect_column(scored_df, col)
            == [0.5, 0.5, 0.5, 1] + [0.38, 0.38, 0.38, 0.88] * 25
        )
    assert set(collect_column(scored_df, "huge_pr")) == {0}
