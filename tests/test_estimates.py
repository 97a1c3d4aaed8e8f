"""Test that approximate aggregates and samples stay within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from rampwise.analysis.score_views import draw_stratified_sample
from rampwise.operators.distributions import find_frequent_values
from rampwise.plans import estimates
from rampwise.plans.scores import scatter_sample
from rampwise.schema import CLASS, DATE, DESTINATION, LOCATOR, SCORE
from tests.support import run_named_sql, run_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_bookings_within_tolerance(spark, data_dir):
    locators_by_group = {}
    bookings = run_named_sql(data_dir, "booking_measures").select(
        DATE, DESTINATION, LOCATOR
    )
    for day, destination, locator in bookings.fetchall():
        for group in (
            ("day", day, None),
            ("destination", None, destination),
            ("all", None, None),
        ):
            locators_by_group.setdefault(group, []).append(locator)

    actual = estimates.approx_distinct_bookings(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(locators_by_group.keys())
    for row in actual:
        locators = locators_by_group[row[:3]]
        assert row.booking_rows == len(locators)
        assert row.approx_bookings == pytest.approx(
            len(set(locators) - {None}), rel=0.03
        )


def test_frequent_values_match_exact_counts(spark, data_dir):
    sources = {
        "locator": "record_locator FROM bookings",
        "tag": "bag_tag_unique_number FROM bags",
        "request": "upper(special_service_request) FROM remarks",
    }
    expected = set()
    for kind, source in sources.items():
        counts = Counter(
            value for (value,) in run_sql(data_dir, f"SELECT {source}").fetchall()
        )
        del counts[None]
        total = counts.total()
        expected |= {
            (kind, value, n, total) for value, n in counts.items() if n * 1000 >= total
        }
    assert set(estimates.frequent_values(spark, data_dir).collect()) == expected


def test_frequent_values_include_value_exactly_at_threshold(spark):
    df = spark.range(0, 50_000, 1, 5).selectExpr(
        "string(IF(id % 1000 = 0, -1, id)) AS value"
    )
    assert find_frequent_values(df, 0.001).collect() == [("-1", 50, 50_000)]


def test_stratified_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(40_000).selectExpr(
        "id AS row_id",
        "date_from_unix_date(int(id div 400)) AS day",
        f"'Easy' AS {CLASS}",
    )
    sample_ids = {row.row_id for row in draw_stratified_sample(df).collect()}
    assert sample_ids == {
        row.row_id for row in draw_stratified_sample(df.repartition(3)).collect()
    }
    quartile_counts = Counter(row_id % 400 // 100 for row_id in sample_ids)
    assert list(quartile_counts.values()) == pytest.approx([500] * 4, abs=70)
