"""Test scans, ranks and quantiles against pandas, with and without splitting groups."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from rampwise.operators.joins import find_skewed_groups, join_on, salted_lookup
from rampwise.operators.ordered import (
    NearestNonNull,
    RunningTotal,
    measure_groups,
    scan_groups,
)
from rampwise.operators.ranking import (
    exact_quantiles,
    with_percent_ranks,
    with_global_row_numbers,
)
from rampwise.session import TASK_ROWS_SETTING
from rampwise.sources.scratch import materialize
from tests.support import assert_same_rows, collect_column


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Return records with a hot key, a null key, and constant, all-null and single-row groups."""
    rng = random.Random(5)
    values = [None, 0.0, -0.0, 2.5, *(rng.random() for _ in range(60))]
    teams = ["hot"] * 4 + [None, "cold"]
    pairs = [(rng.choice(teams), rng.choice(values)) for _ in range(300)]
    pairs += [("hot", 2.5)] * 60 + [("flat", 7.0), ("flat", 7.0), ("flat", None)]
    pairs += [("unknown", None), ("unknown", None), ("single", 1.0)]
    rng.shuffle(pairs)
    return [(row_id, *pair) for row_id, pair in enumerate(pairs)]


@pytest.fixture(scope="module")
def rows(spark, records):
    return materialize(
        spark.createDataFrame(records, "row_id long, team string, x double")
    )


def test_scans(rows, records, either_plan):
    scans = {
        "total": RunningTotal(col("row_id")),
        "before": NearestNonNull(expr("IF(row_id > 300, row_id, NULL)")),
        "after": NearestNonNull(col("x"), later=True),
    }
    expected = []
    for team in {record[1] for record in records}:
        group_rows = [record for record in records if record[1] == team]
        group_rows.sort(
            key=lambda record: (record[2] is not None, record[2] or 0, record[0])
        )
        for i, record in enumerate(group_rows):
            total = sum(row_id for row_id, _, _ in group_rows[: i + 1])
            preceding = next(
                (n for n, _, _ in reversed(group_rows[:i]) if n > 300), None
            )
            following = next(
                (x for _, _, x in group_rows[i + 1 :] if x is not None), None
            )
            expected.append((*record, total, preceding, following))
    scanned_df = scan_groups(rows, ["team"], [col("x"), col("row_id")], scans)
    assert_same_rows(scanned_df.collect(), expected)


def test_global_row_numbers(rows, records, either_plan):
    numbered_df = with_global_row_numbers(rows, [-col("row_id")])
    assert collect_column(numbered_df, "place") == list(range(len(records), 0, -1))


def test_percent_ranks(rows, records, either_plan):
    grouped = pd.DataFrame(records, columns=rows.columns).groupby("team", dropna=False)[
        "x"
    ]
    expected = grouped.rank(pct=True).where(grouped.transform("nunique") > 1, 0.0)
    ranks_df = with_percent_ranks(rows, measure_groups(rows, ["team"]), {"x": "rank"})
    np.testing.assert_array_equal(
        np.array(collect_column(ranks_df, "rank"), dtype=float), expected
    )


def test_quantiles(rows, records, either_plan):
    quantiles = {"lowest": 0.0, "third": 1 / 3, "p90": 0.9, "highest": 1.0}
    groups = {}
    for _, team, x in records:
        if x is not None:
            groups.setdefault(team, []).append(x)
    expected = [
        (team, *np.quantile(xs, list(quantiles.values())).tolist())
        for team, xs in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(rows, ["team"], "x", quantiles).collect(), expected
    )


def test_salted_join_matches_unsalted_join(spark, rows, records, either_plan):
    colours = {"hot": "red", None: "grey", "absent": "blue"}
    lookup_df = spark.createDataFrame(
        list(colours.items()), "team string, colour string"
    )
    expected = [(*record, colours.get(record[1])) for record in records]
    assert_same_rows(join_on(rows, lookup_df, ["team"]).collect(), expected)
    salted_df = salted_lookup(
        rows, lookup_df, ["team"], find_skewed_groups(rows, ["team"])
    )
    assert_same_rows(salted_df.collect(), expected)


def test_oversized_depends_on_group_size_not_table_size(spark, set_conf):
    set_conf(TASK_ROWS_SETTING, 5_000)
    df = spark.range(30_000).selectExpr(
        "id div 1000 AS even", "least(id, 24000) AS skewed"
    )
    assert not measure_groups(df, ["even"]).oversized
    assert measure_groups(df, ["skewed"]).oversized
