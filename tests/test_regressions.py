"""Test the regression fits against NumPy solvers run on the full dataset."""

import numpy as np
import pandas as pd
import pytest
from rampwise.analysis.operations import SUMMARY_INPUTS, build_nested_summary
from rampwise.operators.effects import fit_ridge_effects
from rampwise.operators.regression import (
    huber_regression,
    least_squares,
    simple_regression_slope,
    two_feature_slopes,
)
from rampwise.plans.models import fitted_score_weights
from rampwise.schema import DEPARTURE_DELAY, SCORE, WORKLOAD_FEATURES
from tests.support import assert_same_rows, physical_plan

FEATURES = list(WORKLOAD_FEATURES)


def centre_features(x: np.ndarray, standardized: bool = True) -> np.ndarray:
    is_varying = x.min(axis=0) < x.max(axis=0)
    return (
        is_varying
        * (x - x.mean(axis=0))
        / np.where(is_varying & standardized, x.std(axis=0), 1)
    )


def min_norm_fit(
    x: np.ndarray, y: np.ndarray, standardized: bool = True
) -> tuple[list, float | None]:
    design = centre_features(x, standardized)
    target = y - y.mean()
    coefs = np.linalg.lstsq(design, target, rcond=1e-7)[0]
    ss_residual = np.sum((target - design @ coefs) ** 2)
    return coefs.tolist(), (
        float(1 - ss_residual / (target @ target)) if np.ptp(y) else None
    )


def fit_scores(flights_pdf: pd.DataFrame) -> tuple[list, float | None]:
    return min_norm_fit(flights_pdf[FEATURES].to_numpy(), flights_pdf[SCORE].to_numpy())


@pytest.mark.parametrize("standardized", [True, False])
def test_least_squares_returns_minimum_norm_solution(spark, standardized):
    data = np.random.default_rng(0).normal(size=(30, 4)) * [1, 10, 0.1, 5]
    groups = {
        "full rank": data,
        "one row": data[:1],
        "two rows": data[:2],
        "three rows": data[:3],
        "twin features": np.c_[data[:, 0], 3 * data[:, 0], data[:, 2:]],
        "constant feature": np.c_[np.full(30, 0.1), data[:, 1:]],
        "constant target": np.c_[data[:, :3], np.full(30, 0.1)],
    }
    rows = [(name, *row) for name, group in groups.items() for row in group.tolist()]
    rows.append(("full rank", None, 1.0, 1.0, 1e6))
    fits_df = (
        spark.createDataFrame(
            rows, "name string, a double, b double, c double, y double"
        )
        .groupBy("name")
        .agg(least_squares(["a", "b", "c"], "y", standardized))
    )
    for name, fit in fits_df.collect():
        coefs, r_squared = min_norm_fit(
            groups[name][:, :3], groups[name][:, 3], standardized
        )
        assert (*fit.coefs, fit.r_squared) == pytest.approx(
            (*coefs, r_squared), abs=1e-8
        ), name


@pytest.mark.parametrize(("delays", "slope"), [(5, None), (6, pytest.approx(20))])
def test_delay_regressions_require_six_non_null_delays(spark, delays, slope):
    flights_df = spark.range(9).selectExpr(
        "id / 10 AS pax_load_factor",
        "0.1D AS special_needs_ratio",
        f"IF(id < {delays}, 2.0D * id, NULL) AS {DEPARTURE_DELAY}",
    )
    summary = build_nested_summary(flights_df).first()
    assert (
        summary.load_vs_delay_slope == slope
        and summary.delay_coeff_load_factor == slope
    )
    assert summary.delay_coeff_special_needs == (None if delays == 5 else 0)


@pytest.mark.parametrize("second", ["sqrt(id)", "3 - 2.5D * id", "0.1D"])
def test_closed_form_slopes_match_least_squares(spark, second):
    df = spark.range(20).selectExpr(
        "double(id) AS x", f"{second} AS z", "cos(id) + id AS y"
    )
    ols_exprs = (
        least_squares(features, "y")["coefs"] for features in (["x", "z"], ["z"])
    )
    xz_coefs, z_coefs, *closed_form_slopes = df.agg(
        *ols_exprs,
        *two_feature_slopes("x", "z", "y"),
        simple_regression_slope("z", "y"),
    ).first()
    assert closed_form_slopes == pytest.approx([*xz_coefs, *z_coefs], abs=1e-9)


def test_summary_omits_only_fields_derived_from_missing_column(spark):
    flights_df = spark.range(8).selectExpr(
        *(f"sqrt(id) AS {name}" for name in SUMMARY_INPUTS)
    )
    coef_fields = {"delay_coeff_special_needs", "delay_coeff_load_factor"}
    dependent_fields = {
        "special_needs_ratio": coef_fields,
        "pax_load_factor": {*coef_fields, "load_vs_delay_slope", "avg_load_factor"},
        "pet_ratio": {"pet_ratio"},
        "total_bags": {"avg_transfer_bag_ratio"},
    }
    summary_df = build_nested_summary(flights_df)
    assert "Python" not in physical_plan(summary_df)
    for name, fields in dependent_fields.items():
        partial_summary = build_nested_summary(flights_df.drop(name)).first().asDict()
        assert set(summary_df.columns) - partial_summary.keys() == fields


def test_huber_regression_converges_when_all_initial_residuals_are_large(spark):
    df = spark.range(12).selectExpr(
        "double(id) AS x", "0.0D AS flat", "IF(id = 5, 1e7, 5000.0D - 300 * id) AS y"
    )
    coefs = huber_regression(df, ["x", "flat"], "y", threshold=1.0)
    assert coefs == pytest.approx([5000, -300, 0], abs=0.2)


def exact_effects(
    pdf: pd.DataFrame, factors: list[str], target: str, penalty: float
) -> list:
    level_indices = {
        (factor, None if pd.isna(level) else level): group.index
        for factor in factors
        for level, group in pdf.groupby(factor, dropna=False)
    }
    design = np.array(
        [pdf.index.isin(index) for index in level_indices.values()], dtype=float
    )
    y_centred = (pdf[target] - pdf[target].mean()).to_numpy()
    effects = np.linalg.solve(
        design @ design.T + penalty * np.eye(len(design)), design @ y_centred
    )
    return [
        (*level, len(index), float(pdf[target][index].mean()), effect)
        for (level, index), effect in zip(level_indices.items(), effects.tolist())
    ]


def test_ridge_effects(spark, either_plan):
    rng = np.random.default_rng(1)
    levels = ["a", "a", "", "0:", None]
    index_pairs = rng.integers(5, size=(200, 2)).tolist()
    data = [
        (levels[gate], levels[crew], gate + rng.normal()) for gate, crew in index_pairs
    ]
    df = spark.createDataFrame(data, "gate string, crew string, y double")
    expected = exact_effects(
        pd.DataFrame(data, columns=df.columns), ["gate", "crew"], "y", 5
    )
    assert_same_rows(
        fit_ridge_effects(df, ["gate", "crew"], "y", 5).collect(), expected, 1e-6
    )
