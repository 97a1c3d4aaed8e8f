import numpy as np
import pytest

from rampwise.llm.quality_classifier import (
    STATISTICS,
    fit_quality_model,
    with_statistics,
)
from rampwise.sources.scratch import materialize
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_column

LABELS_SCHEMA = "doc_id long, quality int"
IS_GOOD = np.arange(500) % 5 != 0


@pytest.fixture(scope="module")
def described(spark):
    rows = [
        (i, (prose if is_good else junk)(i, 30 + i % 170))
        for i, is_good in enumerate(IS_GOOD)
    ]
    return materialize(with_statistics(make_documents(spark, rows)))


@pytest.fixture(scope="module")
def model(spark, described):
    labels = [(doc_id, int(IS_GOOD[doc_id])) for doc_id in range(300)]
    return fit_quality_model(
        described, spark.createDataFrame(labels * 2 + [(None, 0)], LABELS_SCHEMA)
    )


def test_statistics_match_hand_computed_values(spark):
    rows = [(1, "go go go go\nHome 42, #!"), (2, "go go"), (3, None)]
    stats, _, null_stats = collect_column(
        with_statistics(make_documents(spark, rows)), "statistics", "doc_id"
    )
    assert np.expm1(stats[:3]) == pytest.approx([7, 17 / 7, 3.5])
    expected_ratios = [1 / 17, 2 / 17, 1 / 17, 2 / 17, 6 / 7, 3 / 7, 3 / 7, 1 / 7]
    assert np.sin(stats[3:]) ** 2 == pytest.approx(expected_ratios)
    assert null_stats == [0.0] * len(STATISTICS)


def test_classifies_holdout_documents_accurately(described, model):
    scores = np.array(
        collect_column(described.withColumn("score", model.score()), "score", "doc_id")
    )
    assert ((scores >= 0.7) == IS_GOOD)[300:].mean() >= 0.99


def test_log_densities_match_gaussian_formula(described, model):
    features = np.array(collect_column(described, "statistics", "doc_id"))
    features_by_class = [
        features[:300][IS_GOOD[:300] == is_good] for is_good in (False, True)
    ]
    pooled_cov = (
        sum(len(rows) * np.cov(rows.T, bias=True) for rows in features_by_class) / 300
    )
    for rows, gaussian in zip(features_by_class, (model.bad, model.good)):
        blended_cov = 0.98 * np.cov(rows.T, bias=True) + 0.02 * pooled_cov
        covariance = 0.9 * blended_cov + np.diag(
            0.1 * features[:300].var(axis=0) + 1e-6
        )
        centered = features - rows.mean(axis=0)
        mahalanobis_sq = (centered * np.linalg.solve(covariance, centered.T).T).sum(
            axis=1
        )
        expected = -(np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        assert gaussian.log_density(features) == pytest.approx(
            expected, rel=1e-6, abs=1e-6
        )


def test_edge_case_rows_get_valid_probabilities(spark, model):
    stats_df = with_statistics(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    )
    scores = stats_df.select("text", model.score()).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]
    assert_extra_columns_preserved(stats_df)


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1), (3, None)], 0.75)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(
    spark, described, labels, score
):
    model = fit_quality_model(described, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row[0] for row in described.select(model.score()).collect()
    ] == pytest.approx([score] * 500)


def test_empty_input_returns_no_scores(spark):
    empty_df = with_statistics(make_documents(spark, []))
    model = fit_quality_model(empty_df, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
    assert empty_df.select(model.score()).collect() == []
