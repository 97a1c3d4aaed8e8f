import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from rampwise.llm.columns import WORD
from rampwise.llm.quality_rules import (
    apply_rules,
    binomial_tail,
    calibrate,
    with_text_metrics,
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
from tests.support import assert_same_rows, physical_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text: str) -> tuple:
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "a ", "b\n", "\n", "<é> ", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(200)]
    # Threshold boundary: 18 repeated words are exactly 30% of 60 words, but over 30% of 59.
    texts += [f"{prose(1, 9)} {prose(2, n)} {prose(1, 9)}" for n in (41, 42)]
    rows = [
        *enumerate([*texts, "a " * 8, "a " * 9, prose(3, 19), prose(3, 20)]),
        *make_edge_case_rows(),
    ]
    metrics_df = with_text_metrics(make_documents(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        metrics_df.collect(),
        [(doc_id, *reference_counts(text or "")) for doc_id, text in rows],
    )
    assert "Python" not in physical_plan(metrics_df)


def test_binomial_tail_matches_exact_value(spark):
    cases = [(0, 10), (3, 200), (30, 1000), (900, 20_000)]
    tails_df = spark.createDataFrame(cases, "k long, n long").select(
        "*", binomial_tail("k", "n", 0.05)
    )
    for k, n, tail in tails_df.collect():
        exact = Fraction(
            sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n
        )
        assert tail == pytest.approx(float(exact), rel=1e-9)


def test_calibrates_thresholds_per_stratum_on_holdout(spark, either_plan):
    # Tabular text is good in one stratum and junk in another; a third has too few labels to calibrate.
    rows = [(prose(seed, 80), None, 1) for seed in range(200)]
    rows += [(junk(seed, 80), None, 0) for seed in range(40)]
    rows += [(junk(4 * seed + 2, 80), "tables", 1) for seed in range(200)]
    rows += [(junk(4 * seed, 80), "tables", 0) for seed in range(10)]
    rows += [(prose(seed, 80), "rare", 1) for seed in range(100)] + [
        (junk(0, 80), "rare", 0)
    ] * 2
    docs_df = make_documents(
        spark, [(i, *row[:2]) for i, row in enumerate(rows)], "lang"
    )
    labels_df = spark.createDataFrame(
        [(i, r[2]) for i, r in enumerate(rows) if i % 3], LABELS_SCHEMA
    )
    metrics_df = materialize(with_text_metrics(docs_df))
    thresholds_df = materialize(calibrate(metrics_df, labels_df))

    assert {row.stratum for row in thresholds_df.collect()} == {None, "tables"}
    for row in thresholds_df.collect():
        assert row.p_value == pytest.approx(0.95**row.good) and row.p_value <= 0.05 / 3
    kept_by_id = dict(
        apply_rules(metrics_df, thresholds_df).select("doc_id", "kept").collect()
    )
    assert kept_by_id == {
        i: bool(is_good or lang == "rare") for i, (_, lang, is_good) in enumerate(rows)
    }


def test_false_rejection_limit_takes_priority_over_rejecting_junk(spark):
    # 10% of the good documents are identical to the junk, so rejecting it exceeds the default limit.
    rows = [(prose(seed, 80), 1) for seed in range(270)] + [(junk(2, 80), 1)] * 30
    rows += [(junk(2, 80), 0)] * 200
    docs_df = make_documents(
        spark, [(i, text, "en") for i, (text, _) in enumerate(rows)], "lang"
    )
    labels_df = spark.createDataFrame(
        [(i, is_good) for i, (_, is_good) in enumerate(rows)], LABELS_SCHEMA
    )
    (calibration,) = calibrate(with_text_metrics(docs_df), labels_df).collect()
    assert (calibration.good_rejected, calibration.bad_rejected) == (0, 0)
    (calibration,) = calibrate(
        with_text_metrics(docs_df), labels_df, max_false_rejection=0.2
    ).collect()
    assert (calibration.good_rejected, calibration.bad_rejected) == (30, 200)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_applies_only_base_rule_without_usable_labels(spark, rows):
    docs_df = with_conflicting_columns(
        make_documents(spark, [(*row, None) for row in rows], "lang")
    )
    labels_df = spark.createDataFrame(
        [(None, 1), (9008, None), (9008, 1), (9008, 0)], LABELS_SCHEMA
    )
    metrics_df = materialize(with_text_metrics(docs_df))
    result_df = apply_rules(metrics_df, calibrate(metrics_df, labels_df))
    expected = [(doc_id, not reference_counts(text or "")[-1]) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", "kept").collect(), expected)
    if rows:
        assert_extra_columns_preserved(result_df, "kept", "n_words")
