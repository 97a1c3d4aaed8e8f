"""Tests for the named queries and the corpus pipeline on sample and edge-case tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from rampwise.llm import queries, sql
from rampwise.sources.scratch import materialize
from rampwise.sources.tables import read_table
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_secret_scan import reference_scan
from tests.llm.test_token_records import reference_token_ids
from tests.support import assert_matches, assert_same_rows, physical_plan, run_sql


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[tuple]:
    return run_sql(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.balanced_shards, sql.BALANCED_SHARDS),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.shared_line_losses, sql.LINE_DEDUP_STATS),
    ],
    ids=["shards", "overlap", "lines"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches(query(spark, sample_dir), run_sql(sample_dir, statement))


def test_secret_digests_match_reference(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            *map(spans.count, ("assign", "access", "hex")),
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        for doc_id, spans in ((doc_id, reference_scan(text)) for doc_id, text in texts)
    ]
    assert_same_rows(
        queries.find_secret_spans(spark, sample_dir).drop("spans").collect(), expected
    )


def test_token_checksums_match_reference(spark, sample_dir, texts):
    expected, offset = [], 0
    for (doc_id, _), ids in zip(
        texts, reference_token_ids(queries.TOKENIZER_FILE, [text for _, text in texts])
    ):
        expected.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert_same_rows(queries.audit_token_records(spark, sample_dir).collect(), expected)


def test_extracted_page_text_matches_article_content(spark, sample_dir):
    expected = []
    for page_id, url, page_html in run_sql(
        sample_dir, "SELECT page_id, url, html FROM pages"
    ).fetchall():
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.extract_page_texts(spark, sample_dir).collect(), expected)


def test_predicts_holdout_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    scores_df = queries.compute_quality_scores(spark, sample_dir)
    labelled_df = materialize(scores_df.join(labels_df, "doc_id"))
    assert (
        labelled_df.where("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.97
    )

    flipped_df = labelled_df.selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        queries.compute_quality_scores(spark, str(tmp_path)).collect(),
        scores_df.collect(),
        1e-6,
    )


def test_quality_rules_retain_good_documents_without_python_udfs(spark, sample_dir):
    result_df = queries.evaluate_quality_rules(spark, sample_dir)
    labelled_df = result_df.where("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.6
    assert "Python" not in physical_plan(result_df)


def test_source_mix_meets_targets(spark, sample_dir):
    mix_pdf = queries.compute_source_mix(spark, sample_dir).toPandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def write_corpus(spark, output_dir, rows: list[tuple], labels: list[tuple]) -> None:
    tables = {
        "documents": with_conflicting_columns(
            make_documents(spark, rows, "lang", "source")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, prose(-999, 15))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [(i, prose(i, 60)) for i in range(120)] + [
        (200 + i, junk(i, 60)) for i in range(8)
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in rows[:-4]]
    rows += [(300, prose(1, 60)), (301, prose(2, 60) + " more"), *make_edge_case_rows()]
    rows += [(302, f"{prose(302, 40)} {prose(-999, 15)}")]
    write_corpus(
        spark,
        tmp_path,
        [(*row, None, ("a", None)[i % 2]) for i, row in enumerate(rows)],
        labels,
    )

    stage_dfs = [read_table(spark, str(tmp_path), "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    raw, filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    )
    assert set(raw - filtered) == {
        *range(200, 208),
        9001,
        9002,
        9003,
        9004,
        9005,
        9007,
        None,
    }
    assert filtered - deduplicated == {300: 1, 301: 1, 9008: 1}
    assert deduplicated - decontaminated == {302: 1}
    assert (
        set(mixed) <= set(decontaminated)
        and mixed != decontaminated
        and sharded == mixed
    )
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    assert_extra_columns_preserved(stage_dfs[-2])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    sharded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sharded_df.isEmpty() and {"text", "shard", "slot"} <= set(sharded_df.columns)
