import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rampwise.llm.mixing import mix_sources, explode_epochs, with_size_and_quality
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_source_documents(spark, counts: dict, size: int = 10):
    """Create `counts[source]` documents per source, with quality 0.2 (even IDs) or 0.8 (odd)."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(i, source, size, (0.2, 0.8)[i % 2]) for i, source in enumerate(sources)]
    return spark.createDataFrame(
        rows, "doc_id long, source string, size long, quality double"
    )


def test_redistributes_excess_budget_from_capped_sources(spark, either_plan):
    # In code point order, the weights are B 5, a 2, é 1, null 5. B is capped at 300 of 10,000
    # words, and its excess pushes null over its cap of 4,500; a and é split the remaining 5,200.
    mixed_df = mix_sources(
        make_source_documents(spark, {"a": 140, "B": 10, None: 150, "é": 700}),
        (5, 2, 1),
    )
    aggs = (
        F.max("target"),
        F.sum(expr("copies * size")),
        F.min("copies"),
        F.max("copies"),
    )
    actual = {
        row[0]: tuple(row[1:])
        for row in mixed_df.groupBy("source").agg(*aggs).collect()
    }
    assert actual == {
        "B": (300, 300, 3, 3),
        None: (4500, 4500, 3, 3),
        "a": (pytest.approx(10400 / 3), 3470, 2, 3),
        "é": (pytest.approx(5200 / 3), 1730, 0, 1),
    }
    assert explode_epochs(mixed_df).select("doc_id", "epoch").distinct().count() == 1000


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    def sample_doc_ids(df, seed: int = 0) -> set:
        mixed_df = mix_sources(df, {"a": 1}, budget_share=0.05, seed=seed)
        return {row.doc_id for row in mixed_df.filter("copies = 1").collect()}

    df = make_source_documents(spark, {"a": 8000, "unnamed": 2000})
    sampled_ids = sample_doc_ids(df)
    assert len(sampled_ids) == 500 and max(sampled_ids) < 8000
    assert sum(doc_id % 2 for doc_id in sampled_ids) / 500 == pytest.approx(
        0.795, abs=0.06
    )
    assert (
        sample_doc_ids(df.repartition(5)) == sampled_ids != sample_doc_ids(df, seed=1)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (*row, (None, "a")[i % 2]) for i, row in enumerate(make_edge_case_rows() * 2)
    ]
    mixed_df = mix_sources(
        with_size_and_quality(
            with_conflicting_columns(make_documents(spark, rows, "source"))
        ),
        [1],
    )
    result = mixed_df.select("doc_id", "text", "source", "size", "copies").collect()
    assert len(result) == len(rows) and len(set(result)) == len(set(rows))
    assert all(0 <= row.copies <= 3 * bool(row.size) for row in result)
    sizes = {row.doc_id: row.size for row in result}
    assert [sizes[doc_id] for doc_id in range(9001, 9007)] == [0, 0, 0, 1, 6, 60_000]
    assert_extra_columns_preserved(mixed_df, "size", "quality", "copies")


def test_samples_nothing_from_empty_or_zero_size_input(spark):
    assert mix_sources(make_source_documents(spark, {}), [1]).collect() == []
    assert mix_sources(make_source_documents(spark, {"a": 1}, size=0), [1]).first()[
        -3:
    ] == (0, 0.0, 0)


def test_junk_has_lower_quality_than_prose(spark):
    rows = enumerate([prose(1, 200), junk(0, 200), junk(2, 200), junk(3, 200)])
    prose_score, *junk_scores = (
        row.quality
        for row in sorted(with_size_and_quality(make_documents(spark, rows)).collect())
    )
    assert max(junk_scores) < 0.6 * prose_score
