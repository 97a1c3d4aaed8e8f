import math
import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rampwise.llm.line_dedup import (
    LineIndex,
    dedup_lines,
    hash_lines,
    remove_duplicate_lines,
)
from rampwise.sources.scratch import materialize
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line, results = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(
                -math.inf if doc_id is None else doc_id
            )
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    line_pool = [prose(seed, 12) for seed in range(90)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ] * 3
    line_pool += [prose(0, 12)] * 40

    def perturb_line(line: str) -> str:
        return rng.choice(
            [line, line, line.encode().upper().decode(), f"\t{line} \r", f"\xa0{line}"]
        )

    texts = [
        "\n".join(map(perturb_line, rng.choices(line_pool, k=rng.randint(1, 9))))
        for _ in range(150)
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, texts[0]),
        (3, texts[3]),
        (3, texts[4]),
    ]


def test_dedup_lines_matches_reference(spark, either_plan, rows):
    result_df = dedup_lines(with_conflicting_columns(make_documents(spark, rows)))
    expected = reference_line_dedup(rows)
    assert sum(n_dropped for _, _, n_dropped, _ in expected) > 200
    assert_same_rows(result_df.select(*RESULT_COLUMNS).collect(), expected)
    assert_extra_columns_preserved(result_df)


def test_index_compacts_by_level_and_can_be_reopened(spark, tmp_path, rows):
    docs_df = make_documents(spark, rows[:150])
    path = str(tmp_path / "line's index")
    runs_per_level = []
    lines_df = materialize(hash_lines(docs_df))
    for batch in range(4, -1, -1):
        index = LineIndex(spark, path, buckets=3)
        index.add(lines_df.filter(f"doc_id div 30 = {batch}"))
        runs_per_level.append([len(runs) for runs in index.levels])
    assert runs_per_level == [[1], [2], [1, 1], [2, 1], [1, 0, 1]]
    buckets = [
        pq.read_table(file) for file in Path(path, *index.levels[-1]).glob("*.parquet")
    ]
    assert len(buckets) == 3 and all(
        bucket == bucket.sort_by("hash_a") for bucket in buckets
    )
    actual = (
        remove_duplicate_lines(docs_df, index.repeats())
        .select(*RESULT_COLUMNS)
        .collect()
    )
    assert_same_rows(actual, reference_line_dedup(rows[:150]))
    assert spark.catalog.listTables(pattern="rampwise_*") == []

    plan = physical_plan(
        index.first_sightings(lines_df.withColumn("hash_a", lines_df.hash_b))
    )
    final_plan = plan.partition("Initial Plan")[0]
    assert final_plan.count("SortMergeJoin") == final_plan.count("Bucketed: true") == 2


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
