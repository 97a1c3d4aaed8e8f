import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rampwise.llm.columns import WORD
from rampwise.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from rampwise.llm.minhash import MinHashScheme
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column, stages_during


def shingles(text: str | None) -> set:
    words = re.findall(WORD, (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / max(len(left) + len(right) - intersection_size, 1)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    near_duplicates = [
        apply_random_edits(prose(1, 150), rng.randrange(4), rng) for _ in range(90)
    ]
    transitive_chain = [
        " ".join(prose(2, 400).split()[i : i + 100]) for i in range(0, 200, 8)
    ]
    singletons = [f"{prose(3, 40)} {prose(seed, 60)}" for seed in range(10, 50)]
    # A Jaccard similarity of 40/50 is exactly the 0.8 threshold; 40/51 is just below it.
    boundary_cases = [
        " ".join(prose(seed, 60).split()[:n])
        for seed, n in ((4, 44), (4, 54), (5, 44), (5, 55))
    ]
    long_text = prose(9006, 60_000)
    texts = [
        *near_duplicates,
        *transitive_chain,
        *singletons,
        *boundary_cases,
        "ONE",
        "two words",
        apply_random_edits(long_text, 20, rng),
    ]
    return [
        *zip(rng.sample(range(1000), len(texts)), texts),
        *make_edge_case_rows(),
        (None, near_duplicates[0]),
    ]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    """Return each row with its class ID, link count and cluster label by comparing all pairs."""
    shingle_sets, link_counts, labels = (
        [shingles(text) for _, text in rows],
        Counter(),
        list(range(len(rows))),
    )
    for a, b in combinations(range(len(rows)), 2):
        if (rows[a][1] or "") == (rows[b][1] or "") or jaccard(
            shingle_sets[a], shingle_sets[b]
        ) >= 0.8:
            link_counts.update((a, b))
            labels = [labels[a] if label == labels[b] else label for label in labels]

    def get_min_doc_id(label: int) -> int | None:
        ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        return min(ids, default=None)

    return [
        (*row, get_min_doc_id(labels[i]), link_counts[i], labels[i])
        for i, row in enumerate(rows)
    ]


def test_clusters_and_link_counts_match_brute_force(
    spark, either_plan, set_conf, rows, expected
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    result_df = cluster_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows)), block_texts=16
    )
    actual = result_df.select("doc_id", "text", "class_id", "n_links").collect()
    assert_same_rows(actual, [row[:4] for row in expected])
    assert_extra_columns_preserved(result_df, "class_id")


def test_returns_each_similar_pair_of_distinct_texts_once(spark, rows):
    id_by_text = {
        text: doc_id for doc_id, text in sorted(r for r in rows if r[0] and r[1])[::-1]
    }
    shingle_sets = {doc_id: shingles(text) for text, doc_id in id_by_text.items()}
    pairs = [
        (a, b, jaccard(shingle_sets[a], shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    ]
    docs_df = make_documents(
        spark, [(doc_id, text) for text, doc_id in id_by_text.items()] * 2
    )
    assert any(similarity == 0.8 for _, _, similarity in pairs)
    assert_same_rows(
        find_similar_pairs(docs_df).collect(),
        [pair for pair in pairs if pair[2] >= 0.8],
    )


def test_keeps_one_row_per_cluster(spark, rows, expected):
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    class_ids = {label: (class_id,) for _, _, class_id, _, label in expected}
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id").collect(), class_ids.values())


def test_finds_links_across_distant_blocks_of_skewed_bucket(spark):
    # The shared passage hashes dissimilar texts into the same buckets as its near-duplicates.
    passage = prose(1, 140)
    near_duplicates = [f"{passage} end{i}" for i in range(30)]
    # Each outlier connects to the main cluster only through the bridge document it extends.
    bridges = [f"{passage} {prose(seed, 20)}" for seed in range(100, 112)]
    outliers = [
        f"{bridge} {prose(seed, 25)}" for seed, bridge in enumerate(bridges, 200)
    ]
    dissimilar = [f"{passage} {prose(seed, 50)}" for seed in range(300, 340)]
    texts = [
        *dissimilar,
        *near_duplicates,
        *bridges,
        *outliers,
        *(f"{text} twin" for text in dissimilar),
    ]
    deduped_df = drop_near_duplicates(
        make_documents(spark, enumerate(texts)), block_texts=4
    )
    assert collect_column(deduped_df, "doc_id", "doc_id") == list(
        range(len(dissimilar) + 1)
    )


def test_shuffle_size_is_linear_in_near_duplicate_count(spark):
    num_docs, scheme = 600, MinHashScheme()
    docs_df = make_documents(
        spark, [(i, f"{prose(1, 100)} end{i}") for i in range(num_docs)]
    )
    with stages_during(spark) as stages:
        deduped_df = drop_near_duplicates(docs_df, scheme, block_texts=10)
    assert collect_column(deduped_df, "doc_id", "doc_id") == [0]
    # Comparing all block pairs would replicate each text about 60 times per band.
    assert max(stage.shuffled for stage in stages) <= 3 * num_docs * scheme.bands


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_signature_matches_are_consistent_with_independent_hashes():
    scheme = MinHashScheme()
    texts = [
        " ".join(prose(seed, 104).split()[:n]) for seed in range(600) for n in (84, 104)
    ]
    signatures = scheme.sign(*scheme.shingles(pa.array(texts)))
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(0.8 * scheme.hashes, abs=1)
    assert matches.var() == pytest.approx(0.8 * 0.2 * scheme.hashes, rel=0.2)


def test_pruning_threshold_matches_posterior_tolerance():
    similarity = np.linspace(0, 1, 200_001)

    def compute_posterior(num_matches: int, num_compared: int) -> float:
        density = similarity**num_matches * (1 - similarity) ** (
            num_compared - num_matches
        )
        return density[similarity >= 0.8].sum() / density.sum()

    for num_compared, min_matches in MinHashScheme().least_matches().items():
        assert (
            compute_posterior(min_matches - 1, num_compared)
            < 1e-8
            <= compute_posterior(min_matches, num_compared)
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs():
    scheme = MinHashScheme()
    words = prose(7, 304).split()
    texts = pa.array([" ".join(words[:n]) for n in (304, 244, 120, 30)])
    signatures = scheme.sign(*scheme.shingles(texts))
    assert scheme.prune(signatures, np.zeros(3, int), np.arange(1, 4))[1].tolist() == [
        1
    ]
