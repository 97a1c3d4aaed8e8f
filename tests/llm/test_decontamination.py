import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rampwise.llm.decontamination import decontaminate
from rampwise.llm.fm_index import FmIndex, build_suffix_array
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.sampled_from([1, 2, 3, 70_000]), min_size=1, max_size=200)


@settings(deadline=None)
@given(SEQUENCES)
def test_suffix_array_is_sorted(sequence):
    symbols = [*sequence * 2, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None)
@given(SEQUENCES, st.data())
def test_fm_index_locates_all_occurrences(sequence, data):
    phrase = data.draw(st.lists(st.sampled_from(sequence), min_size=1, max_size=5))
    index = FmIndex(np.array(sequence))
    positions = index.locate(
        *index.search(np.array(phrase), np.array([0]), np.array([len(phrase)]))
    )
    expected = [
        i for i in range(len(sequence)) if sequence[i : i + len(phrase)] == phrase
    ]
    assert sorted(positions.tolist()) == expected


def tokenize_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(text: str | None, items_by_ngram: dict) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for size in {len(ngram) for ngram in items_by_ngram}:
        for start in range(len(words) - size + 1):
            if words[start : start + size] in items_by_ngram:
                hit_positions.update(range(start, start + size))
                item_ids |= items_by_ngram[words[start : start + size]]
    return len(words), len(hit_positions), sorted(item_ids), bool(hit_positions)


@pytest.mark.parametrize("shard_bytes", [900, 1 << 21])
def test_overlap_matches_brute_force_search(spark, either_plan, shard_bytes):
    rng = random.Random(1)
    items = [(i, prose(i, 25)) for i in range(2, 14)]
    items += [
        (1, "ONE"),
        (20, "字字字\u00a0x\u2028y"),
        (21, prose(2, 25)),
        (21, prose(9008, 12)),
    ]
    items += [(None, "ka lo"), (22, None), (23, "?!"), (24, "a a a a a a a a a a a")]
    texts = ["a " * 30, "a " * 9, *prose(3, 10, line_words=5).split("\n")]
    for seed in range(100, 160):
        excerpts = [
            prose(rng.randrange(2, 14), 25).split()[rng.randrange(20) :] for _ in "ab"
        ]
        texts.append(
            f"{'-'.join(excerpts[0])} {prose(seed, seed % 3 * 20)} {' '.join(excerpts[1])}"
        )
    rows = [*enumerate(texts), *make_edge_case_rows()]

    items_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram.setdefault(words[start : start + 10], set()).add(
                str(item_id or "")
            )
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    result_df = decontaminate(
        docs_df, spark.createDataFrame(items, ITEMS_SCHEMA), shard_bytes=shard_bytes
    )
    actual = result_df.select(
        "doc_id", "n_words", "n_hit", "items", "contaminated"
    ).collect()
    assert_same_rows(
        actual,
        [(doc_id, *reference_overlap(text, items_by_ngram)) for doc_id, text in rows],
    )
    assert_extra_columns_preserved(result_df, "spans", "items", "n_words")


def test_merges_and_removes_contaminated_spans(spark):
    rows = [(1, "Né: a b, C d! keep b c d."), (2, "a b"), (3, None)]
    items_df = spark.createDataFrame([(7, "a b c d")], ITEMS_SCHEMA)
    result_df = decontaminate(make_documents(spark, rows), items_df, window=3).orderBy(
        "doc_id"
    )
    assert result_df.select("spans", "clean_text").collect() == [
        ([(1, 5, 4, 12), (6, 9, 19, 24)], "Né: ! keep ."),
        ([], "a b"),
        ([], None),
    ]


def test_handles_empty_inputs(spark):
    result_df = decontaminate(
        make_documents(spark, [(1, "a b"), (2, None)]),
        spark.createDataFrame([], ITEMS_SCHEMA),
    )
    assert sorted(result_df.select("n_words", "contaminated").collect()) == [
        (0, False),
        (2, False),
    ]
    assert decontaminate(
        make_documents(spark, []), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
