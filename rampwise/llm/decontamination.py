"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index per shard, and searches it for every
benchmark n-gram. Words are matched exactly, and the documents are never shuffled.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    expr,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from rampwise.functions.columns import get_unique_column_name
from rampwise.llm.batches import (
    CHUNK_BYTES,
    TokenizedTexts,
    concat_ranges,
    broadcast_object,
    split_words,
    make_text_udf,
)
from rampwise.llm.fm_index import FmIndex
from rampwise.session import get_max_broadcast_bytes
from rampwise.sources.scratch import materialize

# A word is a sequence of ASCII alphanumeric or non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD.match(chr(code)) else ord(" ") for code in range(256)
).lower()

# Index sentinels: 0 ends the shard and 1 ends each document, so matches cannot span documents.
_DOCUMENT_END, _FIRST_WORD = 1, 2

_SPAN = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_NO_SPANS = "CAST(array() AS ARRAY<STRUCT<first_word LONG, end_word LONG, start LONG, end LONG>>)"
_FINDINGS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN)),
        ("items", pa.list_(pa.string())),
        ("clean_text", pa.string()),
    ]
)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flag every word that is part of an n-gram match with a benchmark item.

    `benchmark` has `item_id` and `text` columns. An n-gram is `window` consecutive words of an
    item, or the whole item if shorter. ASCII punctuation, whitespace and case are ignored. Adds:

    ``n_words``, ``n_hit``, ``contaminated``
        The total word count, the matched word count, and whether any word matched.
    ``spans``
        The matched ranges: `first_word` and `end_word` in words, `start` and `end` in code points.
    ``items``
        The IDs of the matched benchmark items, as sorted strings.
    ``clean_text``
        The text with the spans removed.

    Rows are searched independently, regardless of ID. Null or empty text has no words and is left
    unchanged. Items without words match nothing, duplicate item IDs are reported once, and a null
    item ID becomes an empty string. An empty benchmark flags nothing; empty input returns no rows.

    The benchmark is broadcast in blocks based on its estimated size. If it needs multiple blocks,
    the documents are searched once per block and materialized between passes.
    """
    spark = documents.sparkSession
    findings_col = get_unique_column_name(documents, "findings")
    findings = col(findings_col)
    flagged_df = documents.withColumns(
        {"spans": expr(_NO_SPANS), "items": array().cast("array<string>")}
    )
    for block_idx, block in enumerate(_iter_benchmark_blocks(benchmark)):
        ngrams = broadcast_object(spark, _Windows.of(block, window))
        search_udf = make_text_udf(
            partial(_search_shard, ngrams), _FINDINGS, shard_bytes
        )
        input_df = materialize(flagged_df) if block_idx else flagged_df
        updated_cols = {
            "n_words": findings["n_words"],
            "spans": findings["spans"],
            "items": sort_array(array_union("items", findings["items"])),
            "clean_text": coalesce(findings["clean_text"], "text"),
        }
        flagged_df = (
            input_df.withColumn(findings_col, search_udf("text", "spans"))
            .withColumns(updated_cols)
            .drop(findings_col)
        )
    hit_count = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    return flagged_df.withColumns(
        {"n_hit": hit_count, "contaminated": size("spans") > 0}
    )


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    items_df = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "text"
    ).dropna()
    # A text's n-grams take about 4x its size in bytes.
    estimated_bytes = items_df.selectExpr(
        "sum(4L * octet_length(text) + octet_length(item_id) + 64)"
    ).first()[0]
    num_blocks = math.ceil(
        (estimated_bytes or 1)
        / max(get_max_broadcast_bytes(benchmark.sparkSession), 1 << 12)
    )
    for block_idx in range(num_blocks):
        in_block = pmod(xxhash64("item_id", "text"), num_blocks) == block_idx
        yield items_df.filter(in_block).distinct().toArrow()


@dataclass(frozen=True)
class _Windows:
    """A tokenized benchmark block with the start offset, length and item index of each n-gram."""

    item_ids: list[str]
    words: TokenizedTexts
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window: int) -> "_Windows":
        words = split_words(block["text"].combine_chunks(), _NORMALIZATION_TABLE)
        lengths = np.minimum(words.counts, window).astype(np.int32)
        ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_indices = np.repeat(np.arange(len(block), dtype=np.int32), ngram_counts)
        starts = concat_ranges(words.offsets[:-1], ngram_counts)
        return cls(
            block["item_id"].to_pylist(),
            words,
            starts,
            lengths[item_indices],
            item_indices,
        )


def _search_shard(
    benchmark: Broadcast, texts: pa.Array, earlier_spans: pa.Array
) -> pa.Array:
    """Search one shard and merge the matches with spans from earlier benchmark blocks."""
    ngrams: _Windows = benchmark.value
    words = split_words(texts, _NORMALIZATION_TABLE)
    index = FmIndex(
        np.insert(words.codes + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END)
    )
    doc_starts = words.offsets[:-1] + np.arange(len(texts))

    # Skip n-grams with a word outside the shard's vocabulary, since they cannot match.
    benchmark_codes = (
        pc.index_in(words.vocabulary, ngrams.words.vocabulary).fill_null(-1).to_numpy()
    )
    code_to_symbol = np.zeros(len(ngrams.words.vocabulary), np.int64)
    code_to_symbol[benchmark_codes[benchmark_codes >= 0]] = (
        np.flatnonzero(benchmark_codes >= 0) + _FIRST_WORD
    )
    symbols = code_to_symbol[ngrams.words.codes]
    oov_prefix_sum = np.append(0, np.cumsum(symbols == 0))
    candidates = np.flatnonzero(
        oov_prefix_sum[ngrams.starts] == oov_prefix_sum[ngrams.starts + ngrams.lengths]
    )
    first_rows, end_rows = index.search(
        symbols, ngrams.starts[candidates], ngrams.lengths[candidates]
    )

    # Deduplicate matched n-grams so each is located once, even if several items contain it.
    is_match = first_rows < end_rows
    matches = np.column_stack([first_rows, end_rows, ngrams.lengths[candidates]])[
        is_match
    ]
    unique_ngrams, inverse_indices = np.unique(matches, axis=0, return_inverse=True)
    first_rows, end_rows, lengths = unique_ngrams.T
    starts = index.locate(first_rows, end_rows)
    ngram_indices = np.repeat(np.arange(len(unique_ngrams)), end_rows - first_rows)
    doc_indices = np.searchsorted(doc_starts, starts, "right") - 1

    items_by_ngram = [set() for _ in unique_ngrams]
    for ngram_idx, item_idx in zip(
        inverse_indices.tolist(), ngrams.items[candidates][is_match].tolist()
    ):
        items_by_ngram[ngram_idx].add(ngrams.item_ids[item_idx])
    items_by_doc = [set() for _ in range(len(texts))]
    for pair_key in np.unique(
        doc_indices * len(unique_ngrams) + ngram_indices
    ).tolist():
        doc_idx, ngram_idx = divmod(pair_key, len(unique_ngrams))
        items_by_doc[doc_idx] |= items_by_ngram[ngram_idx]

    flat_spans = earlier_spans.flatten()
    span_offsets = np.repeat(doc_starts, earlier_spans.value_lengths().to_numpy())
    merged_starts, merged_ends = _merge_intervals(
        np.append(starts, flat_spans.field("first_word").to_numpy() + span_offsets),
        np.append(
            starts + lengths[ngram_indices],
            flat_spans.field("end_word").to_numpy() + span_offsets,
        ),
    )
    spans_by_doc = [[] for _ in range(len(texts))]
    doc_indices = np.searchsorted(doc_starts, merged_starts, "right") - 1
    relative_spans = (
        np.column_stack([merged_starts, merged_ends]) - doc_starts[doc_indices, None]
    )
    for doc_idx, span in zip(doc_indices.tolist(), relative_spans.tolist()):
        spans_by_doc[doc_idx].append(span)

    findings = []
    for doc_idx, word_count in enumerate(words.counts.tolist()):
        word_spans = spans_by_doc[doc_idx]
        spans, clean_text = (
            _remove_word_spans(texts[doc_idx].as_py(), word_spans)
            if word_spans
            else ([], None)
        )
        findings.append((word_count, spans, list(items_by_doc[doc_idx]), clean_text))
    return pa.array(findings, _FINDINGS)


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = starts > np.append(-1, ends[:-1])
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def _remove_word_spans(
    text: str, word_spans: list[list[int]]
) -> tuple[list[tuple[int, ...]], str]:
    """Return the word spans with character offsets added, and the text with those spans removed."""
    word_offsets = [match.span() for match in _WORD.finditer(text)]
    spans = [
        (first, end, word_offsets[first][0], word_offsets[end - 1][1])
        for first, end in word_spans
    ]
    boundaries = [0, *(offset for span in spans for offset in span[2:]), len(text)]
    return spans, "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
