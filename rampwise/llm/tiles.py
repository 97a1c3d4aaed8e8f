"""Task-local pairwise comparison of the texts in one or two blocks of an LSH bucket.

Input rows are sorted by `TILE_KEY`, then by `block`. A tile compares block `low` with block
`high`, or with itself when the two are equal. Small tiles are batched together.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rampwise.llm.batches import (
    CHUNK_BYTES,
    as_list,
    concat_ranges,
    slice_by_weight,
    chunk_texts,
)
from rampwise.llm.minhash import MinHashScheme

TILE_KEY = ("bucket", "low", "high")
# The low bits of a bucket id encode its band index.
BAND_MASK = 0xFF
_PAIR_BATCH_SIZE = 1 << 15

Batches = Iterable[pa.RecordBatch]


def hopeful_members(scheme: MinHashScheme, batches: Batches) -> Batches:
    """Yield the rows that belong to a candidate pair after pruning, without their signatures."""
    for table in _rebatch_by_tile(batches, "signature"):
        is_candidate = np.zeros(len(table), bool)
        for left, right in _iter_candidate_pairs(scheme, table):
            is_candidate[left] = is_candidate[right] = True
        yield from table.drop_columns("signature").filter(is_candidate).to_batches()


def linked_pairs(scheme: MinHashScheme, batches: Batches) -> Batches:
    """Yield both `doc_id` values and the similarity of each verified pair."""
    for table in _rebatch_by_tile(batches, "text"):
        for left, right, similarity in _iter_verified_pairs(scheme, table):
            columns = [
                table["doc_id"].take(left),
                table["doc_id"].take(right),
                similarity,
            ]
            yield from pa.table(columns, ["a", "b", "similarity"]).to_batches()


def link_summaries(scheme: MinHashScheme, batches: Batches) -> Batches:
    """Yield each matched `node` with its neighbors' total `copies` and a local component `root`.

    The roots preserve the connectivity of the verified pairs using no more rows than the input.
    """
    for table in _rebatch_by_tile(batches, "text"):
        nodes, node_indices = np.unique(table["node"].to_numpy(), return_inverse=True)
        copies = table["copies"].to_numpy()
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for left, right, _ in _iter_verified_pairs(scheme, table):
            np.add.at(link_counts, node_indices[left], copies[right])
            np.add.at(link_counts, node_indices[right], copies[left])
            roots = _union_sets(roots, node_indices[left], node_indices[right])
        summary = pa.record_batch(
            [nodes, nodes[roots], link_counts], ["node", "root", "links"]
        )
        yield summary.filter(link_counts > 0)


def _rebatch_by_tile(batches: Batches, payload_col: str) -> Iterator[pa.Table]:
    """Rebatch rows into tables of complete tiles, bounded by the byte size of `payload_col`."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        bounds = _find_group_boundaries(table, TILE_KEY)
        sizes = pc.binary_length(table[payload_col]).to_numpy().astype(np.int64) + 256
        for group in slice_by_weight(
            np.add.reduceat(sizes, bounds[:-1])[:-1], CHUNK_BYTES
        ):
            yield table[bounds[group.start] : bounds[group.stop]]
        pending = table[bounds[-2] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_group_boundaries(table: pa.Table, keys: Iterable[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    key_changed = np.any([np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(table)]])


def _find_group_ends(table: pa.Table, keys: Iterable[str]) -> np.ndarray:
    bounds = _find_group_boundaries(table, keys)
    return np.repeat(bounds[1:], np.diff(bounds))


def _iter_candidate_pairs(
    scheme: MinHashScheme, table: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs that remain after pruning, sorted by left index.

    A pair that collides in several bands is assigned to the first, so it is emitted exactly once.
    """
    packed = b"".join(as_list(table["signature"].combine_chunks()))
    signatures = np.frombuffer(packed, "<u2").reshape(len(table), scheme.hashes)
    band_hashes = scheme.band_hashes(signatures)
    bucket_band = table["bucket"].to_numpy() & BAND_MASK
    is_self_join = table["low"].to_numpy() == table["high"].to_numpy()
    right_starts = np.where(
        is_self_join,
        np.arange(len(table)) + 1,
        _find_group_ends(table, [*TILE_KEY, "block"]),
    )
    pair_counts = _find_group_ends(table, TILE_KEY) - right_starts
    for group in slice_by_weight(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(group.start, group.stop), pair_counts[group])
        right = concat_ranges(right_starts[group], pair_counts[group])
        band_matches = band_hashes[left] == band_hashes[right]
        is_first_match = (
            band_matches.argmax(axis=1) == bucket_band[left]
        ) & band_matches.any(axis=1)
        if is_first_match.any():
            yield scheme.prune(signatures, left[is_first_match], right[is_first_match])


def _iter_verified_pairs(
    scheme: MinHashScheme, table: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield candidate pairs that meet the threshold, with their exact shingle Jaccard similarity."""
    _, first_rows, text_indices = np.unique(table["node"].to_numpy(), True, True)
    texts = table["text"].take(first_rows).combine_chunks()
    shingles, counts = zip(
        *(scheme.shingles(texts[chunk]) for chunk in chunk_texts(texts))
    )
    encoded = pa.array(np.concatenate(shingles)).dictionary_encode()
    shingle_sets = list(
        map(
            np.unique,
            np.split(encoded.indices.to_numpy(), np.cumsum(np.hstack(counts))),
        )
    )
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    in_left = np.zeros(len(encoded.dictionary), bool)

    for left, right in _iter_candidate_pairs(scheme, table):
        intersection_sizes = np.zeros(len(left), np.int64)
        for start, end in pairwise(
            np.flatnonzero(np.diff(left, prepend=-1, append=-1))
        ):
            left_shingles, right_text_indices = (
                shingle_sets[text_indices[left[start]]],
                text_indices[right[start:end]],
            )
            in_left[left_shingles] = True
            hits = in_left[
                np.concatenate(
                    [shingle_sets[idx] for idx in right_text_indices.tolist()]
                )
            ]
            starts = np.cumsum(sizes[right_text_indices]) - sizes[right_text_indices]
            intersection_sizes[start:end] = np.add.reduceat(
                hits, starts, dtype=np.int64
            )
            in_left[left_shingles] = False
        similarity = intersection_sizes / (
            sizes[text_indices[left]] + sizes[text_indices[right]] - intersection_sizes
        )
        is_similar = similarity >= scheme.threshold
        yield left[is_similar], right[is_similar], similarity[is_similar]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). `roots` maps each index to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
