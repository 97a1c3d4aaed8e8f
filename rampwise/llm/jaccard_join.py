"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one node with a MinHash signature.
2. Nodes whose signatures match on a band share an LSH bucket. A large bucket is split into
   blocks, and each pair of blocks is a tile, so no task holds more than two blocks.
3. Within a tile, signatures are compared a few hashes at a time. A pair is pruned once the
   posterior probability that it reaches the threshold falls below a tolerance.
4. Texts are fetched only for the remaining candidate nodes, whose pairs are verified exactly.

Pairs exist only inside tasks and are never shuffled. Buckets and candidate lists are not capped.
Counting the edges among n distinct but similar texts takes n * n comparisons, distributed over
their tiles. Finding only their cluster takes O(n) comparisons.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from rampwise.functions.columns import get_unique_column_name
from rampwise.llm import tiles
from rampwise.llm.batches import make_text_udf
from rampwise.llm.columns import fingerprint, text_or_empty, with_struct_fields
from rampwise.llm.minhash import MinHashScheme
from rampwise.operators.graphs import component_labels
from rampwise.operators.joins import Lookup
from rampwise.sources.scratch import keeps_only_its_result, materialize

DEFAULT_SCHEME = MinHashScheme()
# Approximate number of texts per block. A long text counts once per thousand shingles.
TEXTS_PER_BLOCK = 1_000

_SIGNATURE_TYPE = pa.struct([("shingles", pa.int64()), ("signature", pa.binary())])


def cluster_near_duplicates(
    documents: DataFrame,
    scheme: MinHashScheme = DEFAULT_SCHEME,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Add each document's edge count (`n_links`) and cluster ID (`class_id`).

    Two rows share an edge if their texts are equal or their similarity reaches the threshold. A
    cluster is a connected component of this graph, identified by its lowest `doc_id`.

    Null text is treated as empty. A text with no words matches only identical texts, and a text
    shorter than a shingle counts as a single shingle. IDs do not affect matching: duplicate rows
    match each other, and a cluster ID is null only if all IDs in the cluster are null. Empty input
    returns no rows.
    """
    temp_col = get_unique_column_name(documents, "class")
    cluster = col(temp_col)
    output_columns = {
        "class_id": coalesce(cluster["class_id"], "doc_id"),
        "n_links": coalesce(cluster["n_links"], lit(0)),
    }
    lookup = _build_cluster_lookup(documents, _find_all_edges, scheme, block_texts)
    return (
        lookup.attach(documents, temp_col, _text_key())
        .withColumns(output_columns)
        .drop(temp_col)
    )


def drop_near_duplicates(
    documents: DataFrame,
    scheme: MinHashScheme = DEFAULT_SCHEME,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one row per cluster, choosing one with the lowest `doc_id`.

    Clusters are defined as in `cluster_near_duplicates`. Edges are not counted, so most pairs in a
    large cluster are never compared.
    """
    temp_col = get_unique_column_name(documents, "class")
    cluster = col(temp_col)
    lookup = _build_cluster_lookup(documents, _find_spanning_edges, scheme, block_texts)
    representatives = (
        lookup.attach(documents, temp_col, _text_key(), how="inner")
        .filter(cluster["leads"] & cluster["class_id"].eqNullSafe(col("doc_id")))
        .withColumn(temp_col, cluster["text_key"])
        .dropDuplicates([temp_col])
    )
    return lookup.attach(documents, temp_col, _text_key(), how="anti").union(
        representatives.drop(temp_col)
    )


def find_similar_pairs(
    documents: DataFrame,
    scheme: MinHashScheme = DEFAULT_SCHEME,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return `left_id`, `right_id` and `similarity` once for each similar pair of distinct texts.

    Each text is identified by the lowest ID among the documents with that text.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = _deduplicate_texts(documents, scheme)
    tile_members = _replicate_to_tiles(_assign_lsh_buckets(texts, scheme, block_texts))
    candidates = _get_candidate_tiles(documents, texts, tile_members, scheme)
    pairs = _map_tiles(
        candidates,
        tiles.linked_pairs,
        scheme,
        f"a {id_type}, b {id_type}, similarity double",
    )
    return pairs.selectExpr(
        "IF(b < a, b, a) AS left_id", "IF(b < a, a, b) AS right_id", "similarity"
    )


def _text_key() -> Column:
    return fingerprint(text_or_empty())


def _deduplicate_texts(documents: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Materialize one row per distinct text, with its `node` ID, lowest `doc_id` and `copies`."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingles, counts = scheme.shingles(texts)
        signatures = pa.array(map(bytes, scheme.sign(shingles, counts)), pa.binary())
        return pa.StructArray.from_arrays(
            [pa.array(counts), signatures], type=_SIGNATURE_TYPE
        )

    with_signatures = with_struct_fields(
        documents.select("doc_id", "text"),
        make_text_udf(compute_signatures, _SIGNATURE_TYPE)("text"),
    )
    return materialize(
        with_signatures.groupBy(_text_key().alias("text_key"), "shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _assign_lsh_buckets(
    texts: DataFrame, scheme: MinHashScheme, block_texts: int
) -> DataFrame:
    """Return the members of multi-node buckets with `weight`, `block` and the `blocks` count."""
    band_bytes = 2 * scheme.band_rows
    band_hash = expr(
        f"xxhash64(substring(signature, band * {band_bytes} + 1, {band_bytes}))"
    )
    members = (
        texts.filter("shingles > 0")
        .withColumn("band", explode(sequence(lit(0), lit(scheme.bands - 1))))
        .select(
            (band_hash.bitwiseAND(~tiles.BAND_MASK) + col("band")).alias("bucket"),
            "node",
            ceil(col("shingles") / 1000).alias("weight"),
        )
    )
    bucket_sizes = members.groupBy("bucket").agg(
        count("*").alias("nodes"), ceil(F.sum("weight") / block_texts).alias("blocks")
    )
    return (
        Lookup.of(bucket_sizes.filter("nodes > 1"), ["bucket"], demand="nodes")
        .attach(members, "shared", "bucket", how="inner")
        .selectExpr(
            "bucket",
            "node",
            "weight",
            "pmod(xxhash64(node), shared.blocks) AS block",
            "shared.blocks",
        )
    )


def _replicate_to_tiles(
    members: DataFrame, first: str = "0", last: str = "blocks - 1"
) -> DataFrame:
    """Replicate each member to the tiles pairing its `block` with blocks `first` through `last`."""
    return (
        members.selectExpr(
            "bucket", "node", "block", f"explode(sequence({first}, {last})) other"
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other")
    )


def _map_tiles(
    members: DataFrame, func: Callable, scheme: MinHashScheme, output_schema
) -> DataFrame:
    partitioned = members.repartition(*tiles.TILE_KEY).sortWithinPartitions(
        *tiles.TILE_KEY, "block"
    )
    return partitioned.mapInArrow(partial(func, scheme), output_schema)


def _get_candidate_tiles(
    documents: DataFrame,
    texts: DataFrame,
    tile_members: DataFrame,
    scheme: MinHashScheme,
) -> DataFrame:
    """Return tile members still in a candidate pair after pruning, with signatures and texts."""
    with_signatures = tile_members.join(texts["node", "signature"], "node")
    member_schema = with_signatures.drop("signature").schema
    candidates = materialize(
        _map_tiles(with_signatures, tiles.hopeful_members, scheme, member_schema)
    )

    candidate_lookup = Lookup.of(
        texts.join(candidates, "node", "semi"), ["text_key"], demand="copies"
    )
    candidate_texts = (
        candidate_lookup.attach(
            documents.select("doc_id", "text"), "wanted", _text_key(), how="inner"
        )
        .filter("doc_id <=> wanted.doc_id")
        .select("wanted.node", "wanted.signature", "wanted.copies", "doc_id", "text")
        .dropDuplicates(["node"])
    )
    return candidates.join(candidate_texts, "node")


def _summarize_edges(
    documents: DataFrame,
    texts: DataFrame,
    tile_members: DataFrame,
    scheme: MinHashScheme,
) -> DataFrame:
    candidates = _get_candidate_tiles(documents, texts, tile_members, scheme)
    return materialize(
        _map_tiles(
            candidates, tiles.link_summaries, scheme, "node long, root long, links long"
        )
    )


def _compute_cluster_labels(summaries: DataFrame) -> DataFrame:
    return component_labels(
        summaries.filter("node != root").toDF("src", "dst", "links")
    )


def _find_all_edges(
    documents: DataFrame, texts: DataFrame, scheme: MinHashScheme, block_texts: int
) -> DataFrame:
    """Return edge summaries that count every edge once."""
    tile_members = _replicate_to_tiles(_assign_lsh_buckets(texts, scheme, block_texts))
    return _summarize_edges(documents, texts, tile_members, scheme)


def _find_spanning_edges(
    documents: DataFrame, texts: DataFrame, scheme: MinHashScheme, block_texts: int
) -> DataFrame:
    """Summarize enough edges to produce the same connected components as `_find_all_edges`.

    The first pass compares each block only with itself and its two neighbours. This fully covers
    two-block buckets and connects large groups of near-duplicates in bigger ones. A second pass
    over the bigger buckets compares all pairs except those within each bucket's largest cluster
    so far, since those edges cannot change the components.
    """
    members = _assign_lsh_buckets(texts, scheme, block_texts)
    adjacent_tiles = _replicate_to_tiles(
        members, "greatest(block - 1, 0)", "least(block + 1, blocks - 1)"
    )
    summaries = _summarize_edges(documents, texts, adjacent_tiles, scheme)
    large_bucket_members = members.filter("blocks > 2")
    if large_bucket_members.isEmpty():
        return summaries
    remaining_tiles = _replicate_to_tiles(
        _isolate_largest_cluster(
            large_bucket_members, _compute_cluster_labels(summaries), block_texts
        )
    )
    return summaries.union(_summarize_edges(documents, texts, remaining_tiles, scheme))


def _isolate_largest_cluster(
    members: DataFrame, labels: DataFrame, block_texts: int
) -> DataFrame:
    """Move each bucket's largest cluster to dedicated blocks, numbered after the `mixed` blocks.

    The mixed blocks hold all other nodes. For members of the largest cluster, `blocks` counts only
    the mixed blocks, so they form no tiles with each other. Single-cluster buckets are dropped.
    """
    labelled = materialize(
        members.join(labels, "node", "left").selectExpr(
            "bucket", "node", "weight", "coalesce(label, node) AS label"
        )
    )
    bucket_stats = (
        labelled.groupBy("bucket", "label")
        .agg(F.sum("weight").alias("weight"), count("*").alias("nodes"))
        .groupBy("bucket")
        .agg(
            max_by("label", struct("weight", "label")).alias("largest"),
            ceil(F.max("weight") / block_texts).alias("own"),
            ceil((F.sum("weight") - F.max("weight")) / block_texts).alias("mixed"),
            F.sum("nodes").alias("nodes"),
        )
    )
    return (
        Lookup.of(bucket_stats.filter("mixed > 0"), ["bucket"], demand="nodes")
        .attach(labelled, "sizes", "bucket", how="inner")
        .selectExpr(
            "*", "sizes.own", "sizes.mixed", "label = sizes.largest AS in_largest"
        )
        .withColumn("luck", xxhash64("node"))
        .selectExpr(
            "bucket",
            "node",
            "IF(in_largest, mixed + pmod(luck, own), pmod(luck, mixed)) AS block",
            "IF(in_largest, mixed, mixed + own) AS blocks",
        )
    )


def _build_cluster_lookup(
    documents: DataFrame, find_links: Callable, scheme: MinHashScheme, block_texts: int
) -> Lookup:
    clustered_texts = _cluster_texts(documents, find_links, scheme, block_texts)
    return Lookup.of(clustered_texts, ["text_key"], demand="copies")


@keeps_only_its_result
def _cluster_texts(
    documents: DataFrame, find_links: Callable, scheme: MinHashScheme, block_texts: int
) -> DataFrame:
    """Return the cluster ID and number of edges found for each text whose rows have edges.

    The `leads` column marks each cluster's representative text.
    """
    texts = _deduplicate_texts(documents, scheme)
    summaries = find_links(documents, texts, scheme, block_texts)
    labels = _compute_cluster_labels(summaries)
    edge_counts = (
        summaries.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(labels, "node")
    )
    matched_texts = materialize(
        texts.join(edge_counts, "node", "left")
        .selectExpr(
            "text_key",
            "doc_id",
            "copies",
            "coalesce(label, node) AS label",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    clusters = matched_texts.groupBy("label").agg(
        F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key")).alias(
            "leader"
        ),
        count("*").alias("texts"),
    )
    clustered_texts = Lookup.of(clusters, ["label"], demand="texts").attach(
        matched_texts, "class", "label"
    )
    return clustered_texts.selectExpr(
        "text_key",
        "copies",
        "n_links",
        "class.leader.doc_id AS class_id",
        "class.leader.text_key = text_key AS leads",
    )
