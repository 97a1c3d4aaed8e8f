"""Queries that run each operator with production settings on the tables in a data directory.

They return audit tables, with digests in place of the texts or files that the operators produce.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size

from rampwise.llm import quality_rules, token_records
from rampwise.llm.columns import text_or_empty
from rampwise.llm.decontamination import decontaminate
from rampwise.llm.jaccard_join import cluster_near_duplicates
from rampwise.llm.line_dedup import dedup_lines
from rampwise.llm.mixing import mix_sources, with_size_and_quality
from rampwise.llm.quality_classifier import fit_quality_model, with_statistics
from rampwise.llm.secret_scan import GENERIC_RULES, format_secret_spans, scan_secrets
from rampwise.llm.sharding import assign_shards, record_size
from rampwise.llm.style_tree import extract_main_text
from rampwise.llm.token_encoder import TokenEncoder
from rampwise.sources.scratch import materialize, create_scratch_folder
from rampwise.sources.tables import read_table, read_tables

NUM_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
GOOD_SCORE_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def find_near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of matches."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cluster_near_duplicates(documents).select("doc_id", "class_id", "n_links")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 contiguous shards of nearly equal byte size."""
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        materialize(sizes_df), NUM_SHARDS, ["doc_id", "text_crc32"]
    )
    return sharded_df.selectExpr(
        *sizes_df.columns, "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labels outside a 25% holdout set."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    features_df = materialize(with_statistics(documents).select("doc_id", "statistics"))
    model = fit_quality_model(features_df, labels.filter(~is_held_out))
    scored_df = features_df.select(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= GOOD_SCORE_THRESHOLD).cast("int")
    )


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the generic rule matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    secrets = col("secrets")

    def filter_by_kind(*kinds: str):
        return F.filter(secrets, lambda secret: secret["kind"].isin(*kinds))

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_secret_spans(filter_by_kind(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_secret_spans(secrets).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, with a digest of those items."""
    return decontaminate(
        *read_tables(spark, data_dir, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized source mix."""
    metrics_df = with_size_and_quality(read_table(spark, data_dir, "documents"))
    materialized_df = materialize(
        metrics_df.select("doc_id", "source", "size", "quality")
    )
    return mix_sources(materialized_df, SOURCE_WEIGHTS).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def audit_token_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token records, then read back and checksum each document's token IDs."""
    out_dir = out_dir or f"{create_scratch_folder(spark).path}/tokens"
    encoder = TokenEncoder(TOKENIZER_FILE, by_word=True)
    documents = read_table(spark, data_dir, "documents")
    token_records.write_records(documents, out_dir, encoder, END_OF_DOCUMENT_ID)
    index = token_records.read_index(spark, out_dir)
    return token_records.read_records(index, out_dir, packed=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def shared_line_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines deduplication drops per document, with a digest of the remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the cutoffs for its language."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    texts_df = documents.select("doc_id", "lang", "text")
    metrics_df = materialize(quality_rules.with_text_metrics(texts_df).drop("text"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = quality_rules.apply_rules(
        metrics_df, quality_rules.calibrate(metrics_df, labels)
    )
    return evaluated_df.select("doc_id", *metric_cols, "base_failed", "kept")
