"""Pipeline stages that turn raw documents into sharded training data.

Each stage takes the Spark session, the previous stage's output, and the directory of auxiliary
tables. All but the last preserve the input columns. Empty input produces empty output.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from rampwise.llm import quality_rules
from rampwise.llm.decontamination import decontaminate
from rampwise.llm.jaccard_join import drop_near_duplicates
from rampwise.llm.mixing import mix_sources, explode_epochs, with_size_and_quality
from rampwise.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from rampwise.llm.sharding import shard_documents
from rampwise.sources.scratch import materialize, create_scratch_folder, scratch_scope
from rampwise.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts, regardless of id."""
    metrics_df = materialize(
        quality_rules.with_text_metrics(_wrap_documents(docs, "lang")).drop("text")
    )
    thresholds = quality_rules.calibrate(
        metrics_df, read_table(spark, data_dir, "labels")
    )
    return _unwrap_documents(
        quality_rules.apply_rules(metrics_df, thresholds).filter("kept")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop entire rows that overlap the benchmark, since the answer is often near the match.

    Null and empty texts never match and are kept.
    """
    flagged_df = decontaminate(
        _wrap_documents(docs), read_table(spark, data_dir, "benchmark")
    )
    return _unwrap_documents(flagged_df.filter("NOT contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample rows to the source weights. Copies keep their id; rows without words are dropped."""
    mixed_df = mix_sources(
        with_size_and_quality(_wrap_documents(docs, "source")), SOURCE_WEIGHTS
    )
    return _unwrap_documents(explode_epochs(mixed_df))


def split_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or overwrite the `size`, `shard` and `slot` columns. Every row is assigned a slot."""
    return shard_documents(docs, NUM_SHARDS)


def run_stages(
    spark: SparkSession, stages: Iterable[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages in order on the `documents` table, materializing each output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for stage_idx, (name, stage) in enumerate(stages):
        path = f"{scratch_dir.path}/{stage_idx}-{name}"
        with scratch_scope(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _wrap_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs and nest the full row in a struct to avoid name collisions."""
    return docs.select("doc_id", "text", *extra_cols, struct("*").alias("document"))


def _unwrap_documents(df: DataFrame) -> DataFrame:
    return df.select("document.*")
