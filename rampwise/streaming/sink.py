"""A streaming file source with an explicit schema, and an exactly-once sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rampwise.sources.scratch import materialize, scratch_scope
from rampwise.sources.store import Commit, Store

# Readers have this many batches to finish before the version they are reading is deleted.
RETAINED_VERSIONS = 10


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def start_sink(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Commit, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch in a single commit.

    The query triggers every `interval`; if omitted, it processes all available input and stops.
    Each commit records the batch ID, so a batch that Spark replays after a restart is skipped if
    it was already committed. The checkpoint is kept inside the store so the two stay in sync.
    """
    last_batch_key = f"{name}_batch"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Materialize even skipped batches; otherwise the streaming state is not saved.
            materialized_df = materialize(batch_df, store.spark)
            if batch_id > store.mark(last_batch_key, -1):
                with store.commit() as commit:
                    process_batch(commit, materialized_df)
                    commit.set_mark(last_batch_key, batch_id)
        store.remove_own_superseded(RETAINED_VERSIONS)

    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{store.folder.path}/_streams/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )
