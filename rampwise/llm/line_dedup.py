"""Deduplicate lines shared by many documents, using an incremental index.

The hashes of all lines seen so far are stored in disjoint sorted runs. Each new batch is
anti-joined with the runs, and its unmatched hashes become a new run. Every other occurrence of a
line is logged as a duplicate. When a level has enough runs, they are compacted into one run on the
next level, so each batch is joined with only a logarithmic number of runs.

Runs are Spark tables bucketed and sorted by hash. The anti-joins are therefore sort-merge joins
that shuffle the batch but not the existing index.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    length,
    lit,
    percentile_approx,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from rampwise.functions.columns import get_unique_column_name
from rampwise.llm.columns import (
    WHITESPACE,
    bind_once,
    text_or_empty,
    with_struct_fields,
)
from rampwise.operators.joins import Lookup, join_on
from rampwise.sources.files import Location, OwnedFolder
from rampwise.sources.scratch import materialize, create_scratch_folder

# Two halves of a 128-bit hash; 64 bits would collide among the lines of a large corpus.
LINE_HASH_COLUMNS = ("hash_a", "hash_b")
# Composite key that distinguishes documents even when they share an ID.
DOCUMENT_KEY = ("doc_id", "text_hash")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def hash_lines(documents: DataFrame, min_length: int = 40) -> DataFrame:
    """Return a row of hashes for each line whose key has at least `min_length` code points.

    The key is the line with surrounding ASCII whitespace trimmed and A to Z lowercased.
    """
    lines = split(translate(text_or_empty(), _UPPER, _LOWER), "\n")
    hashes = (
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(LINE_HASH_COLUMNS)
    )
    return (
        documents.select(
            "doc_id", _text_hash().alias("text_hash"), lines.alias("lines")
        )
        .select(*DOCUMENT_KEY, posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("key", btrim("line", lit(WHITESPACE)))
        .filter(length("key") >= min_length)
        .select(*hashes, *DOCUMENT_KEY, "line_no")
    )


class LineIndex:
    """Sorted runs and a duplicate log in a shared folder that later jobs can reopen and extend.

    Each batch is committed by writing one small state file last, so a job that fails midway leaves
    the index unchanged. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        fan_in: int = 2,
    ):
        if fan_in < 2:
            raise ValueError("a compaction needs at least two runs")
        self._spark = spark
        self._folder = Location(spark, path)
        self._fan_in = fan_in
        self._written: dict[str, OwnedFolder] = {}
        state_files = (self._folder / "states").data_files()
        state = (
            json.loads(Location(spark, state_files[-1]).read_text())
            if state_files
            else {}
        )
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._buckets: int = state.get("buckets", buckets)
        self._id_type: str | None = state.get("id_type")
        self._logs: list[str] = state.get("logs", [])
        # Run names per level, starting with the newest and smallest level.
        self.levels: list[list[str]] = state.get("levels", [[]])

    def add(self, lines: DataFrame) -> None:
        """Compact full levels, then add a batch of `hash_lines` rows. The batch is read twice."""
        self._id_type = lines.schema["doc_id"].dataType.simpleString()
        self._compact()
        run = self._write_run(self.first_sightings(lines))
        log = self._new_folder("repeats")
        duplicates = join_on(
            lines, self._read_run(run), [*LINE_HASH_COLUMNS, "doc_id"], "anti"
        )
        duplicates.write.parquet(f"{log.path}/rows")
        self._commit(
            [[*self.levels[0], run], *self.levels[1:]], [*self._logs, log.name]
        )

    def first_sightings(self, lines: DataFrame) -> DataFrame:
        """Return the batch's hashes that are not yet indexed, each with its largest `doc_id`."""
        batch_hashes = lines.groupBy(*LINE_HASH_COLUMNS).agg(
            F.max("doc_id").alias("doc_id")
        )
        new_hashes = batch_hashes.repartition(self._buckets, *LINE_HASH_COLUMNS)
        for run in (run for runs in reversed(self.levels) for run in runs):
            new_hashes = new_hashes.join(
                self._read_run(run).hint("merge"), list(LINE_HASH_COLUMNS), "anti"
            )
        return new_hashes

    def repeats(self) -> DataFrame:
        """Return the rows of all batches, excluding the document where each line was first seen."""
        return self._spark.read.parquet(
            *(f"{self._folder.path}/{log}/rows" for log in self._logs)
        )

    def _compact(self) -> None:
        levels, promoted = [], []
        for runs in self.levels:
            runs, promoted = [*runs, *promoted], []
            if len(runs) >= self._fan_in:
                runs, promoted = [], [
                    self._write_run(
                        reduce(_merge_sorted_runs, map(self._read_run, runs))
                    )
                ]
            levels.append(runs)
        self.levels = [*levels, promoted] if promoted else levels

    def _commit(self, levels: list[list[str]], logs: list[str]) -> None:
        state = {
            "buckets": self._buckets,
            "id_type": self._id_type,
            "levels": levels,
            "logs": logs,
        }
        (self._folder / f"states/{len(logs):09d}.json").create_text(json.dumps(state))
        self.levels, self._logs = levels, logs
        for name in self._written.keys() - {
            *logs,
            *(run for runs in levels for run in runs),
        }:
            self._written.pop(name).remove()

    def _new_folder(self, kind: str) -> OwnedFolder:
        folder = OwnedFolder(self._spark, self._folder.path, kind)
        self._written[folder.name] = folder
        return folder

    def _write_run(self, hashes: DataFrame) -> str:
        run = self._new_folder("run").name
        with self._as_table(run) as table:
            hashes.select(*LINE_HASH_COLUMNS, "doc_id").write.insertInto(table)
        return run

    def _read_run(self, run: str) -> DataFrame:
        with self._as_table(run) as table:
            return self._spark.table(table)

    @contextmanager
    def _as_table(self, run: str) -> Iterator[str]:
        """Temporarily register a run as an external table.

        Spark reads bucketing metadata only from its catalog. Dropping the table keeps the files.
        """
        table = f"rampwise_{uuid4().hex}"
        keys = ", ".join(LINE_HASH_COLUMNS)
        self._spark.sql(
            f"""CREATE TABLE {table} (hash_a LONG, hash_b LONG, doc_id {self._id_type})
                USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self._buckets} BUCKETS
                LOCATION {{folder}}""",
            folder=(self._folder / run).qualified_path,
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def _merge_sorted_runs(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Sort-merge join two runs. Unlike a union, this gives each task the same bucket of both."""
    merged = older.join(
        newer.toDF(*LINE_HASH_COLUMNS, "newer_id").hint("merge"),
        list(LINE_HASH_COLUMNS),
        "full",
    )
    return merged.select(
        *LINE_HASH_COLUMNS, coalesce("doc_id", "newer_id").alias("doc_id")
    )


def remove_duplicate_lines(
    documents: DataFrame, duplicates: DataFrame, min_documents: int = 5
) -> DataFrame:
    """Add `n_lines`, `n_dropped` and `kept_text`, given the `LineIndex.repeats` of a corpus."""
    line_counts = (
        duplicates.groupBy(*LINE_HASH_COLUMNS, "doc_id")
        .count()
        .groupBy(*LINE_HASH_COLUMNS)
        .agg((count("*") + 1).alias("documents"), F.sum("count").alias("repeats"))
    )
    frequent_lines = Lookup.of(
        line_counts.filter(col("documents") >= min_documents),
        LINE_HASH_COLUMNS,
        "repeats",
    )
    lines_to_drop = (
        frequent_lines.attach(duplicates, "line", *LINE_HASH_COLUMNS, how="semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("line_no").alias("line_nos"), count("*").alias("repeats"))
    )
    temp_col = get_unique_column_name(documents, "loss")
    drop_indices = coalesce(col(temp_col)["line_nos"], array().cast("array<int>"))

    def build_result(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
        return struct(
            size(lines).cast("long").alias("n_lines"),
            size(drop_indices).cast("long").alias("n_dropped"),
            concat_ws("\n", transform(keep_indices, lambda i: get(lines, i))).alias(
                "kept_text"
            ),
        )

    joined = Lookup.of(lines_to_drop, DOCUMENT_KEY, "repeats").attach(
        documents, temp_col, "doc_id", _text_hash()
    )
    return with_struct_fields(
        joined, bind_once(split(text_or_empty(), "\n"), build_result)
    ).drop(temp_col)


def dedup_lines(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Keep each line shared by at least `min_documents` only in the largest `doc_id` containing it.

    Texts are split on line feeds, and lines are compared by their `hash_lines` keys. Adds `n_lines`
    (before deduplication), `n_dropped` and `kept_text`. Documents are added to a new index in
    descending ID order; the number of `batches` does not affect the result.

    A null or empty text counts as one empty line and yields an empty `kept_text`. Rows that share
    an ID count as one document, but lines are removed from each row separately. Null is treated as
    a single ID that sorts lowest. Empty input returns no rows.
    """
    spark = documents.sparkSession
    lines = materialize(hash_lines(documents, min_length))
    quantiles = [batch / batches for batch in range(batches)]
    lower_bounds = lines.agg(percentile_approx("doc_id", quantiles)).first()[0] or []
    doc_id = col("doc_id")
    bound_filters = [
        doc_id.isNotNull() & (doc_id >= bound)
        for bound in sorted({*lower_bounds[1:]})[::-1]
    ]
    index = LineIndex(spark, create_scratch_folder(spark).path)
    for prev_filter, current_filter in pairwise(
        [lit(False), *bound_filters, lit(True)]
    ):
        index.add(lines.filter(current_filter & ~prev_filter))
    return remove_duplicate_lines(documents, index.repeats(), min_documents)


def _text_hash() -> Column:
    return xxhash64(text_or_empty())
