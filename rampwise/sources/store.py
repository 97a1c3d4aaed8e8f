"""A directory of named tables with atomic multi-table commits.

Each commit writes its data files to a new directory, then adds a small commit record listing the
current paths of every table or partition. Readers use the latest record. As a result, a job that
fails midway leaves the last committed snapshot readable, a table can be overwritten by a query that
reads from it, and overwriting an output deletes no files. A store supports only one writer at a
time.
"""

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from rampwise.operators.joins import join_on
from rampwise.sources.files import Location, OwnedFolder
from rampwise.sources.scratch import create_scratch_folder

NULL_PARTITION = "none"
# Compact a partition once appends have spread it across more than this many folders.
MAX_PARTITION_FOLDERS = 32

_WHOLE_TABLE = "*"


def list_partitions(rows: DataFrame, partition_col: str) -> list[str]:
    """Return the sorted, distinct partition labels of `rows` for a date or integer column."""
    return sorted(
        row[0]
        for row in rows.select(_partition_label(partition_col)).distinct().collect()
    )


def sum_by_partition(
    rows: DataFrame, partition_col: str, value_col: str
) -> dict[str, int]:
    """Return the sum of `value_col` for each partition label (see `list_partitions`)."""
    return dict(
        rows.groupBy(_partition_label(partition_col)).agg(F.sum(value_col)).collect()
    )


class Snapshot:
    """A view of the tables and progress markers in one commit record."""

    def __init__(self, spark: SparkSession, folder: Location, record: dict):
        self.spark = spark
        self.folder = folder
        self._record = record

    def __contains__(self, name: str) -> bool:
        return name in self._record["tables"]

    def names(self) -> list[str]:
        return sorted(self._record["tables"])

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker committed with the tables, such as the last applied batch ID."""
        return self._record["marks"].get(name, default)

    def partitions(self, name: str) -> list[str]:
        return sorted(self._folders(name))

    def paths(self, name: str, partitions: Collection[str] | None = None) -> list[str]:
        if name not in self:
            raise FileNotFoundError(f"{self.folder.path} holds no {name}")
        folders = self._folders(name)
        labels = folders if partitions is None else partitions
        return [
            f"{self.folder.path}/{path}"
            for label in labels
            for path in folders.get(label, [])
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table with its stored schema, scanning only `partitions` if given."""
        return self._load(name, self.paths(name, partitions))

    def read_or_empty(
        self, name: str, partitions: Collection[str], like: DataFrame
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of `like` if it is missing."""
        return self.read(name, partitions) if name in self else like.limit(0)

    def read_text(self, name: str) -> str:
        return Location(self.spark, self.paths(name)[0]).read_text()

    def _folders(self, name: str) -> dict[str, list[str]]:
        """Return the table's paths by partition, relative to the store root."""
        return self._record["tables"][name]["paths"] if name in self else {}

    def _load(self, name: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._record["tables"][name]["schema"])
        return self.spark.read.schema(schema).format("parquet").load(paths)


class Commit(Snapshot):
    """The staged state of an open commit. Different tables may be written concurrently."""

    def __init__(self, store: Snapshot, record: dict, commit_folder: OwnedFolder):
        super().__init__(store.spark, store.folder, record)
        self._files = commit_folder

    def set_mark(self, name: str, value: Any) -> None:
        self._record["marks"][name] = value

    def withdraw(self, name: str) -> None:
        """Drop a table from the commit record if it exists."""
        self._record["tables"].pop(name, None)

    def write(self, name: str, rows: DataFrame) -> None:
        """Overwrite an entire table."""
        self._describe(
            name, rows, {_WHOLE_TABLE: [self._save(name, rows.write.parquet)]}
        )

    def write_text(self, name: str, text: str) -> None:
        self.write_with(name, lambda path: Location(self.spark, path).create_text(text))

    def write_with(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Overwrite a non-table artifact, such as a model. `write_fn` receives a new path."""
        self._record["tables"][name] = {
            "paths": {_WHOLE_TABLE: [self._save(name, write_fn)]}
        }

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_col: str,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the given partitions (all by default) with `rows`; some may end up empty."""
        existing = self._folders(name)
        replaced = set(existing if partitions is None else partitions)
        partition_paths = {
            label: paths for label, paths in existing.items() if label not in replaced
        }

        # Rebalance to coalesce small partitions into few files and split large ones across tasks.
        label_col = f"for_{partition_col}"
        labelled_df = rows.withColumn(label_col, _partition_label(partition_col)).hint(
            "rebalance", label_col
        )
        output_path = self._save(name, labelled_df.write.partitionBy(label_col).parquet)
        for folder in (self.folder / output_path).folder_names():
            partition_paths.setdefault(folder.removeprefix(f"{label_col}="), []).append(
                f"{output_path}/{folder}"
            )
        self._describe(name, rows, partition_paths)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_col: str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Append rows to their partitions and return the new rows, read back from storage.

        For merge-on-read tables, pass the readers' merge function as `combine` so that compaction
        persists the merged result.
        """
        existing_paths = set(self.paths(name)) if name in self else set()
        self.replace_partitions(name, rows, partition_col, partitions=())
        appended_df = self._load(
            name, [path for path in self.paths(name) if path not in existing_paths]
        )
        partition_paths = self._folders(name).items()
        if to_compact := [
            label
            for label, paths in partition_paths
            if len(paths) > MAX_PARTITION_FOLDERS
        ]:
            self.replace_partitions(
                name, combine(self.read(name, to_compact)), partition_col, to_compact
            )
        return appended_df

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], partition_col: str
    ) -> None:
        """Upsert by `key`, which must determine the partition. Evaluates `rows` three times."""
        if name not in self:
            self.replace_partitions(name, rows, partition_col)
        elif affected_partitions := list_partitions(rows, partition_col):
            unchanged_df = join_on(
                self.read(name, affected_partitions), rows.select(*key), key, "anti"
            )
            self.replace_partitions(
                name, unchanged_df.unionByName(rows), partition_col, affected_partitions
            )

    def _save(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` with an unused path in this commit and return the store-relative path."""
        while (self._files / name).exists():
            name += "_again"
        write_fn(f"{self._files.path}/{name}")
        return f"{self._files.name}/{name}"

    def _describe(self, name: str, rows: DataFrame, paths: dict) -> None:
        schema = rows.schema.toNullable().jsonValue()
        self._record["tables"][name] = {"schema": schema, "paths": paths}


class Store(Snapshot):
    """A table store that sees the latest commit at the time it was opened, plus its own commits."""

    def __init__(self, spark: SparkSession, folder: str):
        record = {"number": 0, "tables": {}, "marks": {}}
        if record_paths := Location(spark, f"{folder}/_commits").data_files():
            record = json.loads(Location(spark, record_paths[-1]).read_text())
        super().__init__(spark, Location(spark, folder), record)
        # Maps each folder created by this instance to the last version that referenced it.
        self._last_needed: dict[OwnedFolder, int] = {}

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage writes and publish them atomically if the block exits without an error."""
        version = self._record["number"] + 1
        record = deepcopy(self._record) | {"number": version}
        commit_folder = OwnedFolder(
            self.spark, self.folder.path, f"commit-{version:06}"
        )
        try:
            yield Commit(self, record, commit_folder)
        except BaseException:
            commit_folder.remove()
            raise
        try:
            (self.folder / f"_commits/{version:012}.json").create_text(
                json.dumps(record)
            )
        except FileExistsError:
            commit_folder.remove()
            raise
        self._record = record
        current_folders = self._current_folders()
        referenced = [
            folder for folder in self._last_needed if folder.name in current_folders
        ]
        self._last_needed |= dict.fromkeys([*referenced, commit_folder], version)

    def superseded_folders(self) -> list[str]:
        """List unreferenced commit folders for a retention policy to delete while no job runs."""
        stale = set(self.folder.folder_names()) - self._current_folders()
        return sorted(
            f"{self.folder.path}/{name}" for name in stale if name.startswith("commit-")
        )

    def remove_own_superseded(self, kept_versions: int) -> None:
        """Delete folders created by this instance that no retained version references."""
        for folder, version in list(self._last_needed.items()):
            if version <= self._record["number"] - max(kept_versions, 1):
                folder.remove()
                del self._last_needed[folder]

    def _current_folders(self) -> set[str]:
        partition_paths = (
            paths for name in self.names() for paths in self._folders(name).values()
        )
        return {path.partition("/")[0] for paths in partition_paths for path in paths}


def open_store(spark: SparkSession, folder: str | None = None) -> Store:
    """Open the store in `folder`, or an empty temporary store in a scratch folder if omitted."""
    return Store(spark, folder or create_scratch_folder(spark).path)


def _partition_label(partition_col: str) -> Column:
    return coalesce(col(partition_col).cast("string"), lit(NULL_PARTITION))
