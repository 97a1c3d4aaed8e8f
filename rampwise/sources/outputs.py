"""Publish outputs for downstream consumers at paths that are stable across runs.

A table is a directory ``<name>`` containing ``part-00000.csv``, ``part-00001.csv`` and so on; a
text output is a single file ``<name>``. A release is fully staged in the scratch directory before
any published file is replaced, so a job that fails during staging leaves the outputs unchanged.
Published files are never deleted: part files that the new version does not need are truncated.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rampwise.sources.files import Location, OwnedFolder
from rampwise.sources.scratch import create_scratch_folder

# Lists completed outputs with their formats and schemas. Spark skips files prefixed with "_".
MANIFEST = "_outputs.json"

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's default timestamp format would truncate microseconds to milliseconds.
CSV_WRITE_OPTIONS = _CSV_DIALECT | {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# With a null sentinel absent from the data, empty fields read as null and "" as an empty string.
_CSV_READ_OPTIONS = _CSV_DIALECT | {"multiLine": True, "nullValue": "\uffff"}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": CSV_WRITE_OPTIONS,
    "json": {"ignoreNullFields": False},
}
_READ_OPTIONS = {"parquet": {}, "csv": _CSV_READ_OPTIONS, "json": {}}


class OutputSet:
    """Read access to the outputs and progress markers recorded in a manifest."""

    def __init__(self, spark: SparkSession, folder: Location, manifest: dict):
        self.spark = spark
        self.folder = folder
        self.manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self.manifest["outputs"]

    def names(self) -> list[str]:
        return sorted(self.manifest["outputs"])

    def mark(self, name: str) -> Any:
        return self.manifest["marks"].get(name)

    def path(self, name: str) -> str:
        if name not in self:
            raise FileNotFoundError(f"{self.folder.path} holds no {name}")
        return f"{self.folder.path}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema recorded in the manifest."""
        path = self.path(name)
        entry = self.manifest["outputs"][name]
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        return (
            reader.options(**_READ_OPTIONS[entry["format"]])
            .format(entry["format"])
            .load(path)
        )

    def read_text(self, name: str) -> str:
        return Location(self.spark, self.path(name)).read_text()


class Release(OutputSet):
    """A pending version of the outputs. Different outputs can be written concurrently."""

    def __init__(self, outputs: OutputSet, staging: OwnedFolder):
        super().__init__(outputs.spark, outputs.folder, deepcopy(outputs.manifest))
        self.staging, self.changed = staging, set()

    def path(self, name: str) -> str:
        published_path = super().path(name)
        return f"{self.staging.path}/{name}" if name in self.changed else published_path

    def set_mark(self, name: str, value: Any) -> None:
        self.manifest["marks"][name] = value

    def write(self, name: str, rows: DataFrame, file_format: str = "parquet") -> None:
        writer = rows.write.options(**_WRITE_OPTIONS[file_format]).format(file_format)
        writer.save(f"{self.staging.path}/{name}")
        self._list(
            name,
            {"format": file_format, "schema": rows.schema.toNullable().jsonValue()},
        )

    def write_text(self, name: str, text: str) -> None:
        (self.staging / name).create_text(text)
        self._list(name, {"format": "text"})

    def withdraw(self, name: str) -> None:
        """Remove an output from the manifest, if present. Its files are truncated on publish."""
        if self.manifest["outputs"].pop(name, None):
            self.changed.add(name)

    def _list(self, name: str, entry: dict) -> None:
        self.manifest["outputs"][name] = entry
        self.changed.add(name)


class Outputs(OutputSet):
    """Published outputs in `folder` or a new scratch directory. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        location = Location(spark, folder) if folder else create_scratch_folder(spark)
        manifest = {"outputs": {}, "marks": {}}
        if (location / MANIFEST).exists():
            manifest = json.loads((location / MANIFEST).read_text())
        super().__init__(spark, location, manifest)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage writes and publish them all when the block exits without an error."""
        staging = self._staging_folder()
        try:
            yield (release := Release(self, staging))
            existing = self.manifest["outputs"]
            # Omit changed outputs from the manifest during replacement, in case the job fails.
            unchanged = {
                name: existing[name] for name in existing.keys() - release.changed
            }
            self._record(self.manifest | {"outputs": unchanged})
            for name, entry in (existing | release.manifest["outputs"]).items():
                if name in release.changed:
                    _replace_output(self.folder / name, staging / name, entry["format"])
            self._record(release.manifest)
        finally:
            staging.remove()

    def _staging_folder(self) -> OwnedFolder:
        """Create a staging directory on the same file system as the outputs, as renames require."""
        staging = create_scratch_folder(self.spark)
        if staging.file_system == self.folder.file_system:
            return staging
        staging.remove()
        return OwnedFolder(self.spark, self.folder.path, "_staging")

    def _record(self, manifest: dict) -> None:
        (self.folder / MANIFEST).replace_text(json.dumps(manifest))
        self.manifest = manifest


def _replace_output(output: Location, staged: Location, file_format: str) -> None:
    if file_format == "text":
        targets = [output]
    else:
        part_pattern = re.compile(rf".*/part-\d+\.{file_format}")
        existing_parts = list(filter(part_pattern.fullmatch, output.data_files()))
        num_parts = max(len(staged.data_files()), len(existing_parts))
        targets = [
            output / f"part-{index:05}.{file_format}" for index in range(num_parts)
        ]
    for target, staged_file in zip_longest(targets, staged.data_files()):
        if staged_file:
            target.replace_with(staged_file)
        else:
            target.replace_text("")
