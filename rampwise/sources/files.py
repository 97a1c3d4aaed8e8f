"""Hadoop file system helpers for directory listings, marker files and small text files."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _base_name(path: str) -> str:
    return path.rpartition("/")[2]


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(self._hadoop)
        self.path = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def qualified_path(self) -> str:
        """The absolute path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The qualified path as a percent-encoded URI, for use with other libraries."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def file_system(self) -> str:
        return self._files.getUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has_data(self) -> bool:
        """Return whether this is a non-empty file or a directory that contains one."""
        return (
            self.exists() and self._files.getContentSummary(self._path).getLength() > 0
        )

    def data_files(self) -> list[str]:
        """List the files Spark would read from this file or directory path, sorted by name."""
        return self._list(folders=False)

    def folder_names(self) -> list[str]:
        return [_base_name(path) for path in self._list(folders=True)]

    def read_text(self) -> str:
        if not self.exists():
            raise FileNotFoundError(self.path)
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def create_text(self, text: str) -> None:
        """Atomically create a text file. Raise `FileExistsError` if the path already exists."""
        temp_file = self._draft(text)
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            self._files.delete(temp_file._path, False)
            raise FileExistsError(self.path)

    def replace_text(self, text: str) -> None:
        """Atomically create or overwrite this file with `text`."""
        self.replace_with(self._draft(text).path)

    def replace_with(self, source_path: str) -> None:
        """Replace this file by renaming a fully written file on the same file system."""
        source = Location(self._spark, source_path)._path
        self._files.mkdirs(self._path.getParent())
        if not self._files.isFile(self._path):
            if self.exists() or not self._files.rename(source, self._path):
                raise OSError(f"cannot write {self.path}")
            return
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_cls.getFileContext(
            self._files.getUri(), self._hadoop
        )
        file_context.rename(source, self._path, options)

    def _draft(self, text: str) -> "Location":
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.{uuid4().hex}.draft"
        )
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        return temp_file

    def _list(self, folders: bool) -> list[str]:
        entries = self._files.listStatus(self._path) if self.exists() else []
        paths = (
            entry.getPath().toString()
            for entry in entries
            if entry.isDirectory() == folders
        )
        return sorted(
            path for path in paths if not _base_name(path).startswith(("_", "."))
        )


class OwnedFolder(Location):
    """A uniquely named directory that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:12]}"
        super().__init__(spark, f"{parent}/{self.name}")
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
