"""Folder operations and scratch storage on any file system accessible to Spark."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from settlebook.instants import now

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# File systems that support atomic create-if-absent.
ATOMIC_CREATE_SCHEMES = ("file", "hdfs", "webhdfs", "swebhdfs")


class Folder:
    """A folder that supports listing and creating entries, but not deleting existing ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return Folder(self.spark, self.path.rpartition("/")[0])

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        # Fetch paths as one string; a JVM call per path is slow for a year of daily partitions.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        _, *entries = listing.split(f"{fs.makeQualified(path).toString()}/")
        return sorted(entry[:-1] for entry in entries)

    def size_bytes(self) -> int:
        """Return the total size of all files in the folder and its subfolders."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        fs, path = self._open(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> Callable[[], None]:
        """Create a small file atomically. The file must not already exist.

        If concurrent writers race for the same name, exactly one succeeds and the others get
        FileExistsError. HDFS rejects a rename onto an existing file. A local rename overwrites, so
        a hard link is used there instead. Other stores offer neither guarantee; see
        `has_exclusive_create`. Returns a callback that deletes the created file.
        """
        fs, path = self._open(name)
        _, temp_path = self._open(f".{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            if fs.getUri().getScheme() == "file":
                os.link(
                    *(fs.makeQualified(p).toUri().getPath() for p in (temp_path, path))
                )
            elif fs.exists(path) or not fs.rename(temp_path, path):
                error_type = FileExistsError if fs.exists(path) else OSError
                raise error_type(f"cannot create {self.path}/{name}")
        finally:
            fs.delete(temp_path, False)
        return lambda: fs.delete(path, False)

    def create_text(self, name: str, text: str) -> Callable[[], None]:
        """Create a small text file; see `create_file`."""
        return self.create_file(name, text.encode())

    def has_exclusive_create(self) -> bool:
        """Return whether the file system supports atomic create-if-absent."""
        return self.uri().partition(":")[0] in ATOMIC_CREATE_SCHEMES

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def new_child(self, label: str) -> OwnedFolder:
        """Return a uniquely named subfolder without creating it yet."""
        return OwnedFolder(self, label)

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)

    def _open(self, name: str = "") -> tuple[Any, Any]:
        """Return the Hadoop FileSystem and Path for the folder or one of its entries."""
        path = self._java("org.apache.hadoop.fs.Path")(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Folder):
    """A uniquely named folder created by this run. The library never deletes any other folders."""

    def __init__(self, parent: Folder, label: str) -> None:
        name = f"{label}-{now():%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:12]}"
        super().__init__(parent.spark, f"{parent.path}/{name}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the folder or one of its entries."""
        fs, path = self._open(name)
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        fs, path = self._open()
        fs.mkdirs(path)
        fs.deleteOnExit(path)


_run_scratch_paths: dict[str, str] = {}
_scoped_scratch_folder: ContextVar[Folder | None] = ContextVar("scratch", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Return a new folder accessible to all executors, kept by default until application exit."""
    return (_scoped_scratch_folder.get() or _get_run_folder(spark)).new_child(label)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit, as long-running services require."""
    folder = create_scratch_folder(spark, "block")
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so joins broadcast the result if it is small and shuffle it otherwise.
    """
    path = create_scratch_folder(df.sparkSession, label).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_run_folder(spark: SparkSession) -> Folder:
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _run_scratch_paths:
        folder = Folder(spark, checkpoint_dir).new_child("settlebook")
        folder.remove_at_exit()
        _run_scratch_paths[checkpoint_dir] = folder.path
    return Folder(spark, _run_scratch_paths[checkpoint_dir])


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="settlebook-"))
    return sc.getCheckpointDir()
