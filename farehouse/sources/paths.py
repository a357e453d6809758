"""Path utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

from farehouse.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def generate_unique_name() -> str:
    return uuid4().hex[:16]


class StoragePath:
    """A minimal `pathlib`-style wrapper for a Hadoop path, using the session's file systems and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    def parent(self) -> StoragePath:
        return StoragePath(self._spark, self._path.getParent().toString())

    def absolute(self) -> StoragePath:
        return StoragePath(
            self._spark, self._files.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches_anything(self) -> bool:
        """Like `exists`, but supports glob patterns."""
        return bool(self._files.globStatus(self._path))

    def mkdir(self) -> StoragePath:
        self._files.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a text file. Raise FileExistsError instead of overwriting an existing file."""
        temp_path = self._path.suffix(f".{generate_unique_name()}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._files.delete(temp_path, False)
            raise FileExistsError(self._location)

    def new_folder(self, prefix: str) -> OwnedFolder:
        return OwnedFolder(self, prefix)


class OwnedFolder(StoragePath):
    """A uniquely named folder created by this run, and therefore the only kind of path that may be deleted."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}{generate_unique_name()}")

    def take_place_of(self, target: StoragePath) -> None:
        """Rename this folder to `target`. An existing target is kept as a sibling backup and restored on failure."""
        backup_path = target._path.suffix(f".replaced-{generate_unique_name()}")
        if target.exists() and not self._files.rename(target._path, backup_path):
            raise OSError(f"Could not set {target} aside")
        try:
            if not self._files.rename(self._path, target._path):
                raise OSError(f"Could not rename {self} to {target}")
        except BaseException:
            if self._files.exists(backup_path) and not target.exists():
                self._files.rename(backup_path, target._path)
            raise

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.mkdir()
        self._files.deleteOnExit(self._path)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data, configured by `spark.checkpoint.dir`.

    If no checkpoint folder is configured, local sessions use a temporary folder and all others raise ValueError.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="farehouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a folder on shared storage that is deleted when the Spark application exits."""
    folder = StoragePath(spark, get_checkpoint_root(spark)).new_folder("farehouse-")
    folder.remove_at_exit()
    return folder
