"""Hadoop FileSystem helpers for listing, renaming and small text file I/O, using Spark's configuration."""

import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.runtime import new_scratch_path, write_and_reload


class Location:
    """A file or folder, given as a local path or as a URI such as ``hdfs://...``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._target = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._system = self._target.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not share Spark's default file system."""
        return self._system.makeQualified(self._target).toUri().toASCIIString()

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, unescaped as Spark expects."""
        return self._system.makeQualified(self._target).toString()

    def exists(self) -> bool:
        return self._system.exists(self._target)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._target).isDirectory()

    def create_folder(self) -> None:
        self._system.mkdirs(self._target)

    def children(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the folder is missing."""
        entries = self._system.listStatus(self._target) if self.exists() else []
        if not entries:
            return []
        # Fetch all paths as one "{path,path}" string, because one JVM call per entry is slow.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        names = f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
        return sorted(name for name in names if name.startswith(prefix))

    def rename_to(self, destination: "Location") -> None:
        """Rename this file or folder. The destination must not exist."""
        if destination.exists():
            raise FileExistsError(destination.path)
        if not self._system.rename(self._target, destination._target):
            raise OSError(f"could not rename {self.path} to {destination.path}")

    def write_text(self, text: str) -> None:
        """Write this file atomically via a temporary file. It must not already exist."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._target, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    def read_text(self) -> str:
        stream = self._system.open(self._target)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _java(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)


class ScratchFolder(Location):
    """A temporary folder created by the current run. This is the only place where the library deletes data.

    When used as a context manager, the folder is deleted on exit.
    """

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, new_scratch_path(spark, label))
        self.create_folder()

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *error: object) -> None:
        self._system.delete(self._target, True)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        return write_and_reload(df, f"{self.path}/{name}")

    def discard(self, path: str) -> None:
        """Recursively delete ``path``, which must be inside this scratch folder."""
        subfolder = Location(self.spark, path)
        if not subfolder.qualified_path.startswith(f"{self.qualified_path}/"):
            raise ValueError(f"{path} was not made by this run")
        self._system.delete(subfolder._target, True)
