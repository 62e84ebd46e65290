"""Hadoop FileSystem wrapper for folders on local disk, HDFS or an object store."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """Lists a folder and manages small metadata files in it. All data I/O is left to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> "Folder":
        """Return this folder with a fully qualified path, which the catalog and jobs resolve alike."""
        file_system, path = self._locate()
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob; empty if the folder does not exist."""
        file_system, glob = (self / pattern)._locate()
        return sorted(
            entry.getPath().getName() for entry in file_system.globStatus(glob) or ()
        )

    def make(self) -> "Folder":
        """Create the folder if it does not exist."""
        file_system, path = self._locate()
        file_system.mkdirs(path)
        return self

    def write_note(self, name: str, text: str = "") -> None:
        """Create or overwrite a small text file, renaming a temporary file to avoid partial reads."""
        folder = self.qualified()
        file_system, temp_path = (folder / f".{name}.{uuid.uuid4().hex}")._locate()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_enum = self._hadoop("Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            temp_path.toUri(), file_system.getConf()
        )
        context.rename(temp_path, (folder / name)._locate()[1], rename_options)

    def read_note(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        file_system, path = (self / name)._locate()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def temporary_child(self, name: str) -> "Folder":
        """Create a new subfolder that is deleted when the application exits."""
        child = self / name
        file_system, path = child._locate()
        if file_system.exists(path):
            raise FileExistsError(child.path)
        child.make()
        file_system.deleteOnExit(path)
        return child

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _locate(self):
        path = self._hadoop("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
