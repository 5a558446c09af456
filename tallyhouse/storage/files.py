"""Folder listing and small metadata file I/O on any file system accessible to Spark."""

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder, identified by a path or URL that Spark's readers accept."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def make_folder(self) -> None:
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def absolute(self) -> "Location":
        """Return the fully qualified location, including its scheme, for use in a catalog."""
        file_system, path = self.resolve()
        return Location(self.spark, file_system.makeQualified(path).toString())

    def size_in_bytes(self) -> int:
        file_system, path = self.resolve()
        return file_system.getContentSummary(path).getLength()

    def glob(self, pattern: str) -> Iterator[str]:
        """Yield the paths matching ``pattern``, relative to this folder and in descending order."""
        file_system, path = (self / pattern).resolve()
        depth = pattern.count("/") + 1
        for status in reversed(file_system.globStatus(path) or []):
            yield "/".join(status.getPath().toString().split("/")[-depth:])

    def entry_count(self) -> int:
        file_system, path = self.resolve()
        return len(file_system.listStatus(path))

    def modified_millis(self) -> int:
        file_system, path = self.resolve()
        return file_system.getFileStatus(path).getModificationTime()

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder. Fails if ``target`` already exists."""
        file_system, path = self.resolve()
        if target.exists() or not file_system.rename(path, target.resolve()[1]):
            raise FileExistsError(target.path)

    def read_text(self) -> str:
        file_system, path = self.resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by writing and renaming a temporary file. Fails if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        file_system, path = temp_file.resolve()
        stream = file_system.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
