"""File system operations missing from the DataFrame API, for any storage that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder in a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._as_path(self.path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """List the names of the files and subfolders, non-recursively."""
        if not self._files.exists(self._folder):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._folder)
        ]

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._as_path(self._folder, name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._folder).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._as_path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._as_path(self._folder, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._as_path(self._folder, name)
        ):
            raise FileExistsError(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A folder created by this instance, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._folder):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._folder)

    def remove(self, name: str = "") -> None:
        """Recursively delete this folder, or only the subfolder `name` if given."""
        self._files.delete(
            self._as_path(self._folder, name) if name else self._folder, True
        )
