"""Basic file operations on any Hadoop-compatible file system (HDFS, object store or local disk)."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def child_names(self, directory: str) -> list[str]:
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def delete(self, path: str) -> None:
        self._files.delete(self._path(path), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to a path that does not exist yet."""
        self._files.mkdirs(self._path(target).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not create {target}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_empty(self, path: str) -> None:
        self._files.create(self._path(path), False).close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing to a temporary path and renaming it."""
        stream = self._files.create(self._path(f"{path}.pending"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{path}.pending", path)
