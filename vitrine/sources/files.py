"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A local or remote directory. Paths are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_class(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified root URI, independent of the working directory and the default file system."""
        return self._system.makeQualified(self._path_class(self.root)).toString()

    def _path(self, relative_path: str):
        return self._path_class(f"{self.root}/{relative_path}")

    def exists(self, relative_path: str) -> bool:
        return self._system.exists(self._path(relative_path))

    def names(self, relative_path: str, prefix: str) -> list[str]:
        """Return the sorted entry names in a subdirectory that start with `prefix`."""
        if not self.exists(relative_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(relative_path))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self, relative_path: str) -> str:
        stream = self._system.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` if it already exists."""
        target_path = self._path(relative_path)
        temp_path = self._path_class(target_path.getParent(), f".{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.root}/{relative_path}")
