"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Path arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        root = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(root)
        self.location: str = self._root.toString().rstrip("/")

    def _path(self, path: str):
        return self._root.suffix(f"/{path}")

    def locate(self, path: str) -> str:
        """Return the fully qualified path, leaving an already qualified path unchanged."""
        return path if ":/" in path else f"{self.location}/{path}"

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._path(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{uuid4().hex}.unfinished")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(self.locate(path))


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)
