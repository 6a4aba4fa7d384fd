"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop file systems, so a path may be any URI that Spark can write to.
"""

import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession


def plain_uri(encoded_uri: str) -> str:
    """Decode and normalize a URI reported by Spark so it can be passed back as a path."""
    parts = urlsplit(encoded_uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def input_files(df: DataFrame) -> list[str]:
    """Return the normalized URIs of a DataFrame's input files, in ascending order."""
    return sorted(map(plain_uri, df.inputFiles()))


class Folder:
    """A directory on shared storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return plain_uri(self._files.makeQualified(self._at("")).toUri().toString())

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of the paths matching a glob, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching basename in sort order, without fetching the others from the JVM."""
        statuses = self._files.globStatus(self._at(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically, so readers never see partial content."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or directory to its final path, which must not already exist."""
        if self.exists(name) or not self._files.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
