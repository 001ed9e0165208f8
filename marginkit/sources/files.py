"""Lightweight metadata operations on any file system that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write to a temporary file and rename it, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path} was created by another writer")

    def remove(self) -> None:
        """Recursively delete a directory that the caller created in this run."""
        self._fs.delete(self._path, True)


class TemporaryFolder(Location):
    """A temporary directory created under `parent` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"{parent.rstrip('/')}/marginkit-{uuid4().hex}"
        super().__init__(spark, self.name)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._path)
