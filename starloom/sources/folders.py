"""Directory access on the file system Spark is configured for (HDFS, object store or local)."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(location))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._files.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the full path of ``name`` inside this directory."""
        return f"{self.location}/{name}"

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        matches = self._files.globStatus(self._hadoop_path(self.path(pattern))) or ()
        return [
            match.getPath().toString().removeprefix(self.path("")) for match in matches
        ]

    def holds(self, name: str) -> bool:
        """Return whether a file or directory called ``name`` exists."""
        return self._files.exists(self._hadoop_path(self.path(name)))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists.

        Concurrent calls are mutually exclusive only on file systems where rename does not
        overwrite, such as HDFS.
        """
        target_path = self._hadoop_path(self.path(name))
        temp_path = self._hadoop_path(self.path(f"{name}.{uuid4().hex}.partial"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.path(name))
