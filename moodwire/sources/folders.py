"""Basic directory operations on any file system Spark is configured to use."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._system.exists(self._to_path(self._path, name))

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Serialize the paths as "{path,path}" to fetch the whole listing in one JVM call.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        parent = self._system.makeQualified(self._path).toString()
        return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])

    def touch(self, name: str) -> None:
        """Create an empty marker file. This is atomic even on object stores."""
        self._system.create(self._to_path(self._path, name), False).close()

    def move_to(self, path: str) -> None:
        if not self._system.rename(self._path, self._to_path(path)):
            raise OSError(f"could not move {self.uri} to {path}")
