"""Directory operations missing from the DataFrame API, for any file system Spark supports."""

from pyspark.sql import SparkSession


class Folder:
    """A path on the session's Hadoop-compatible storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            child.getPath().getName() for child in self._files.listStatus(self._path)
        ]

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def rename(self, target: "Folder") -> None:
        """Rename the directory to `target`, which must not already exist."""
        if self._files.exists(target._path) or not self._files.rename(
            self._path, target._path
        ):
            raise OSError(f"could not rename {self._path} to {target._path}")
