"""File utilities backed by the Hadoop FileSystem that Spark resolves for the path."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the session. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not share the session's defaults."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString().rstrip("/")

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or in ``subdir``."""
        return sorted(status.getPath().getName() for status in self._list(subdir))

    def folders(self, subdir: str = "") -> list[str]:
        """Like :meth:`names`, but return only directories."""
        return sorted(
            s.getPath().getName() for s in self._list(subdir) if s.isDirectory()
        )

    def modified(self, subdir: str = "") -> dict[str, int]:
        """Return each entry's modification time as reported by the file system, in milliseconds."""
        return {
            s.getPath().getName(): s.getModificationTime() for s in self._list(subdir)
        }

    def parquet_sizes(self, subdir: str = "") -> list[int]:
        """Return the Parquet file sizes in bytes."""
        return [
            s.getLen()
            for s in self._list(subdir)
            if s.getPath().getName().endswith(".parquet")
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make(self, name: str) -> None:
        """Create a subdirectory."""
        self._fs.mkdirs(self._at(name))

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(old_name), target):
            raise FileExistsError(self / new_name)

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers must only pass names they created in this run."""
        if not name.strip("/"):
            raise ValueError("only an entry below the folder can be removed")
        self._fs.delete(self._at(name), True)

    def _list(self, subdir: str) -> list:
        path = self._at(subdir)
        return list(self._fs.listStatus(path)) if self._fs.exists(path) else []

    def _at(self, name: str):
        return self._hadoop_path(self / name)
