"""Small-file I/O through the Hadoop FileSystem API, which supports any path Spark can read."""

import uuid

from pyspark.sql import SparkSession


class StorageFolder:
    """A directory on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_hadoop = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_hadoop(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._root).toString()

    def make(self) -> str:
        """Create the directory and return its path."""
        self._fs.mkdirs(self._root)
        return self.path

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, without loading the full listing into Python."""
        sorted_statuses = self._fs.globStatus(self._child(pattern))
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths matching a glob pattern, which may span several directory levels."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file, raising FileExistsError if the destination already exists."""
        if self.contains(new_name) or not self._fs.rename(
            self._child(old_name), self._child(new_name)
        ):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )

    def _child(self, name: str):
        return self._to_hadoop(f"{self.path}/{name}")


def get_single_file_stats(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a Parquet file's size in bytes and row group count, or None if `path` is not a file."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(hadoop_conf)
    if not fs.isFile(hadoop_path):
        return None
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        hadoop_conf, hadoop_path
    )
    try:
        return fs.getFileStatus(hadoop_path).getLen(), len(reader.getRowGroups())
    finally:
        reader.close()
