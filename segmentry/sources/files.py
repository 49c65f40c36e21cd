"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def contains(self, name: str) -> bool:
        """Return whether the relative path exists under this directory."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file in this directory, keyed by name."""
        statuses = self._fs.listStatus(self._path)
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def read_text(self, name: str) -> str:
        """Read a small text file in this directory."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file in this directory. Fails if the file already exists."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file in this directory. Fails if the file already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_temporary(self) -> None:
        """Create this directory and mark it for deletion when the application exits.

        An existing directory is left unchanged and is not marked for deletion.
        """
        if not self._fs.exists(self._path):
            self._fs.mkdirs(self._path)
            self._fs.deleteOnExit(self._path)


def parquet_row_groups(spark: SparkSession, uri: str) -> list[tuple[int, int]]:
    """Read each row group's row count and uncompressed byte size from a Parquet file's footer."""
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(
        _java_class(spark, "java.net.URI")(uri)
    )
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    input_file_cls = _java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader_cls = _java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    reader = reader_cls.open(input_file_cls.fromPath(path, hadoop_conf))
    try:
        return [
            (group.getRowCount(), group.getTotalByteSize())
            for group in reader.getRowGroups()
        ]
    finally:
        reader.close()


def _java_class(spark: SparkSession, class_name: str):
    """Resolve a JVM class in one Py4J lookup, avoiding a classpath search for each package."""
    return getattr(spark._jvm, class_name)
