"""Helpers for metadata files on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or folder exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths in a folder that match a glob pattern, relative to the folder."""
    fs, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    return [
        "/".join(status.getPath().toString().split("/")[-depth:])
        for status in fs.globStatus(path) or []
    ]


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a new file atomically. Raises ``FileExistsError`` if it already exists."""
    fs, path = _resolve_hadoop_path(spark, file)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(file)


def arrow_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI for a file or folder that PyArrow can resolve on any cluster node."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)


def create_folder(spark: SparkSession, folder: str, exist_ok: bool = False) -> None:
    """Create a folder. Raises ``FileExistsError`` if it already exists, unless ``exist_ok`` is set."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not exist_ok and fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)


class ManagedFolder:
    """A randomly named folder created by this run under ``parent``. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "mealmill"):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        create_folder(spark, self.path)
        self._fs, self._hadoop_path = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
