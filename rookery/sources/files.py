"""File utilities for any Hadoop file system available to the session (HDFS, S3, local)."""

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI with a scheme, so it resolves the same way everywhere."""
    return resolve(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, target = resolve(spark, path)
    return file_system.exists(target)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    file_system, glob = resolve(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    ]


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last ``glob_paths`` match, if any, without fetching the others from the JVM."""
    file_system, glob = resolve(spark, pattern)
    statuses = file_system.globStatus(glob)
    return statuses[-1].getPath().toString() if statuses else None


def create_folder(spark: SparkSession, path: str) -> str:
    """Create an empty folder and return its path."""
    file_system, target = resolve(spark, path)
    file_system.mkdirs(target)
    return path


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, target = resolve(spark, path)
    stream = file_system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    file_system, target = resolve(spark, path)
    _, temp_path = resolve(
        spark, f"{target.getParent().toString()}/.pending-{uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        raise FileExistsError(f"{path} was written by another job in the meantime")
