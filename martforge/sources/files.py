"""File system utilities for any storage Spark supports (HDFS, object stores, local disk)."""

import uuid
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def glob(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths matching a glob pattern, sorted by name."""
    file_system, path = resolve_path(spark, pattern)
    for status in file_system.globStatus(path) or []:
        yield status.getPath().toString()


def numbered_path(folder: str, number: int) -> str:
    """Return the path of a numbered JSON file. Files are numbered consecutively from 1."""
    return f"{folder}/{number:010d}.json"


def find_last_file_number(spark: SparkSession, folder: str) -> int:
    """Return the highest existing file number, or 0. Binary search avoids a directory listing."""
    file_system, _ = resolve_path(spark, folder)
    to_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path

    def is_missing(number: int) -> bool:
        return not file_system.exists(to_hadoop_path(numbered_path(folder, number)))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or directory. Return False if the source is missing or the target exists."""
    file_system, src = resolve_path(spark, source)
    _, dst = resolve_path(spark, target)
    return (
        file_system.exists(src)
        and not file_system.exists(dst)
        and file_system.rename(src, dst)
    )


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI, which is unambiguous across nodes."""
    file_system, folder = resolve_path(spark, path)
    file_system.mkdirs(folder)
    return file_system.makeQualified(folder).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, source = resolve_path(spark, path)
    stream = file_system.open(source)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``text`` as UTF-8 using ``create_file_atomically``."""
    return create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> bool:
    """Create a small file atomically. Return False if the path already exists.

    Concurrent writes are detected only on file systems where rename fails if the target exists,
    such as HDFS. On other storage, both writers may succeed.
    """
    file_system, target = resolve_path(spark, path)
    _, temp_path = resolve_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    return not file_system.exists(target) and file_system.rename(temp_path, target)
