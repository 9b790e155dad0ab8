"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath
import uuid

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to, for use by other tools."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> int:
    """Return the modification time in epoch milliseconds.

    For a directory, this is when an entry was last added or removed.
    """
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def set_mtimes_in_part_order(spark: SparkSession, folder: str) -> list[int]:
    """Set ascending mtimes on newly written part files, by part number, and return their sizes."""
    # Part numbers are only padded to five digits, so a longer name means a higher number.
    names = sorted(list_names(spark, folder), key=len)
    sizes = []
    for mtime, name in enumerate(names, start=modified_at(spark, folder)):
        fs, hadoop_path = resolve_path(spark, f"{folder}/{name}")
        fs.setTimes(hadoop_path, mtime, -1)
        status = fs.getFileStatus(hadoop_path)
        if status.getModificationTime() != mtime:
            raise OSError(
                f"the file system of {folder} does not keep the times it is given"
            )
        sizes.append(status.getLen())
    return sizes


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark treats as hidden.

    The list is empty if the directory does not exist.
    """
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def last_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last name in sort order matching a glob, without fetching the other names."""
    fs, hadoop_path = resolve_path(spark, f"{folder}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only on directories the caller created in this run."""
    fs, hadoop_path = resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode("utf-8")
    finally:
        stream.close()
