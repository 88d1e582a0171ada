"""Directory listing and small-file I/O through the same Hadoop file systems that Spark uses."""

from __future__ import annotations

import re
import time
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, as Spark resolves it."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, glob_path = _resolve_path(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = fs.globStatus(glob_path) or []
    return sorted(
        "/".join(match.getPath().toString().split("/")[-depth:]) for match in matches
    )


def _without_checksums(fs):
    """Bypass checksum sidecar files on the local file system; they go stale when another tool replaces a file."""
    return fs.getRawFileSystem() if fs.getScheme() == "file" else fs


def touch(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Create empty files under ``folder``."""
    fs = _without_checksums(_resolve_path(spark, folder)[0])
    path_class = _hadoop_class(spark, "Path")
    for name in names:
        fs.create(path_class(f"{folder}/{name}"), True).close()


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(_without_checksums(fs).open(hadoop_path)) as stream:
        return stream.readAllBytes().decode("utf-8")


def atomic_rename(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Atomically rename a file to ``target_path``, overwriting any existing file."""
    fs, target = _resolve_path(spark, target_path)
    rename_option = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    context = _hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(_hadoop_class(spark, "Path")(source_path), target, options)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically, so readers never see a partial write."""
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    with closing(_without_checksums(fs).create(hadoop_path, False)) as stream:
        stream.write(text.encode("utf-8"))
    atomic_rename(spark, temp_path, path)


class StagingDirectory:
    """Unique directory under ``parent`` that its creator can safely delete. Names sort by label, then creation time."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{label}-{time.time_ns()}-{uuid.uuid4().hex}"

    def discard(self) -> None:
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
