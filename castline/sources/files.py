"""Read and write whole files on the executors, as rows of ``path`` and ``body``."""

import errno
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from castline.functions.arrays import collect_in_order
from castline.functions.json_text import to_json_with_nulls
from castline.functions.uris import is_safe_relative_path
from castline.operators.sizing import measure, on_all_cores
from castline.operators.unions import union_all
from castline.sources import filesystem
from castline.sources.locations import Location
from castline.validation import require_columns, require_one_of

# 'files' is a directory of plain files; 'packed' is a Parquet table with one file per row.
FILE_FORMATS = ("files", "packed")

# Possible outcomes of a file write.
WRITTEN = "written"
KEPT = "kept"
UNUSABLE_PATH = "unusable_path"

# Errors caused by an overlong name or a name conflict between a file and a directory.
_PATH_ERRORS = (errno.ENAMETOOLONG, errno.ENOTDIR, errno.EISDIR, errno.EEXIST)


def _is_hidden(name: str) -> bool:
    """Return whether Spark skips a file or directory with this name when scanning."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _list_empty_files(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Return path and body for empty files, which Spark scans skip. Executors list directories breadth-first."""
    location = Location.of(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = location.open()
        for subpath in (
            subpath for batch in batches for subpath in batch["below"].to_pylist()
        ):
            path_info = fs.get_file_info(root + subpath)
            infos = (
                [path_info]
                if path_info.is_file
                else fs.get_file_info(arrow_fs.FileSelector(path_info.path, True))
            )
            candidates = (
                info
                for info in infos
                if not _is_hidden(info.base_name) and not info.size
            )
            if found := [
                info
                for info in candidates
                if not info.is_file or fnmatchcase(info.base_name, name_pattern)
            ]:
                paths = [info.path.removeprefix(root) for info in found]
                yield pa.record_batch(
                    {"below": paths, "is_file": [info.is_file for info in found]}
                )

    levels = []
    dirs_df = spark.range(1, numPartitions=1).select(lit("").alias("below"))
    while not levels or levels[-1].rows:
        levels.append(
            measure(dirs_df.mapInArrow(list_entries, "below string, is_file boolean"))
        )
        dirs_df = on_all_cores(levels[-1].frame.filter("NOT is_file"))
    files_df = union_all(level.frame for level in levels).filter("is_file")
    return files_df.select(
        concat(lit(location.uri.rstrip("/")), "below").alias("path"),
        lit("").alias("body"),
    )


def read_files(
    spark: SparkSession,
    location: str,
    name_pattern: str = "*",
    relative: bool = True,
    with_empty: bool = False,
) -> DataFrame:
    """Recursively read the UTF-8 files at ``location`` into path, written_at and body columns.

    Empty files are included only if ``with_empty`` is set. With ``relative``, paths are relative to ``location``,
    or just the file name if ``location`` is a single file. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    raw_df = spark.read.load(
        location, "binaryFile", recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    files_df = raw_df.selectExpr(
        "path",
        "modificationTime AS written_at",
        "make_valid_utf8(string(content)) AS body",
    )
    if with_empty:
        files_df = files_df.unionByName(
            _list_empty_files(spark, location, name_pattern), allowMissingColumns=True
        )
    if not relative:
        return files_df
    subpath = substr(
        "path", lit(len(filesystem.qualify_path(spark, location).rstrip("/")) + 2)
    )
    return files_df.withColumn(
        "path", when(subpath == "", substring_index("path", "/", -1)).otherwise(subpath)
    )


def load_files(
    spark: SparkSession,
    location: str,
    file_format: str,
    name_pattern: str = "*",
    with_empty: bool = False,
) -> DataFrame:
    """Load files in one of the ``FILE_FORMATS``. Packed tables retain extra columns and empty files."""
    require_one_of("file_format", file_format, FILE_FORMATS)
    if file_format == "files":
        return read_files(spark, location, name_pattern, with_empty=with_empty)
    packed_df = spark.read.parquet(location)
    require_columns(packed_df, ("path", "body"))
    return packed_df


def collect_json_array(element: Column, sort_cols: Sequence[str]) -> Column:
    """Aggregate a group's elements into a JSON array file body, ordered by ``sort_cols``."""
    elements = collect_in_order(to_json_with_nulls(element), *sort_cols)
    return concat(lit("[\n"), array_join(elements, ",\n"), lit("\n]\n"))


def _write_atomically(fs: arrow_fs.FileSystem, target: str, content: bytes) -> None:
    """Write to a hidden temp file and rename it, or write directly on object stores, where uploads are atomic."""
    needs_temp_file = fs.type_name in ("local", "hdfs")
    parent = posixpath.dirname(target)
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    if needs_temp_file:
        fs.create_dir(parent)
    with fs.open_output_stream(
        temp_path if needs_temp_file else target, compression=None
    ) as stream:
        stream.write(content)
    if needs_temp_file:
        fs.move(temp_path, target)


def _write_file(
    fs: arrow_fs.FileSystem, target: str, content: bytes, overwrite: bool
) -> str:
    try:
        target_info = fs.get_file_info(target)
        if target_info.type == arrow_fs.FileType.Directory:
            return UNUSABLE_PATH
        if target_info.is_file and not overwrite:
            return KEPT
        _write_atomically(fs, target, content)
    except OSError as error:
        if error.errno in _PATH_ERRORS:
            return UNUSABLE_PATH
        raise
    return WRITTEN


def _safe_path() -> Column:
    return when(is_safe_relative_path(col("path")), col("path"))


def with_existence(rows: DataFrame, folder: str) -> DataFrame:
    """Add an ``exists`` column indicating whether ``path`` is a file under ``folder``, without a directory listing."""
    location = Location.of(rows.sparkSession, folder)

    def check_exists(paths: pa.Array) -> pa.Array:
        fs, root = location.open()
        exists_flags = [
            bool(path) and fs.get_file_info(f"{root}/{path}").is_file
            for path in paths.to_pylist()
        ]
        return pa.array(exists_flags, pa.bool_())

    return rows.withColumn(
        "exists", arrow_udf(check_exists, "boolean").asNondeterministic()(_safe_path())
    )


def store_files(files_df: DataFrame, folder: str, overwrite: bool = True) -> DataFrame:
    """Lazily write each body to its path, returning the rows with an ``outcome`` column instead of ``body``.

    Files are written when the result is evaluated. Writes are atomic and task retries are idempotent. Paths must
    be unique. Invalid paths and paths that escape ``folder`` are reported as ``UNUSABLE_PATH``.
    """
    location = Location.of(files_df.sparkSession, folder)
    passthrough_schema = files_df.drop("body").schema

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = location.open()
        for batch in batches:
            outcomes = [
                (
                    _write_file(fs, f"{root}/{path}", body, overwrite)
                    if path
                    else UNUSABLE_PATH
                )
                for path, body in zip(
                    batch["_target"].to_pylist(), batch["body"].to_pylist()
                )
            ]
            yield batch.select(passthrough_schema.names).append_column(
                "outcome", pa.array(outcomes, pa.string())
            )

    payload_df = files_df.select(
        *passthrough_schema.names,
        _safe_path().alias("_target"),
        col("body").cast("binary"),
    )
    return payload_df.mapInArrow(
        write_batches,
        StructType([*passthrough_schema, StructField("outcome", StringType())]),
    )


def write_files(
    files_df: DataFrame, folder: str, overwrite: bool = True
) -> tuple[int, int]:
    """Write files eagerly and return the written and skipped counts. Raise ValueError if any path is unusable."""
    outcomes_df = store_files(files_df.select("path", "body"), folder, overwrite)
    counts = [count_if(col("outcome") == outcome) for outcome in (WRITTEN, KEPT)]
    min_unusable_path = F.min(
        when(col("outcome") == UNUSABLE_PATH, coalesce("path", lit("")))
    )
    written_count, skipped_count, unusable_path = outcomes_df.agg(
        *counts, min_unusable_path
    ).first()
    if unusable_path is not None:
        raise ValueError(f"Not a usable path below {folder}: {unusable_path!r}")
    return written_count, skipped_count
