"""Direct file system access from executors, using the same storage configuration as Spark's readers and writers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from castline.sources import filesystem

# Maps Hadoop S3 config keys to the equivalent pyarrow options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


@dataclass(frozen=True)
class Location:
    """A Spark ``uri`` mapped to a pyarrow file system class (``kind``) and a ``path`` within that file system."""

    uri: str
    kind: str | None
    path: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> Location:
        return cls.from_settings(
            filesystem.qualify_path(spark, folder), spark._jsc.hadoopConfiguration().get
        )

    @classmethod
    def from_settings(cls, uri: str, get_conf: Callable[[str], str | None]) -> Location:
        """Build a location from a Hadoop config lookup. Unset options fall back to the executor's environment."""
        scheme, rest = uri.split(":", 1)
        authority, _, key = rest.removeprefix("//").partition("/")
        if scheme == "file":
            return cls(uri, "LocalFileSystem", rest)
        if scheme in ("s3", "s3a"):
            names = (*_S3_OPTIONS, "connection.ssl.enabled")
            conf = {
                name: get_conf(f"fs.s3a.bucket.{authority}.{name}")
                or get_conf(f"fs.s3a.{name}")
                for name in names
            }
            options = {
                option: conf[name] for name, option in _S3_OPTIONS.items() if conf[name]
            }
            transport = "http" if conf["connection.ssl.enabled"] == "false" else "https"
            return cls(
                uri,
                "S3FileSystem",
                f"{authority}/{key}",
                options | {"scheme": transport},
            )
        if scheme in ("abfs", "abfss", "wasb", "wasbs"):
            container, _, host = authority.partition("@")
            options = {
                "account_name": host.split(".")[0],
                "account_key": get_conf(f"fs.azure.account.key.{host}"),
            }
            return cls(uri, "AzureFileSystem", f"{container}/{key}", options)
        return cls(uri, None, key)

    def open(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return the pyarrow file system and the path within it."""
        if self.kind is None:
            return arrow_fs.FileSystem.from_uri(self.uri)
        return getattr(arrow_fs, self.kind)(**self.options), self.path.rstrip("/")


def require_reachable(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` through Hadoop and verify that an executor can see it. Jobs call this early to fail fast."""
    filesystem.make_dir(spark, folder)
    location = Location.of(spark, folder)

    def directory_exists(ids: pa.Array) -> pa.Array:
        fs, path = location.open()
        return pa.repeat(
            fs.get_file_info(path).type == arrow_fs.FileType.Directory, len(ids)
        )

    if (
        not spark.range(1, numPartitions=1)
        .select(arrow_udf(directory_exists, "boolean")("id"))
        .first()[0]
    ):
        raise OSError(f"Executors can't reach {location.uri}")
