"""File system helpers for any storage supported by the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from typing import Any
from urllib.parse import urlencode, urlsplit

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that must not already exist, and return its URI from :func:`to_arrow_uri`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    fs.mkdirs(hadoop_path)
    return to_arrow_uri(spark, qualify_path(spark, path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including the scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_arrow_uri(spark: SparkSession, uri: str) -> str:
    """Convert a qualified URI so that tasks can open it with ``pyarrow.fs``, which does not support ``s3a``.

    The session's endpoint and region for the bucket are included. Credentials are not: tasks get
    them from their environment or the instance's IAM role.
    """
    parts = urlsplit(uri)
    if parts.scheme != "s3a":
        return uri
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def get_s3a_setting(name: str) -> str:
        return (
            hadoop_conf.get(f"fs.s3a.bucket.{parts.netloc}.{name}")
            or hadoop_conf.get(f"fs.s3a.{name}")
            or ""
        )

    protocol, _, host = get_s3a_setting("endpoint").rpartition("://")
    options = {
        "scheme": protocol,
        "endpoint_override": host,
        "region": get_s3a_setting("endpoint.region"),
    }
    query = urlencode({name: value for name, value in options.items() if value})
    return parts._replace(scheme="s3", query=query).geturl()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def remove_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only on uniquely named paths the caller just created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file to ``target``, which must not exist, creating parent folders as needed."""
    fs, source_path = _get_fs_and_path(spark, path)
    target_path = _get_fs_and_path(spark, target)[1]
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {path} to {target}")


def write_lines(spark: SparkSession, path: str, lines: Sequence[str]) -> None:
    """Write a small list of lines to a new text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write("\n".join(lines).encode())


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Read the lines of a text file written by :func:`write_lines`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode().splitlines()
