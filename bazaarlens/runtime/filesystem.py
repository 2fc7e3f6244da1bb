"""Hadoop FileSystem helpers that support local, HDFS and object-store paths."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(conf), hadoop_path


def join(base: str, *parts: str) -> str:
    """Join path components onto ``base``."""
    return "/".join([str(base).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.createNewFile(hadoop_path)


def check_safe_to_overwrite(
    spark: SparkSession, path: str, prefixes: Sequence[str] = ("part-",)
) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything but previous output of the same kind.

    Spark's overwrite mode clears the whole target, so a mistyped path could cause data loss.
    Previous output consists of entries starting with one of ``prefixes`` and Spark's marker files.
    """
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.lstrip(".").startswith((*prefixes, "_SUCCESS", "_temporary")):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an earlier output"
            )
