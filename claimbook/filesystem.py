"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import json
import re
import sys
from typing import Any
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, last: int | None = None) -> list[str]:
    """List the sorted names of a directory's direct children, or return an empty list if it does not exist.

    If ``last`` is set, return only that many names from the end of the list.
    """
    hadoop_fs, glob_pattern = _resolve_hadoop_path(
        spark, re.sub(r"[\\*?[\]{}]", r"\\\g<0>", folder) + "/*"
    )
    # Unlike listStatus, globStatus returns sorted results, so only the requested names have to be fetched.
    statuses = hadoop_fs.globStatus(glob_pattern) or []
    return [
        statuses[index].getPath().getName()
        for index in range(len(statuses))[-(last or 0) :]
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if the file already exists."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write ``value`` to a small JSON file. Fails if the file already exists."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not hadoop_fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}")


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a result of :func:`qualify_path`.

    Unlike the other helpers in this module, this also works on executors.
    """
    return fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", qualified_path), safe=":/@")
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
