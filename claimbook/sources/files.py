"""Read files as rows of ``file_path``, ``landed_at`` and ``file_bytes``. Each file must be under 2 GB."""

import re
from datetime import UTC

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook import filesystem
from claimbook.errors import MissingInputError

# Files are packed into tasks of about TASK_BYTES, with FILE_OPEN_COST_BYTES added per file for opening it.
TASK_BYTES = 128 << 20
FILE_OPEN_COST_BYTES = 1 << 20

# Matches the staging directories where Spark writers keep uncommitted files.
_UNCOMMITTED_PATH_PATTERN = re.compile(r"/_temporary/[0-9]+/")


def scan_files(spark: SparkSession, root: str, extension: str) -> DataFrame:
    """Recursively scan ``root`` for files with the given extension (case-insensitive), regardless of name or size.

    Spark's file listing skips empty files and names starting with ``_`` or ``.``, so the listing uses Arrow,
    which also provides ``n_bytes``. Contents are read on the executors, and only if the query plan needs them.
    """
    root = filesystem.qualify_path(spark, root)
    arrow_fs, base_path = filesystem.resolve_arrow_path(root)
    root_info = arrow_fs.get_file_info(base_path)
    if root_info.type == fs.FileType.NotFound:
        raise MissingInputError(f"{root} does not exist")
    entries = (
        [root_info]
        if root_info.is_file
        else arrow_fs.get_file_info(fs.FileSelector(base_path, recursive=True))
    )
    matching_files = {
        relative_path: entry
        for entry in entries
        if entry.is_file and entry.path.lower().endswith(f".{extension.lower()}")
        if not _UNCOMMITTED_PATH_PATTERN.search(
            relative_path := entry.path.removeprefix(base_path)
        )
    }

    sizes = np.array([entry.size for entry in matching_files.values()], np.int64)
    costs = sizes + FILE_OPEN_COST_BYTES
    task_bytes = min(
        TASK_BYTES, costs.sum() // spark.sparkContext.defaultParallelism + 1
    )
    partitions, partition_ids = np.unique(
        (costs.cumsum() - costs) // task_bytes, return_inverse=True
    )
    mtimes = pa.array(
        [entry.mtime.astimezone(UTC) for entry in matching_files.values()],
        pa.timestamp("us", "UTC"),
    )
    paths = pa.array(matching_files.keys(), pa.string())
    listing = pa.table(
        {"below": paths, "landed_at": mtimes, "n_bytes": sizes, "task": partition_ids}
    )

    @F.arrow_udf("binary")
    def read_contents(relative_paths: pa.Array) -> pa.Array:
        def read_file(path: str) -> bytes:
            with arrow_fs.open_input_file(base_path + path) as file:
                return file.read()

        return pa.array(map(read_file, relative_paths.to_pylist()), pa.binary())

    partitioned_df = spark.createDataFrame(listing).repartitionById(
        max(len(partitions), 1), F.col("task").cast("int")
    )
    file_path = F.concat(F.lit(root), "below").alias("file_path")
    return partitioned_df.select(
        file_path, "landed_at", read_contents("below").alias("file_bytes"), "n_bytes"
    )


def scan_committed_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the data files that a Spark writer has committed to a directory."""
    files = spark.read.format("binaryFile").load(directory)
    return files.select("path", "modificationTime", "content").toDF(
        "file_path", "landed_at", "file_bytes"
    )


def fingerprint(files: DataFrame) -> str:
    """Return a fingerprint that changes when a file is added, removed or redelivered. Reads only metadata."""
    count, checksum = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("file_path", "landed_at"))
    ).first()
    return f"{count}:{checksum}"
