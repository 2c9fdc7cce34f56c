"""Versioned tables: a write never disturbs the version being read.

A table root holds one folder per version, named so that names sort by
write time. Spark writes ``_SUCCESS`` only when a write job commits, so a
version without it was interrupted and is ignored; the current version is
the newest complete one. Old versions stay readable throughout a write.
"""

from __future__ import annotations

import time
import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS = "_SUCCESS"
PREFIX = "version-"


def filesystem(root: str):
    """(pyarrow filesystem, path within it) for a local path or a URI."""
    return pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)


_fs = filesystem


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def list_versions(root: str) -> list[tuple[str, bool]]:
    """(version path, complete?) pairs under ``root``, oldest first."""
    fs, base = _fs(root)
    try:
        infos = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    except FileNotFoundError:
        return []
    out = []
    for info in sorted(infos, key=lambda i: i.base_name):
        if info.type == pafs.FileType.Directory and info.base_name.startswith(PREFIX):
            done = fs.get_file_info(f"{info.path}/{SUCCESS}").type == pafs.FileType.File
            out.append((f"{root.rstrip('/')}/{info.base_name}", done))
    return out


def current_version(root: str) -> str | None:
    """The newest complete version, or None if there is none."""
    complete = [p for p, done in list_versions(root) if done]
    return complete[-1] if complete else None


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of ``root`` and return its path.

    The version becomes current only when Spark commits the write job; a
    failed or stopped write leaves an incomplete folder readers skip.
    """
    path = new_version_path(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return path


def read_current(spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet") -> DataFrame | None:
    """The current version of ``root``, or None when no version is complete."""
    path = current_version(root)
    if path is None:
        return None
    return spark.read.schema(schema).format(fmt).load(path)


def is_complete(path: str) -> bool:
    """True when a Spark write to ``path`` committed (``_SUCCESS`` exists)."""
    fs, base = _fs(path)
    return fs.get_file_info(f"{base}/{SUCCESS}").type == pafs.FileType.File


def subfolders(path: str) -> list[str]:
    """Names of the folders in ``path``, in order; none if it doesn't exist."""
    fs, base = _fs(path)
    infos = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    return sorted(i.base_name for i in infos if i.type == pafs.FileType.Directory)
