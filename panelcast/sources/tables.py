"""Read the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A pattern that only table ``name`` matches. A stream can follow it
    whether the table is one file or a folder of files."""
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema.

    The schema is given up front so the scan needs no inference pass and a
    projection reads only the columns it names.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
