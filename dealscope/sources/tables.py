"""Typed scans of the stored tables.

Every table is read with its declared schema (never inferred), so a job sees the same
types whatever wrote the files, and Catalyst can push filters and column pruning into
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dealscope.sources import schemas


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under a folder: ``<base>/<name>.parquet`` or ``<base>/<name>``."""
    single = os.path.join(base, f"{name}.parquet")
    if os.path.exists(single) or "://" in base:
        return single
    return os.path.join(base, name)


def stream_path(base: str, name: str) -> str:
    """Location to stream table ``name`` from: its folder, or a one-file glob when the
    table is a single Parquet file (the file stream source reads folders and globs)."""
    path = table_path(base, name)
    if path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


def read_table(spark: SparkSession, path: str | list[str], name: str) -> DataFrame:
    """Read files of table ``name`` with its declared schema.

    Columns that some files lack are filled for those rows with the column's default;
    values present in files, NULLs included, are returned unchanged.
    """
    schema = schemas.TABLES[name]
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.schema(schema).parquet(*paths)
    return df.select(*[f.name for f in schema.fields])


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Typed scan of table ``name`` stored under folder ``base``."""
    return read_table(spark, table_path(base, name), name)


def load_price_history(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The stored price history with its declared types and column defaults."""
    return read_table(spark, paths, "price_history")


class Tables:
    """Lazy accessors for the tables under one folder; each access is a fresh scan."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return load_table(self.spark, self.base, name)
        raise AttributeError(name)
