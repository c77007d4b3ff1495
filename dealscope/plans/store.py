"""Stored tables as Parquet folders, for jobs that merge into a table.

Plain Parquet has no MERGE, so a table's state is its base files plus the folders jobs
wrote under a store root: a *snapshot* folder replaces everything before it, an *append*
folder adds rows. Folder names start with a nanosecond clock, so listing them in name
order gives the write order; a folder counts only once Spark's ``_SUCCESS`` marker
exists, so a failed write is never read. A snapshot is always written to a new folder,
never over a path being read. Listing goes through Hadoop's FileSystem, so the root can
be any storage the cluster mounts (the ``spark.checkpoint.dir`` folder by default).

Snapshots of the price history are split by month. An append reads only the months in which
its own rows lie, and finds the highest stored id without reading older files again.

Price rows that a stream appends keep their place in the order of responses. Where two have
the same key, reading leaves out the later one; the next snapshot is then free of it.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.operators.merges import first_arrivals
from dealscope.session import new_run_dir, work_dir
from dealscope.sources.schemas import TABLES
from dealscope.sources.tables import read_table, table_path

#: Part of the name of folders that a stream appended.
STREAMED = "-append-streamed-"
#: Part of the name of snapshots that are split by month.
MONTHLY = "-snapshot-monthly-"
#: Tables whose snapshots are split by month: the time column, and the order within a month.
SPLIT_BY_MONTH = {"price_history": ["ts", "game_id"]}


def _month(time: str) -> Column:
    return F.year(time) * 100 + F.month(time)


def staged(rows: DataFrame) -> DataFrame:
    """The same rows from a written table, so that later steps don't compute them again."""
    folder = new_run_dir(rows.sparkSession, "staged")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def list_children(spark: SparkSession, root: str) -> list[tuple[str, bool]]:
    """(name, finished) of each entry under ``root`` on any Hadoop file system; finished
    means a folder holding Spark's ``_SUCCESS`` marker. Empty when ``root`` is absent."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        child = status.getPath()
        done = status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS"))
        out.append((child.getName(), done))
    return out


class TableStore:
    """Reads the current state of stored tables and writes their next state."""

    def __init__(self, spark: SparkSession, base: str, root: str | None = None):
        self.spark = spark
        self.base = base
        self.root = root or os.path.join(work_dir(spark), "store", uuid.uuid4().hex)

    def _folders(self, name: str) -> list[str]:
        names = sorted(n for n, done in list_children(self.spark, os.path.join(self.root, name)) if done)
        return names

    def paths(self, name: str) -> list[str]:
        """Parquet locations making up the table's current state."""
        folders = self._folders(name)
        snaps = [i for i, n in enumerate(folders) if "-snapshot-" in n]
        if snaps:
            start = snaps[-1]
            chosen = folders[start:]
            return [os.path.join(self.root, name, n) for n in chosen]
        return [table_path(self.base, name)] + [os.path.join(self.root, name, n) for n in folders]

    def _scan(self, name: str, paths: list[str], near: DataFrame | None = None) -> DataFrame:
        """The rows stored at ``paths``; with ``near``, at least those of the months of its rows.

        Only the list of these months and the first and last time pass through the driver.
        """
        monthly = [p for p in paths if MONTHLY in os.path.basename(p)]
        rest = [p for p in paths if p not in monthly]
        split = T.StructType([*TABLES[name].fields, T.StructField("month", T.IntegerType())])
        parts = [self.spark.read.schema(split).parquet(p) for p in monthly]
        if rest:
            parts.append(read_table(self.spark, rest, name))
        if near is not None:
            time = SPLIT_BY_MONTH[name][0]
            months, first, last = near.agg(F.collect_set(_month(time)), F.min(time).cast("string"),
                                           F.max(time).cast("string")).first()
            parts = [p.filter(F.col("month").isin(months)) if "month" in p.columns else p for p in parts]
            bounds = F.col(time).between(*[F.lit(t).cast("timestamp_ntz") for t in (first, last)])
            parts = [p.filter(bounds) for p in parts]
        return reduce(DataFrame.unionByName, [p.select(*TABLES[name].names) for p in parts])

    def _read(self, name: str, paths: list[str], near: DataFrame | None = None) -> DataFrame:
        streamed = [p for p in paths if STREAMED in os.path.basename(p)]
        if not streamed:
            return self._scan(name, paths, near)
        rows = first_arrivals(self.spark.read.parquet(*streamed)).select(*TABLES[name].names)
        rest = [p for p in paths if p not in streamed]
        return self._scan(name, rest, near).unionByName(rows) if rest else rows

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """The table's current state.

        With ``near``, rows far from the times of its rows may be missing: of a table split by
        month, only the months in which ``near`` has rows are read.
        """
        return self._read(name, self.paths(name), near)

    def appended(self, name: str) -> DataFrame | None:
        """The rows added to the table since its last snapshot, None without any."""
        paths = [p for p in self.paths(name) if "-append-" in os.path.basename(p)]
        return self._read(name, paths) if paths else None

    def streamed_arrivals(self, name: str, near: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
        """The table without the rows that streams appended, and those with their arrival."""
        paths = self.paths(name)
        streamed = [p for p in paths if STREAMED in os.path.basename(p)]
        rest = self._scan(name, [p for p in paths if p not in streamed], near)
        return rest, self.spark.read.parquet(*streamed) if streamed else None

    def highest_id(self, name: str) -> int:
        """The highest ``id`` in the table, 0 if it is empty.

        Appended rows usually have the highest ids. Older files are then skipped by their
        statistics, as only higher ids are looked for there.
        """
        paths = self.paths(name)
        recent = [p for p in paths if "-append-" in os.path.basename(p)]
        highest = 0
        for group in (recent, [p for p in paths if p not in recent]):
            if group:
                found = self._scan(name, group).filter(F.col("id") > highest).agg(F.max("id")).first()[0]
                highest = found or highest
        return highest

    def append_streamed(self, name: str, df: DataFrame, arrival: list[str]) -> None:
        """Add rows that an earlier response may still replace."""
        self._write(name, df, STREAMED.strip("-"), arrival)

    def _write(self, name: str, df: DataFrame, kind: str, extra: Sequence[str] = (),
               split: Sequence[str] = ()) -> str:
        folder = os.path.join(self.root, name, f"{time.time_ns():020d}-{kind}-{uuid.uuid4().hex[:8]}")
        cols = [f.name for f in TABLES[name].fields]
        df.select(*cols, *extra, *split).write.mode("errorifexists").partitionBy(*split).parquet(folder)
        return folder

    def write_snapshot(self, name: str, df: DataFrame) -> DataFrame:
        """Write the table's next full state to a new folder; returns it read back."""
        if name in SPLIT_BY_MONTH:
            # Ranges cut large months into several files, and put small ones into one each.
            order = ["month", *SPLIT_BY_MONTH[name]]
            rows = df.withColumn("month", _month(order[1])).repartitionByRange(*order).sortWithinPartitions(*order)
            folder = self._write(name, rows, MONTHLY.strip("-"), split=["month"])
        else:
            folder = self._write(name, df, "snapshot")
        return self._scan(name, [folder])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to the table in a new folder; returns the added rows read back."""
        folder = self._write(name, df, "append")
        return read_table(self.spark, folder, name)
