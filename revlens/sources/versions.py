"""Warehouse tables that can be replaced while others read them.

A warehouse is a folder. A table lies in a subfolder of its name until it is first changed here. A change is
written aside in full; then one small snapshot file, which names the folders of every changed table, puts it in
place. Readers open the newest complete snapshot, so they see all of a change or none of it, and a run that is
killed before that leaves every table as it was. Folders of earlier versions stay until someone removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.session import path_exists

LAST_LINE = "complete"
REQUIRED = {"required": True}


class Conflict(RuntimeError):
    """Someone else changed the warehouse since its snapshot was opened."""


def _files(spark: SparkSession, path: str):
    """The file system of a path, and the path in its terms."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Snapshot:
    """The tables of a warehouse folder at one moment."""

    spark: SparkSession
    root: str
    number: int
    folders: dict[str, list[str]]

    def paths(self, table: str) -> list[str]:
        return [f"{self.root}/{folder}" for folder in self.folders.get(table, [table])]

    def holds(self, table: str) -> bool:
        """True if the table was written to its end; a folder that a killed run left does not count."""
        return path_exists(self.spark, f"{self.paths(table)[0]}/_SUCCESS")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*self.paths(table))

    def replace(self, **tables: DataFrame) -> Snapshot:
        """Write new versions of ``tables``, which may be derived from the present ones, and put all in place at once."""
        return self._change(tables, {})

    def append(self, **tables: DataFrame) -> Snapshot:
        """Add rows to ``tables``, all at once: readers see none of them until all are written."""
        return self._change(tables, {name: self.folders.get(name, [name]) for name in tables})

    def _change(self, tables: dict[str, DataFrame], kept: dict[str, list[str]]) -> Snapshot:
        folder = f"versions/{uuid.uuid4().hex}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.root}/{folder}/{name}")
        folders = self.folders | {name: [*kept.get(name, []), f"{folder}/{name}"] for name in tables}
        number = max(_numbers(self.spark, self.root), default=0) + 1
        if open_warehouse(self.spark, self.root).number != self.number:
            raise Conflict(f"{self.root} was changed since snapshot {self.number}")
        files, path = _files(self.spark, f"{self.root}/snapshots/{number:012}")
        stream = files.create(path, False)  # fails if another run made the same file just now
        stream.write("\n".join([" ".join([name, *at]) for name, at in folders.items()] + [LAST_LINE]).encode())
        stream.close()
        return Snapshot(self.spark, self.root, number, folders)

    def create_absent(self, **tables: DataFrame) -> Snapshot:
        """Create those of ``tables`` that the warehouse lacks, over what a killed run may have left of them."""
        snapshot = self
        for name, rows in tables.items():
            if snapshot.holds(name):
                continue
            if path_exists(self.spark, snapshot.paths(name)[0]):
                snapshot = snapshot.replace(**{name: rows})
            else:
                rows.write.parquet(snapshot.paths(name)[0])
        return snapshot


def _numbers(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all snapshot files, newest first, finished or not."""
    files, path = _files(spark, f"{root}/snapshots")
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    return sorted((int(name) for name in names if name.isdigit()), reverse=True)


def open_warehouse(spark: SparkSession, root: str) -> Snapshot:
    """The newest complete snapshot; without any, the warehouse has only tables that were never replaced."""
    for number in _numbers(spark, root):
        files, path = _files(spark, f"{root}/snapshots/{number:012}")
        stream = files.open(path)
        lines = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
        stream.close()
        if lines[-1] == LAST_LINE:
            return Snapshot(spark, root, number, {name: at for name, *at in map(str.split, lines[:-1])})
    return Snapshot(spark, root, 0, {})


def require(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``columns`` marked as required; writing a null there fails."""
    return rows.select(*(F.coalesce(c, F.raise_error(F.lit(f"{c} must not be null")).cast(rows.schema[c].dataType)).alias(c, metadata=REQUIRED)
                         if c in columns else F.col(c) for c in rows.columns))


def fit(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """``rows`` with the columns, types and required columns of a stored table."""
    typed = rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))
    return require(typed, tuple(f.name for f in schema if f.metadata == REQUIRED))
