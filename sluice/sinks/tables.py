"""Table sinks: create if absent, append by column name, replace.

Tables are either Parquet folders addressed by path, catalog tables, or
JDBC tables.  Appends always select the target's columns by name, so a
source with another column order or extra columns cannot shift values.

A load adds to several tables.  So that a crash neither loses nor doubles
records, it collects its rows in a ``TableCommit`` first: they are written
aside, declared complete with one rename, and only then moved into the
tables.  The next load completes the moves of one that died in between; rows
never declared complete are never seen.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sinks.files import swap_in


# Folders of runs whose rows are still being written, and of complete ones.
PENDING = "_pending"
READY = "_ready"


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` by name and type; absent ones are null."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


@dataclass(frozen=True)
class PathTables:
    """Tables stored as Parquet folders ``<root>/<name>``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def create(self, name: str, schema: T.StructType) -> bool:
        """Create an empty table if absent; an existing table is never altered."""
        if self.exists(name):
            return False
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))
        return True

    def schema(self, name: str) -> T.StructType:
        return self.read(name).schema

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def append(self, name: str, rows: DataFrame) -> None:
        self.aligned(name, rows).write.mode("append").parquet(self.path(name))

    def aligned(self, name: str, rows: DataFrame) -> DataFrame:
        return align(rows, self.schema(name)) if self.exists(name) else rows

    def begin(self) -> "TableCommit":
        """A new commit, after completing any that died while its files moved."""
        for run in self.entries(self.path(READY)):
            self.settle(run.getPath().getName())
        return TableCommit(self, uuid.uuid4().hex)

    def settle(self, run: str) -> None:
        """Move the files of a complete run into their tables; each moves once, however often this is called."""
        for table in self.entries(f"{self.path(READY)}/{run}"):
            name = table.getPath().getName()
            self.file_system().mkdirs(self.hadoop_path(self.path(name)))
            for part in self.entries(f"{self.path(READY)}/{run}/{name}"):
                if part.getPath().getName().startswith("part-"):
                    self._rename(part.getPath(), self.hadoop_path(f"{self.path(name)}/{part.getPath().getName()}"))

    def hadoop_path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def file_system(self):
        return self.hadoop_path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def entries(self, path: str) -> list:
        fs, folder = self.file_system(), self.hadoop_path(path)
        return list(fs.listStatus(folder)) if fs.exists(folder) else []

    def _rename(self, source, target) -> None:
        if not self.file_system().rename(source, target):
            raise OSError(f"cannot move {source} to {target}")

    def replace(self, name: str, rows: DataFrame) -> None:
        """Write ``rows`` beside the table and swap them in when complete; they may read the table itself."""
        fresh = f"{self.path(name)}.new-{uuid.uuid4().hex}"
        rows.write.parquet(fresh)
        swap_in(self.spark, fresh, self.path(name))


@dataclass(frozen=True)
class TableCommit:
    """Rows for any number of tables that are added together or not at all.

    One load at a time may write to a warehouse.
    """

    store: PathTables
    run: str

    def append(self, name: str, rows: DataFrame) -> None:
        self.store.aligned(name, rows).write.mode("append").parquet(f"{self.store.path(PENDING)}/{self.run}/{name}")

    def finish(self) -> None:
        store, ready = self.store, f"{self.store.path(READY)}/{self.run}"
        pending = store.hadoop_path(f"{store.path(PENDING)}/{self.run}")
        if not store.file_system().exists(pending):
            return
        store.file_system().mkdirs(store.hadoop_path(store.path(READY)))
        store._rename(pending, store.hadoop_path(ready))
        store.settle(self.run)
        store.file_system().delete(store.hadoop_path(ready), True)  # made by this run, and its rows have left it


def replace_catalog_table(rows: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Drop and recreate a catalog table holding ``rows``; reruns leave one copy."""
    writer = rows.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return rows.sparkSession.table(table)


def write_jdbc(rows: DataFrame, url: str, table: str, mode: str = "append",
               batch_size: int = 5000, properties: dict | None = None) -> None:
    """Write to a database table: ``append`` adds rows, ``overwrite`` drops and refills.

    Each partition commits on its own, so a failed append can leave part of
    its rows; every check must run before this call.
    """
    rows.write.format("jdbc").options(
        url=url, dbtable=table, batchsize=str(batch_size), truncate="false", **(properties or {})
    ).mode(mode).save()
