"""Conforming rows to a declared schema, and snapshot tables that change by upsert.

A :class:`SnapshotTable` is a folder of numbered Parquet snapshots. A new
snapshot is written completely before it counts; readers take the highest
numbered snapshot that finished. Writing snapshot ``n`` again replaces it, so
a replayed step leaves the same table. Without a transactional table format
on the cluster this is the smallest layout that keeps an upserted table whole
across restarts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_table(df: DataFrame, schema: T.StructType,
                  defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Order and cast ``df``'s columns to ``schema`` and apply column defaults.

    A null value of a column with a default takes the default. A declared
    column absent from ``df`` is filled with its default; without one the call
    fails. Columns not in the schema are dropped. No row is added or removed.
    """
    defaults = dict(defaults or {})
    cols: list[Column] = []
    for field in schema.fields:
        has_default = field.name in defaults
        fill = F.lit(defaults[field.name]).cast(field.dataType) if has_default else None
        if field.name in df.columns:
            c = F.col(field.name).cast(field.dataType)
            if has_default:
                c = F.coalesce(c, fill)
        elif has_default:
            c = fill
        else:
            raise ValueError(f"column {field.name!r} is missing and has no default")
        cols.append(c.alias(field.name))
    return df.select(*cols)


class SnapshotTable:
    """A table kept as numbered, complete Parquet snapshots under one folder."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _snapshot_path(self, n: int) -> str:
        return f"{self.path}/snapshot={n:012d}"

    def partition_path(self, n: int, values: Mapping[str, object]) -> str:
        """The folder of one partition of snapshot ``n``."""
        return "/".join([self._snapshot_path(n), *(f"{c}={values[c]}" for c in self.partition_by)])

    def versions(self) -> list[int]:
        """Numbers of the snapshots that finished writing, ascending."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("snapshot="):
                n = int(name.split("=", 1)[1])
                if fs.exists(jvm.org.apache.hadoop.fs.Path(self._snapshot_path(n) + "/_SUCCESS")):
                    done.append(n)
        return sorted(done)

    def latest_version(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame:
        """The snapshot ``version`` (default: the newest finished one); empty if none."""
        v = self.latest_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._snapshot_path(v))

    def write(self, df: DataFrame, version: int) -> None:
        """Write snapshot ``version``, replacing an earlier attempt at the same number."""
        (df.select(*self.schema.fieldNames()).write.mode("overwrite")
         .partitionBy(*self.partition_by).parquet(self._snapshot_path(version)))
