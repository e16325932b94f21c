"""Versioned table store: each write is a new version, published atomically.

A table lives at ``<root>/<namespace>/<name>/``. Every write goes to a fresh folder
``v=<run id>``; Spark's commit protocol writes ``_SUCCESS`` only once all tasks have
committed, and readers take the newest version that has it. So a rerun replaces the
table as readers see it, a failed or interrupted write is never visible, a table can
be rebuilt from itself (read version n, write version n+1), and nothing is ever
deleted by the library: older versions stay for rollback until retention removes them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import dataset_tag, warehouse_root


def _new_version() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _cast(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def _arranged(df: DataFrame, sort_within: list[str] | None, cluster_by: str | None) -> DataFrame:
    if cluster_by:
        df = df.hint("rebalance", cluster_by)
    order = sort_within or ([cluster_by] if cluster_by else [])
    return df.sortWithinPartitions(*order) if order else df


class Store:
    """Write and read published tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_sources(cls, spark: SparkSession, source_root: str, root: str | None = None) -> "Store":
        """The store that holds the outputs derived from one source folder.

        ``root`` defaults to the session's warehouse folder, which a cluster places on
        shared storage.
        """
        base = (root or warehouse_root(spark)).rstrip("/")
        return cls(spark, f"{base}/marketlens/{dataset_tag(source_root)}")

    # paths ------------------------------------------------------------------
    def table_dir(self, namespace: str, name: str) -> str:
        return f"{self.root}/{namespace}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def current_path(self, namespace: str, name: str) -> str | None:
        """Folder of the newest complete version, or None if the table was never written."""
        fs, p = self._fs(self.table_dir(namespace, name))
        if not fs.exists(p):
            return None
        versions = sorted(
            (st.getPath().getName() for st in fs.listStatus(p)
             if st.isDirectory() and st.getPath().getName().startswith("v=")),
            reverse=True,
        )
        jvm = self.spark.sparkContext._jvm
        for v in versions:
            marker = jvm.org.apache.hadoop.fs.Path(f"{self.table_dir(namespace, name)}/{v}/_SUCCESS")
            if fs.exists(marker):
                return f"{self.table_dir(namespace, name)}/{v}"
        return None

    # io ---------------------------------------------------------------------
    def new_path(self, namespace: str, name: str) -> str:
        """A folder for a new version of a table or model; nothing is there yet."""
        return f"{self.table_dir(namespace, name)}/v={_new_version()}"

    def write(self, df: DataFrame, namespace: str, name: str, sort_within: list[str] | None = None,
              fmt: str = "parquet", cluster_by: str | None = None, schema: StructType | None = None) -> DataFrame:
        """Write ``df`` as the new current version of ``namespace.name`` and read it back.

        ``sort_within`` sorts rows inside each output file (not globally) so that Parquet
        row-group statistics let later date or key filters skip data. ``cluster_by`` also brings
        rows with equal values into the same file, or several where there are too many for one,
        so that a filter on the column opens few files. ``schema`` names the columns to write and
        casts them; a value that its type can't hold is an error.
        """
        df = df if schema is None else _cast(df, schema)
        path = self.new_path(namespace, name)
        _arranged(df, sort_within, cluster_by).write.mode("errorifexists").format(fmt).save(path)
        return self.spark.read.schema(df.schema).format(fmt).load(path)

    def append(self, df: DataFrame, namespace: str, name: str, sort_within: list[str] | None = None,
               cluster_by: str | None = None) -> DataFrame:
        """Add rows to the current version of a table, cast to its columns, and read the whole back.

        A table that was never written is made from ``df``.
        """
        path = self.current_path(namespace, name)
        if path is None:
            return self.write(df, namespace, name, sort_within, cluster_by=cluster_by)
        schema = self.spark.read.parquet(path).schema
        _arranged(_cast(df, schema), sort_within, cluster_by).write.mode("append").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def replace_folder(self, path: str, write: Callable[[str], None]) -> None:
        """Let ``write`` fill a new folder and put it in the place of ``path``.

        For exports that others read without this class: they find the last complete run only.
        The earlier folder isn't removed but set aside under a name that starts with ``_old``.
        """
        parent, name = path.rsplit("/", 1)
        version = _new_version()
        fresh = f"{parent}/_new-{name}-{version}"
        write(fresh)
        fs, target = self._fs(path)
        moves = [(fresh, path)]
        if fs.exists(target):
            moves.insert(0, (path, f"{parent}/_old-{name}-{version}"))
        for source, to in moves:
            if not fs.rename(self._fs(source)[1], self._fs(to)[1]):
                raise OSError(f"can't move {source} to {to}")

    def read(self, namespace: str, name: str) -> DataFrame:
        path = self.current_path(namespace, name)
        if path is None:
            raise FileNotFoundError(f"table {namespace}.{name} has no published version under {self.root}")
        return self.spark.read.parquet(path)

    def exists(self, namespace: str, name: str) -> bool:
        return self.current_path(namespace, name) is not None

    # append-only parts -------------------------------------------------------
    def part_complete(self, namespace: str, name: str, part: str) -> bool:
        fs, p = self._fs(f"{self.table_dir(namespace, name)}/part={part}")
        if not fs.exists(p):
            return False
        jvm = self.spark.sparkContext._jvm
        for st in fs.listStatus(p):
            marker = jvm.org.apache.hadoop.fs.Path(f"{st.getPath().toString()}/_SUCCESS")
            if st.isDirectory() and fs.exists(marker):
                return True
        return False

    def write_part(self, df: DataFrame, namespace: str, name: str, part: str) -> bool:
        """Append ``df`` as part ``part`` unless that part is already complete (idempotent).

        Each attempt writes its own folder, so a retried micro-batch never sees or
        doubles a half-written earlier attempt. Returns True when something was written.
        """
        if self.part_complete(namespace, name, part):
            return False
        df.write.mode("errorifexists").parquet(f"{self.table_dir(namespace, name)}/part={part}/a={_new_version()}")
        return True

    def read_parts(self, namespace: str, name: str, schema, prefix: str = "") -> DataFrame:
        """Union of the first complete attempt of every part whose name starts with ``prefix``."""
        fs, p = self._fs(self.table_dir(namespace, name))
        paths = []
        if fs.exists(p):
            jvm = self.spark.sparkContext._jvm
            for part in sorted(st.getPath().toString() for st in fs.listStatus(p)
                               if st.isDirectory() and st.getPath().getName().startswith(f"part={prefix}")):
                attempts = sorted(a.getPath().toString() for a in fs.listStatus(jvm.org.apache.hadoop.fs.Path(part))
                                  if a.isDirectory())
                done = [a for a in attempts if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{a}/_SUCCESS"))]
                if done:
                    paths.append(done[0])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
