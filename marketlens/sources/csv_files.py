"""Load CSV exports into typed raw tables.

Exports are UTF-8 files with a header, with or without a byte-order mark. Quoted fields may
hold commas, line breaks and doubled quotes. An empty field is null, quoted or not; all other
text stays as it is.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.sources.store import Store
from marketlens.sources.tables import SCHEMAS

log = logging.getLogger(__name__)
OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "encoding": "UTF-8", "mode": "FAILFAST",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def line_break(spark: SparkSession, path: str, schema: StructType) -> str:
    """The line break that ends a file's header; raises ValueError if the header names other columns."""
    columns, end = spark.read.options(**OPTIONS, lineSep="\n").csv(path).columns, "\n"
    if columns[-1].endswith("\r"):
        columns, end = spark.read.options(**OPTIONS, lineSep="\r\n").csv(path).columns, "\r\n"
    names = [c.removeprefix("﻿") for c in columns]
    if names != schema.names:
        raise ValueError(f"{path} has the columns {names}, not {schema.names}")
    return end


def read_csv_files(spark: SparkSession, paths: list[str], schema: StructType, end: str) -> DataFrame:
    """Files with the declared columns and one kind of line break, which Spark must know to keep others inside fields."""
    text = StructType([StructField(f.name, StringType()) for f in schema])
    raw = spark.read.options(**OPTIONS, lineSep=end).schema(text).csv(paths)
    return raw.select(*[F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in schema])


def ingest_csv(spark: SparkSession, files: dict[str, list[str]], store: Store) -> DataFrame:
    """Load each source's files into the raw table of its name and report on every file.

    Files that are missing or unreadable, have a wrong header or hold a value that its column
    can't take are reported as failed, and everything else is loaded. A source's files replace
    its table together; a source without a good file keeps the table it had. Returns
    ``table_name``, ``file``, ``status``.
    """
    report = []

    def load(name: str, good: dict[str, list[str]]) -> None:
        tables = [read_csv_files(spark, own, SCHEMAS[name], end) for end, own in good.items() if own]
        if tables:
            store.write(reduce(DataFrame.union, tables), "raw", name)

    def loads(name: str, path: str, end: str) -> bool:
        try:
            read_csv_files(spark, [path], SCHEMAS[name], end).write.format("noop").mode("overwrite").save()
            return True
        except Exception as exc:
            log.warning("%s: %s", path, str(exc).splitlines()[0] if str(exc) else exc)
            return False

    for name, paths in files.items():
        good = defaultdict(list)
        for path in paths:
            try:
                good[line_break(spark, path, SCHEMAS[name])].append(path)
            except Exception as exc:  # one bad file must not stop the others
                log.warning("%s: %s", path, str(exc).splitlines()[0] if str(exc) else exc)
        try:
            load(name, good)
        except Exception:  # look for the files at fault, one by one, and load the others
            good = {end: [path for path in own if loads(name, path, end)] for end, own in good.items()}
            load(name, good)
        loaded = {path for own in good.values() for path in own}
        report += [(name, path, "loaded" if path in loaded else "failed") for path in paths]
    return spark.createDataFrame(report, "table_name string, file string, status string")
