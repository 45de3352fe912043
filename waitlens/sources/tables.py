"""Typed scans of the tables under one location."""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitlens.session import use_utc
from waitlens.sources.schemas import SCHEMAS, TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


def _check(name: str, declared: T.StructType, found: T.StructType) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in found_types:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found_types[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {found_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")


# Stored schemas already compared with the declared ones, keyed by path, size and mtime.
_CHECKED: set = set()


def _stamp(path: str):
    try:
        st = os.stat(path)
        return (path, st.st_size, st.st_mtime_ns)
    except OSError:
        return None


def read_table(spark: SparkSession, location: str, name: str, *,
               schema: T.StructType | None = None, check: bool = True) -> DataFrame:
    """Scan one table with its declared schema.

    The stored schema is read from the Parquet footers first and compared
    field by field, so a missing column or a changed type fails loudly instead
    of silently reading NULLs.
    """
    use_utc(spark)
    declared = schema or SCHEMAS[name]
    path = table_path(location, name)
    stamp = _stamp(path)
    if check and (stamp is None or (stamp, name) not in _CHECKED):
        _check(name, declared, spark.read.parquet(path).schema)
        if stamp is not None:
            _CHECKED.add((stamp, name))
    return spark.read.schema(declared).parquet(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a header CSV export of a table with the table's declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).option("header", True).option("mode", "PERMISSIVE").csv(path)


class Tables:
    """Lazily opened tables of one location, each scanned at most once per plan."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @functools.cache
    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)


def table_row_counts(spark: SparkSession, location: str,
                     names: tuple[str, ...] = TABLES) -> DataFrame:
    """Exact row count of every table, each scanned with its declared schema."""
    parts = [read_table(spark, location, n).groupBy().agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BATCH_BYTES = 128 * 1024 * 1024


def read_stream(spark: SparkSession, location: str, name: str, source: str | None = None,
                max_files_per_trigger: int | None = 1) -> DataFrame:
    """Read a table as a stream of landed files, with its declared schema.

    A micro-batch takes ``max_files_per_trigger`` files, or with None as many as hold
    ``BATCH_BYTES``, so that a backlog of small files needs few batches.

    ``source`` names a landing folder; by default the table under
    ``location`` is streamed (a folder of files, or a single file picked out
    of its parent folder by name).
    """
    use_utc(spark)
    limit = (("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None
             else ("maxFilesPerTrigger", max_files_per_trigger))
    reader = spark.readStream.schema(SCHEMAS[name]).option(*limit)
    if source is not None:
        return reader.parquet(source)
    path = table_path(location, name)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
        os.path.dirname(path) or ".")
