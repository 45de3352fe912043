"""Reading text tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.session import shared_dir


def read_text_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan ``<location>/<name>.parquet`` (a file or a folder, on any file system Spark reads)."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and later joins are planned from the table's real size.  The folder is new on
    every call; like checkpoint files it stays until the shared folder is cleared.
    """
    path = shared_dir(df.sparkSession, f"corpus/{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_close_keys(rows: DataFrame) -> DataFrame:
    """Stored rows whose ``key`` came from ``monotonically_increasing_id``, with keys that lie close together.

    Those ids have the partition in their upper bits only, which bitmaps of bounded size can't
    tell apart: a document would stand for one of every partition.
    """
    place, partition = F.col("key").bitwiseAND((1 << 33) - 1), F.shiftright("key", 33)
    partitions = (rows.agg(F.max(partition)).first()[0] or 0) + 1
    return rows.withColumn("key", place * F.lit(partitions) + partition)


def rows_with_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose number in ``column`` is also in that column of ``keys``.

    Every task gets the keys as bits, 64 in a word, so whole texts stay where they are.  That
    suits keys that lie close together.
    """
    word, bit = F.shiftright(column, 6), F.pmod(F.col(column), F.lit(64)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = keys.groupBy(word.alias("word")).agg(F.bit_or(one).alias("bits"))
    return rows.join(F.broadcast(words), (word == words["word"]) & (F.getbit(words["bits"], bit) == 1), "left_semi")


def whole_text(col: str = "text") -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


@contextmanager
def batch_rows(spark: SparkSession, most: int) -> Iterator[None]:
    """Hand rows to Python in batches of at most ``most`` (and at least one) in jobs that run inside.

    Batches are bounded by rows only, so large rows need small batches.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(1, min(int(before) if int(before) > 0 else most, most))))
    try:
        yield
    finally:
        spark.conf.set(name, before)
