"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row aggregate to every row of ``df``.

    Each column becomes an uncorrelated scalar subquery; Spark computes the
    aggregate once (merging the subqueries) and inlines the values, so no
    join is planned at all.
    """
    values = [one_row.select(c).scalar().alias(c) for c in one_row.columns]
    return df.select("*", *values)


def with_group_total(agg: DataFrame, col: str, alias: str) -> DataFrame:
    """Add the sum of ``col`` over all rows of a small, already grouped frame.

    ``agg`` holds one row per group (tiers, countries, distinct waits), so the
    single window partition holds that handful of rows, never the facts.
    """
    return agg.withColumn(alias, F.sum(col).over(Window.partitionBy()))


def unpivot_structs(one_row: DataFrame, structs: list) -> DataFrame:
    """Turn a one-row frame into several rows, one per struct expression."""
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def dealt_evenly(df: DataFrame, tasks_per_core: int = 4) -> DataFrame:
    """``df`` in a few equal partitions per core of the cluster.

    For rows that each cost far more to work on than to move: the files of a
    table are uneven, and the task with the largest share would end last.
    """
    return df.repartition(tasks_per_core * df.sparkSession.sparkContext.defaultParallelism)
