"""Typed scans fail on a missing column or a changed type."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from waitlens.session import path_exists
from waitlens.sources.tables import SchemaMismatch, read_table, table_row_counts


def test_row_counts_match_files(spark, tiny):
    import pyarrow.parquet as pq
    got = {r.table_name: r.rows for r in table_row_counts(spark, tiny).collect()}
    for name, rows in got.items():
        assert rows == pq.ParquetFile(os.path.join(tiny, f"{name}.parquet")).metadata.num_rows


def test_changed_type_and_missing_column_fail(spark, tiny):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parks = spark.read.parquet(os.path.join(tiny, "parks.parquet"))
    parks.withColumn("park_id", F.col("park_id").cast("string")).write.parquet(
        os.path.join(folder, "parks.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "parks")
    rides = spark.read.parquet(os.path.join(tiny, "rides.parquet")).drop("tier")
    rides.write.parquet(os.path.join(folder, "rides.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "rides")


def test_csv_export_reads_back_typed(spark, tiny):
    from waitlens.sources.tables import read_csv_table
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parks = read_table(spark, tiny, "parks")
    parks.write.option("header", True).csv(os.path.join(folder, "parks"))
    back = read_csv_table(spark, os.path.join(folder, "parks"), "parks")
    assert back.schema == parks.schema
    assert sorted(back.collect()) == sorted(parks.collect())


def test_path_exists_asks_the_path_file_system(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert path_exists(spark, folder)
    assert path_exists(spark, "file://" + folder)
    assert not path_exists(spark, os.path.join(folder, "missing"))
    assert not path_exists(spark, "file://" + os.path.join(folder, "missing"))
