"""Writers for the exported copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Data columns of one backup file, in order.
BACKUP_COLUMNS = ("timestamp", "weekday", "ride_id", "ride_name", "status", "wait_time", "evento")
BACKUP_FOLDERS = ("continent", "country", "park_name", "local_date")


def write_csv_backup(rows: DataFrame, path: str) -> None:
    """Append header CSV files foldered by continent, country, park and local date.

    Each file holds the seven data columns: local time, weekday, ride id,
    ride name, status, wait and event.
    """
    out = rows.select(*BACKUP_FOLDERS,
                      F.date_format("local_time", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
                      *BACKUP_COLUMNS[1:])
    (out.repartition(*BACKUP_FOLDERS).write.mode("append").option("header", True)
     .partitionBy(*BACKUP_FOLDERS).csv(path))


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small report (one row per ride or park) as a single header CSV file."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
