"""Exact duplicates by sorting the texts themselves.

White space is deleted, sampled splitters deal the texts over range partitions, each
partition is sorted (on disk where memory is short), and neighbours are compared in
full: equal texts are adjacent, and the best row of each run stays.  A text that holds
more than ``HOT_SHARE`` of all rows is sorted in ``SLOTS`` parts whose winners meet at
the end, so no task gets a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm.store import keep, whole_text

HOT_SHARE = 0.005
SLOTS = 256
_HEAD = 48


def hot_texts(rows: DataFrame, share: float = HOT_SHARE) -> list[int]:
    """Checksums of texts that hold more than ``share`` of all rows: at most ``1 / share`` of them."""
    counts = rows.groupBy("checksum").count()
    total = rows.count()
    hot = counts.where(F.col("count") > share * total).limit(int(1 / share))
    return [r.checksum for r in hot.collect()]


def exact_duplicates(docs: DataFrame, hot_share: float = HOT_SHARE, slots: int = SLOTS) -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    Of a group the row with the longest original text stays, then the smallest ``doc_id``
    (a null id loses to any id).  Returns every row with ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.  A null text is
    empty; of every group a single row is kept, whatever the ids; other columns are ignored.
    """
    text = F.regexp_replace("text", r"[ \t\n\x0B\f\r]+", "")
    rows = (docs.select("doc_id", whole_text().alias("text"))
            .select("doc_id", F.char_length("text").alias("chars"), text.alias("text"))
            .withColumn("checksum", F.xxhash64("text")))
    slot = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(slots)).cast("int")
    hot = F.col("checksum").isin(hot_texts(rows, hot_share))
    dealt = (rows.withColumn("head", F.substring("text", 1, _HEAD))
             .withColumn("slot", F.when(hot, slot).otherwise(F.lit(-1)))
             .repartitionByRange("head", "checksum", "slot"))

    # The range partitioning already keeps each window together, so this only sorts.
    equal = Window.partitionBy("head", "checksum", "slot", "text").orderBy(
        F.desc("chars"), F.asc_nulls_last("doc_id"))
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = keep(dealt.select(
        "doc_id", "slot", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.row_number().over(equal).alias("place"), F.first("doc_id").over(whole).alias("run_id"),
        F.first("chars").over(whole).alias("run_chars"), F.count(F.lit(1)).over(whole).alias("run_size")),
        "equal-texts")

    # One row per hot text: the best of its slots' winners.
    best = F.min(F.struct(-F.col("run_chars"), F.col("run_id").isNull(), F.col("run_id").alias("id"), "slot"))
    merged = (runs.where((F.col("slot") >= 0) & (F.col("place") == 1)).groupBy("text_sha256")
              .agg(best["id"].alias("hot_id"), best["slot"].alias("hot_slot"), F.sum("run_size").alias("hot_size")))
    split = F.col("hot_size").isNotNull()
    keep_id = F.when(split, F.col("hot_id")).otherwise(F.col("run_id"))
    return (runs.join(F.broadcast(merged), "text_sha256", "left")  # at most 1 / hot_share rows
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("hot_size", "run_size").cast("long").alias("group_size"),
                    ((F.col("place") == 1) & (~split | (F.col("slot") == F.col("hot_slot")))).alias("kept"), "text_sha256"))
