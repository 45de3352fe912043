"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, location)``, where ``docs`` is what the stage before it
kept and ``location`` the folder with the other tables, and returns a DataFrame.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.decontaminate import phrase_matches
from waitlens.llm.jobs import tokenizer_file
from waitlens.llm.line_dedup import without_repeats
from waitlens.llm.packing import pack_documents
from waitlens.llm.set_join import similar_documents
from waitlens.llm.store import keep, read_text_table, rows_with_keys, with_close_keys
from waitlens.llm.toxicity import fit, score


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = fit(docs, read_text_table(spark, location, "labels"))
    rows = docs.select("text", F.struct("*").alias("row"))
    return score(rows, model).where(F.col("toxicity") < 0.5).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut passages that an earlier document has; a document with nothing else goes."""
    # Names of its own, as the result has a column more.
    names = {c: c if c in ("doc_id", "text") else f"column{i}" for i, c in enumerate(docs.columns)}
    left = without_repeats(docs.toDF(*names.values()))
    changed = F.col("removed_lines") > 0
    columns = {c: F.col(name) for c, name in names.items()}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.char_length("text").cast("long")).otherwise(columns["n_chars"])
    return left.where(~changed | F.col("text").rlike(r"\S")).select(*(column.alias(c) for c, column in columns.items()))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Of each class of near duplicates keep one row, that with the smallest id.

    Rows are told apart by a key of their own, so repeated rows of one id leave one, and a
    row without an id stays unless it is a copy.  Rows without text are copies if they share an id.
    """
    rows = with_close_keys(keep(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")),
                                "numbered-rows"))
    classes = similar_documents(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    ids = rows.select("key", F.col("row.doc_id").alias("id"))
    empty = F.col("n_shingles") == 0
    chosen = (classes.withColumnRenamed("doc_id", "key").join(ids, "key")
              .groupBy(F.when(~empty | F.col("id").isNull(), F.col("component_id")), F.when(empty, F.col("id")))
              .agg(F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "key")).alias("first")))
    return rows_with_keys(rows, keep(chosen.select("first.key"), "representatives"), "key").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Leave out documents that hold ten words in a row of a benchmark item, or a whole short one."""
    found = phrase_matches(docs, read_text_table(spark, location, "benchmark"))
    return found.where(F.size("hits") == 0).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Tokenise and pack what is left."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeats),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_text_table(spark, location, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
