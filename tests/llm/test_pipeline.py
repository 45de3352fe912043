"""The stages together: what each one is for is gone at the end, and clean documents stay."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from waitlens.llm.store import read_text_table


def test_each_stage_returns_documents_and_drops_what_it_should(spark, sf001):
    docs = read_text_table(spark, sf001, "documents")
    columns, rows = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
        docs = corpus_pipeline.keep(docs, "test")
        rows.append(docs.count())
    assert rows == sorted(rows, reverse=True) and rows[-1] > rows[0] / 2
    packed = corpus_pipeline.pack_sequences(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == rows[-1]


@pytest.mark.parametrize("folder", ["odd"])
def test_odd_tables(spark, sf001, folder):
    assert corpus_pipeline.run(spark, os.path.join(os.path.dirname(sf001), folder)).count() > 0


def test_clean_documents_stay_and_copies_go(spark, sf001):
    clean = [(i, " ".join(f"w{i}x{k}" for k in range(60)), "extra") for i in range(5)]
    copy = [(9, clean[0][1] + " more", None), (10, clean[1][1], None), (11, None, None)]
    docs = spark.createDataFrame(clean + copy, "doc_id long, text string, toxicity string").withColumn("removed_lines", F.lit("own"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
    rows = docs.collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 2, 3, 4, 11]
    assert {(r.toxicity, r.removed_lines) for r in rows} == {("extra", "own"), (None, "own")}


def test_one_row_of_each_class_stays_whatever_its_id(spark, sf001):
    one, two, three = (" ".join(f"{c}{k}" for k in range(60)) for c in "abc")
    rows = [(7, one), (7, one), (7, one), (3, one + " more"), (None, two), (None, two), (None, three), (8, three),
            (None, None), (9, None), (9, None), (10, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each(spark, docs, sf001).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (3, one + " more"), (None, two), (8, three), (None, None), (9, None), (10, "")]))


def test_whole_texts_are_not_moved_to_choose_rows(spark, sf001):
    rows = [(i, " ".join(f"w{i % 70}x{k}" for k in range(9))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as if the table of chosen rows were large
    try:
        left = corpus_pipeline.keep_one_of_each(spark, docs, sf001)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in left.collect()) == list(range(70))
    finally:
        spark.conf.set(name, before)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_keys_of_rows_lie_close_together(spark):
    rows = corpus_pipeline.keep(spark.range(0, 1000, 1, 7).select(F.monotonically_increasing_id().alias("key"), "id"), "test")
    keys = [r.key for r in corpus_pipeline.with_close_keys(rows).collect()]
    assert len(set(keys)) == 1000 and min(keys) >= 0 and max(keys) < 1100
    assert corpus_pipeline.with_close_keys(rows.where("key < 0")).count() == 0
