"""Importance resampling: held-out accuracy, and the exact share drawn."""

import os
import random

from conftest import data_root
from waitlens.llm.resampling import importance_sample, kth_largest


def test_held_out_documents_are_told_apart(spark):
    at = os.path.join(data_root(), "sf0.1")
    docs, labels = (spark.read.parquet(f"{at}/{t}.parquet") for t in ("documents", "labels"))
    got = importance_sample(docs, labels)
    assert got.count() == docs.count()
    held = [(r.log_ratio, r.quality) for r in got.where("held_out").join(labels, "doc_id").collect()]
    good, bad = ([s for s, q in held if q == v] for v in (1, 0))
    ordered = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert ordered > 0.85


def test_kth_largest(spark):
    rng = random.Random(4)
    values = [rng.choice([rng.gauss(0, 1), 0.5, 1e9 * rng.random()]) for _ in range(3000)]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 1500, 3000):
        assert kth_largest(frame, "v", k, enough=20) == sorted(values, reverse=True)[k - 1]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "x y")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    rows = importance_sample(docs, labels).collect()
    assert len(rows) == 4 and all(r.log_ratio == 0 for r in rows)
    assert importance_sample(docs.limit(0), labels).count() == 0
