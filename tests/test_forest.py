"""The random forest: splits against all rows counted, bags, and leaves of enough rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from waitlens.operators import forest as fo


def test_leaves_hold_the_median_of_enough_rows():
    rng = np.random.default_rng(1)
    codes, label = rng.integers(0, 60, (3, 3000)).astype(np.uint8), rng.integers(1, 99, 3000).astype(np.float32)
    cuts = np.tile(np.arange(64.0), (3, 1))
    tree = fo.grow_tree(codes, label, cuts, fo.Settings(depth=6, min_rows_per_leaf=20))
    leaf = np.zeros(3000, np.int64)
    for i in range(3000):
        at = 0
        while at < 63:
            at = 2 * at + (2 if codes[tree["feature"][at], i] > tree["threshold"][at] else 1)
        leaf[i] = at - 63
    for k in np.unique(leaf):
        assert (leaf == k).sum() >= 20
        assert tree["value"][k] == pytest.approx(np.median(label[leaf == k]))
    assert len(np.unique(leaf)) > 20


def test_every_bag_grows_its_share_of_the_trees(spark):
    """Made-up rows: the label steps with ``a``."""
    rows = spark.range(30_000).select((F.col("id") % 10).alias("a")).withColumn("y", F.when(F.col("a") >= 5, 60).otherwise(20))
    model = fo.fit(rows, ["a"], "y", fo.Settings(trees=6, depth=3, groups=4, rows_per_bag=15_000))
    assert sorted(t["round"] for t in model.trees) == list(range(6))
    found = {(r.y, round(r.prediction, 6)) for r in model.transform(rows).distinct().collect()}
    assert found == {(20, 20.0), (60, 60.0)}
    with pytest.raises(ValueError):
        fo.fit(rows.limit(0), ["a"], "y")
