"""A random forest whose trees are grown side by side, each by one task.

Deep trees have few rows in a node but as many counts as shallow ones, so
adding up the counts of all nodes over the network costs far more than the rows
do.  Here the rows travel instead, as one byte a feature: every group of trees
gets the bag of rows it grows on.  A bag is bounded, so a larger sample is dealt
to several bags, whose trees are averaged.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.operators.boosting import (BINS, TREE_SCHEMA, BoostedTrees, bin_codes, bin_points, inputs, leaf_medians,
                                         widest_splits)

# Tasks get the functions by value, so workers need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Settings:
    """Each of ``groups`` tasks grows its share of the trees on a bag of about ``rows_per_bag`` rows at most."""
    trees: int = 200
    depth: int = 12
    min_rows_per_leaf: int = 10
    seed: int = 42
    groups: int = 40
    rows_per_bag: int = 8_000_000


def count_bins(codes: np.ndarray, label: np.ndarray, node: np.ndarray, nodes: int) -> np.ndarray:
    """Number of rows and sum of their labels per (feature, node, bin)."""
    found = np.empty((2, len(codes), nodes * BINS))
    for i, code in enumerate(codes):
        place = node * BINS + code
        found[0, i] = np.bincount(place, minlength=nodes * BINS)
        found[1, i] = np.bincount(place, label, nodes * BINS)
    return found.reshape(2, len(codes), nodes, BINS)


def grow_tree(codes: np.ndarray, label: np.ndarray, cuts: np.ndarray, s: Settings) -> dict:
    """One tree, split by squared error, whose leaves hold the median label of their rows: waits are judged by absolute error.

    Of two nodes with one parent only the smaller is counted; the other has the rest of the parent's rows.
    """
    at = np.zeros(len(label), np.int64)
    tree = {"feature": [], "threshold": [], "gain": []}
    counts = count_bins(codes, label, at, 1)
    for level in range(s.depth):
        if level:
            parents = np.arange(2**(level - 1))
            smaller = np.bincount(at, minlength=2**level).reshape(-1, 2).argmin(axis=1)
            rows = np.flatnonzero(smaller.take(at >> 1) == (at & 1))
            counted = count_bins(codes.take(rows, axis=1), label.take(rows), at.take(rows) >> 1, len(parents))
            pairs = np.empty((2, len(codes), len(parents), 2, BINS))
            pairs[:, :, parents, smaller] = counted
            pairs[:, :, parents, 1 - smaller] = counts - counted
            counts = pairs.reshape(2, len(codes), 2**level, BINS)
        feature, cut, gain = widest_splits(counts[0], counts[1], s.min_rows_per_leaf)
        split = gain > 1e-6
        cut = np.where(split, cut, BINS)  # no code lies above BINS
        at = 2 * at + (codes.ravel().take((feature * len(label)).take(at) + np.arange(len(label))) > cut.take(at))
        tree["feature"] += feature.tolist()
        tree["threshold"] += np.where(split, cuts[feature, np.minimum(cut, BINS - 1)], np.inf).tolist()
        tree["gain"] += np.where(split, gain, 0.0).tolist()
    return tree | {"value": leaf_medians(at, label.astype(np.float64), 2**s.depth)}


def packed(cuts: np.ndarray, bags: int):
    """The function of a task that turns each batch of rows into one row of bytes and deals it to a bag."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, batch in enumerate(batches, TaskContext.get().partitionId()):
            if len(batch):
                yield pd.DataFrame({"bag": [number % bags],
                                    "codes": [bin_codes(batch.iloc[:, 1:].to_numpy(np.float64), cuts).tobytes()],
                                    "labels": [batch["label"].to_numpy(np.float32).tobytes()]})
    return run


def grow_group(cuts: np.ndarray, s: Settings):
    """The function of a task that grows the trees of its group, each on as many rows drawn with replacement."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, labels, group = [], [], None
        for batch in batches:
            for group, code, label in zip(batch["group"], batch["codes"], batch["labels"]):
                codes.append(np.frombuffer(code, np.uint8).reshape(len(cuts), -1))
                labels.append(np.frombuffer(label, np.float32))
        if group is None:
            return
        code, label = np.concatenate(codes, axis=1), np.concatenate(labels)
        for number in range(group, s.trees, s.groups):
            drawn = np.sort(np.random.default_rng([s.seed, number]).integers(0, len(label), len(label)))
            tree = grow_tree(code.take(drawn, axis=1), label.take(drawn), cuts, s)
            yield pd.DataFrame([{"part": group, "round": number, **tree, "value": tree["value"].tolist(), "error": None}])
    return run


def fit(train: DataFrame, features: list[str], label: str, settings: Settings = Settings()) -> BoostedTrees:
    """Grow the forest on the rows of ``train`` that have a label; missing features count as -1."""
    rows = train.select(F.col(label).cast("double").alias("label"), *inputs(features)).where("label is not null")
    size = rows.count()
    if not size:
        raise ValueError("a forest needs rows with a label")
    cuts = bin_points(rows, features)
    bags = min(math.ceil(size / settings.rows_per_bag), settings.groups)
    dealt = rows.mapInPandas(packed(cuts, bags), "bag int, codes binary, labels binary")
    groups = dealt.select("codes", "labels", F.explode(F.sequence(
        "bag", F.lit(settings.groups - 1), F.lit(bags))).alias("group"))
    found = (groups.repartitionById(settings.groups, F.col("group"))
             .mapInPandas(grow_group(cuts, settings), TREE_SCHEMA).collect())
    trees = [t.asDict() for t in found]
    return BoostedTrees(features, [t | {"value": [v / len(trees) for v in t["value"]]} for t in trees])
