"""Classes of near duplicates against comparing all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from waitlens.llm import set_join
from waitlens.llm.components import connected_components
from waitlens.llm.filters import counted, frequent_numbers, number_filter, COUNTED
from waitlens.llm.set_join import hub_pairs, light_boundary, similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def direct(docs):
    sets = [shingles(t) for _, t in docs]
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                parent[root(i)] = root(j)
    least = {}
    for k, (i, _) in enumerate(docs):
        least[root(k)] = min(i, least.get(root(k), i))
    return sorted((i, len(sets[k]), least[root(k)]) for k, (i, _) in enumerate(docs))


def made_up(seed, size):
    """Random texts and groups of edited copies, some around a passage that many share."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=30)
    docs = []
    for _ in range(size):
        text = rng.choices(vocabulary, k=rng.choice([1, 3, 5, 7, 12, 20, 40, 90, 200]))
        if rng.random() < 0.5:
            text = text[:30] + passage
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append((len(docs) * 7 % 5003, rng.choice([" ", "\n", "\t "]).join(copy).title()))
    return docs + [(9001, None), (9002, ""), (9003, " \n"), (9004, docs[0][1])]


@pytest.mark.parametrize("seed,boundary", [(1, None), (2, 2), (3, 60)])
def test_equals_comparing_all_pairs(spark, monkeypatch, seed, boundary):
    if boundary:
        monkeypatch.setattr(set_join, "light_boundary", lambda length: boundary)
    docs = made_up(seed, 120)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, size string")
    assert sorted(tuple(r) for r in similar_documents(frame).collect()) == direct(docs)


def test_boundary_grows_with_the_cost_of_scanning():
    assert light_boundary(1.0) < light_boundary(5.0) < light_boundary(20.0)


def test_filters_hold_all_they_should(spark):
    keys = [0, 1, -1, 63, 64, 2**62 + 5, -2**63, 123456789]
    found = number_filter(spark.createDataFrame([(k,) for k in keys], "k long"), "k")
    assert found.holds(np.array(keys).view(np.uint64)).all()
    assert not found.holds(np.array([2, 65, 7777], dtype=np.uint64)).any()

    numbers = np.array([5, 5, 5, 1 << 17, (1 << 17) + 1, 1 << 17, 2**63 + 9], dtype=np.uint64)
    parts = spark.createDataFrame([tuple(r.values()) for half in (numbers[:4], numbers[4:])
                                   for r in counted(half, 1 << 18).to_pylist()], COUNTED)
    twice = frequent_numbers(parts, 1 << 18, 2)
    assert twice.filter.holds(numbers).tolist() == [True, True, True, True, False, True, False] and twice.held == 5


def test_a_passage_spread_thinly_gives_few_candidates(spark, monkeypatch):
    """Unlike documents that share one passage, each in a batch of its own."""
    rng = random.Random(4)
    passage = " ".join(f"shared{i}" for i in range(40))
    docs = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) + " " + passage) for i in range(300)]
    candidates = []
    monkeypatch.setattr(set_join, "hub_pairs", lambda lists: candidates.append(hub_pairs(lists)) or candidates[-1])
    found = similar_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(300))
    assert found.select("component_id").distinct().count() == 300
    assert candidates[0].count() < 300


def test_lists_are_dealt_once_for_hubs_and_their_pairs(spark):
    n = F.col("id")
    lists = spark.range(600).select(
        (n % 300).alias("key"), n.alias("set"), F.lit(9).alias("size"), (n % 5).cast("int").alias("rare"),
        F.lit(0).alias("place"), F.lit(1).cast("byte").alias("parts"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan is final
    try:
        pairs = hub_pairs(lists)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, pairs.collect())) == [(i, i + 300) for i in range(300)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("ReusedExchange") == 1
    assert plan.count("Exchange hashpartitioning(key") == 2  # the one exchange and its reuse


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(1000, 1000 + i) for i in range(200)] + [(5, 5), (3, 2)]
    random.Random(1).shuffle(links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(101)} | {1000 + i: 1000 for i in range(200)}
    assert len(rows) == 301


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    rows = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in similar_documents(docs).collect())
    assert rows == [("1", 1, "1"), ("1", 1, "1"), ("None", 0, "None"), ("None", 1, "1")]
    assert similar_documents(docs.limit(0)).count() == 0
