"""Equal texts against direct grouping in Python."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from waitlens.llm.exact_dedup import exact_duplicates


def direct(docs):
    groups = defaultdict(list)
    for i, t in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    keep = {text: min(rows)[1] for text, rows in groups.items()}
    out = []
    for i, t in docs:
        text = re.sub(r"[\x20\x09-\x0D]", "", t or "")
        out.append((i, keep[text], len(groups[text]), i == keep[text], hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("hot_share", [0.005, 0.1, 0.9])
def test_equals_direct_grouping(spark, hot_share):
    rng = random.Random(1)
    texts = ["", None, " \n", "a b", "ab", "a\tb ", "a b", "é", "x" * 300 + "y", "x" * 300 + " z"]
    docs = [(i, rng.choice(texts)) for i in range(300)] + [(300 + i, f"own {i}") for i in range(50)]
    frame = spark.createDataFrame([(i, t, "s") for i, t in docs], "doc_id long, text string, slot string")
    got = exact_duplicates(frame, hot_share=hot_share, slots=7).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(tuple(r) for r in got.collect()) == direct(docs)


def test_repeated_rows_and_null_ids(spark):
    frame = spark.createDataFrame([(2, "a"), (2, "a"), (None, "a"), (None, None)], "doc_id long, text string")
    rows = exact_duplicates(frame).collect()
    assert len(rows) == 4
    assert [r.keep_id for r in rows if r.kept] in ([2, None], [None, 2])
    assert exact_duplicates(frame.limit(0)).count() == 0


@pytest.mark.parametrize("hot_share", [0.005, 0.9])
@pytest.mark.parametrize("doc_id", [4, None])
def test_one_row_stays_of_texts_that_differ_in_white_space(spark, hot_share, doc_id):
    texts = ["a b", "a  b", " a b", "a b\n\n", "ab", "a b\n\n"] * 5
    frame = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string")
    rows = exact_duplicates(frame, hot_share=hot_share).collect()
    assert sum(r.kept for r in rows) == 1 and {(r.keep_id, r.group_size) for r in rows} == {(doc_id, 30)}


def test_texts_are_shuffled_once(spark):
    frame = spark.range(100).selectExpr("id as doc_id", "concat('t', id % 7) as text")
    plan = exact_duplicates(frame)._jdf.queryExecution().executedPlan().toString()
    assert "text#" not in plan  # the result reads the kept narrow table only
