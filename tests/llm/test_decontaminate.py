"""Phrase matches against a direct search of every window in every document."""

import hashlib
import random
import re

import pytest

from waitlens.llm import decontaminate
from waitlens.llm.decontaminate import contamination, phrase_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def direct(text, items):
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item, body in items:
        terms = WORD.findall(lower(body))
        for k in range(max(1, len(terms) - 9)):
            run = terms[k:k + 10]
            for at in range(len(words) - len(run) + 1):
                if run and words[at:at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


@pytest.fixture(scope="module")
def made_up():
    """Random word strings; some documents repeat parts of items, in other case and punctuation."""
    rng = random.Random(5)
    vocabulary = ["a", "b", "É", "é", "x1", "the", "of", "Q"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 10, 11, 25])))) for i in range(12)]
    items += [(20, None), (21, "..."), (3, items[3][1]), (30, items[3][1])]
    docs = [(i, ", ".join(rng.choices(vocabulary, k=rng.choice([0, 3, 40, 200])))) for i in range(40)]
    docs += [(100 + i, f"the A {t.upper() if t else ''}-b") for i, t in items] + [(200, None), (201, ""), (100, "x1")]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 22, 60])
def test_equals_direct_search(spark, made_up, monkeypatch, block_bytes):
    docs, items = made_up
    blocks = decontaminate.benchmark_blocks
    monkeypatch.setattr(decontaminate, "benchmark_blocks", lambda b: blocks(b, block_bytes))
    frame = spark.createDataFrame([(i, t, "odd") for i, t in docs], "doc_id long, text string, hits string")
    got = contamination(phrase_matches(frame, spark.createDataFrame(items, "item_id long, text string")))
    assert sorted(tuple(r) for r in got.collect()) == sorted((i, *direct(t, items)) for i, t in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(phrase_matches(docs, items)).first().n_hit == 0
    assert phrase_matches(docs.limit(0), items).count() == 0


def test_proximity_finds_a_phrase_with_an_inserted_word(spark):
    docs = spark.createDataFrame([(1, "red green very blue"), (2, "red green blue"), (3, "red blue")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    for slop, expected in ((0, {2}), (1, {1, 2})):
        found = phrase_matches(docs, items, slop=slop).where("size(hits) > 0")
        assert {r.document.doc_id for r in found.collect()} == expected
