"""Phrases that belong together, compared with a plain count of all phrases."""

import os
import re
from collections import Counter, defaultdict

import pytest

from waitlens.llm.collocations import collocations, scored


def plain_collocations(docs, min_count, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for size in range(1, min(5, len(words) - i) + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    rows = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if n >= min_count and len(p) > 1}
        inside = {p[i:j] for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and n >= found[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("group_suffixes", [1 << 20, 1 << 12, 64])
def test_table(spark, tiny, group_suffixes):
    frame = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    docs = [(r.lang, r.text) for r in frame.select("lang", "text").collect()]
    expected = plain_collocations(docs, 8, 300)
    found = collocations(frame, min_count=8, top=300, group_suffixes=group_suffixes)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 100


def test_odd_rows(spark):
    rows = [(None, "a b c d e f g, É B. a\tb a  b"), ("en", "A b c d e f\x0ba b c!a b c d e"), ("en", None), ("en", ""),
            ("und", "x y z x y z " * 40), (None, "a a a a a a a")]
    frame = spark.createDataFrame([(lang, text, 0, "n") for lang, text in rows], "lang string, text string, n int, word string")
    for min_count in (1, 2, 5):
        assert sorted(map(tuple, collocations(frame, min_count, group_suffixes=4).collect())) == plain_collocations(rows, min_count)
    assert collocations(frame.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    big = 6_000_000_000_000
    phrases = spark.createDataFrame([([1], big), ([2], big - 1), ([1, 2], big - 7)], "words array<long>, n long")
    row = scored(phrases, spark.createDataFrame([(1, 9 * big)], "number long, total long")).first()
    assert row.score == 1000 * (big - 7) * 9 * big // (big * (big - 1))
