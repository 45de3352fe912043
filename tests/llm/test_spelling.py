"""Spelling variants, compared with a plain search."""

import os
import re
import zlib
from collections import Counter, defaultdict

from waitlens.llm.spelling import near_words, spelling_variants


def one_edit(word: str, letters) -> set[str]:
    out = {word[:i] + word[i + 1:] for i in range(len(word))}
    for c in letters:
        out |= {word[:i] + c + word[i:] for i in range(len(word) + 1)}
        out |= {word[:i] + c + word[i + 1:] for i in range(len(word))}
    return out - {word}


def plain_variants(docs, min_count=5, ratio=5):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= min_count}
    letters = set("".join(words))
    near = {w: one_edit(w, letters) & words.keys() for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * n else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def found(frame, **options):
    rows = [tuple(r) for r in spelling_variants(frame, **options).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_table(spark, sf001):
    frame = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    docs = [(r.doc_id, r.text) for r in frame.select("doc_id", "text").collect()]
    expected = plain_variants(docs)
    assert found(frame) == expected
    assert any(form for _, form, *_ in expected)


def test_letters_of_all_kinds_and_long_words(spark):
    long = "ab" * 12
    texts = ["Garden gardens gardeN gardeñ Étoileé ÉtoileÉ etoilee garrden gaarden aaaaaa aaaaaaa aaaaaaaa baaaaaa",
             f"{long} {long}a {long[1:]} {long[:13]}x{long[14:]} {long[:7]}{long[8:]} " + "garden " * 40]
    docs = [(i, t) for i in range(8) for t in texts] + [(None, texts[0]), (3, None), (4, "")]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n int, word string")
    assert found(frame) == plain_variants(docs)
    assert found(frame, min_count=1, min_ratio=2) == plain_variants(docs, 1, 2)
    assert spelling_variants(frame.limit(0)).count() == 0


def test_chain_of_forms_leads_to_the_last(spark):
    counts = {"flower": 700, "flowerr": 130, "flowerrx": 25, "flowerrxy": 5}
    frame = spark.createDataFrame([(None, " ".join([w] * n)) for w, n in counts.items()], "doc_id long, text string")
    roots = {r.word: r.root for r in spelling_variants(frame).collect()}
    assert roots == dict.fromkeys(counts, "flower")


def test_pairs_are_those_of_one_edit(spark):
    words = ["abcdef", "abcdeg", "xbcdef", "abcdeff", "bcdefg", "abcdefgh", "aabcdef", "abccdef", "zzzzzz"]
    expected = defaultdict(set)
    for w in words:
        expected[w] = one_edit(w, "abcdefghxz") & set(words)
    pairs = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert sorted(map(tuple, pairs)) == sorted((w, v) for w in words for v in expected[w])
