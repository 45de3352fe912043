"""Repeated passages go from later documents, and nothing else does."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from waitlens.llm.line_dedup import aligned_blocks, longest_run, without_repeats

PASSAGE = [" ".join(f"w{i}x{k}" for k in range(15)) for i in range(4)]


def frame(spark, docs):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in docs], "doc_id long, text string, doc int, blocks string")


def result(spark, docs, **options):
    return {r.doc_id: r.text for r in without_repeats(frame(spark, docs), **options).collect()}


def test_a_repeated_passage_goes_from_later_documents(spark):
    passage = "\n".join(PASSAGE)
    docs = [(1, f"own one\n{passage}\nend one"), (2, f"own two\n\n{passage}\n\nend two"), (3, passage),
            (4, f"{PASSAGE[0]}\nbetween\n{PASSAGE[1]}"), (5, f"own five\n{PASSAGE[2]}\n{PASSAGE[3]}\n{PASSAGE[0]}")]
    got = result(spark, docs, min_words=30)
    assert got == {1: docs[0][1], 2: "own two\n\n\nend two", 3: "", 4: docs[3][1],
                   5: f"own five\n{PASSAGE[0]}"}


def test_every_line_stays_somewhere_and_clean_documents_are_untouched(spark):
    rng = random.Random(2)
    pool = [" ".join(rng.choices("abcdefgh", k=rng.choice([3, 12, 45]))) + f" {i}" for i in range(40)]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 12)))) for i in range(200)]
    docs += [(1000 + i, f"clean {i}\n{pool[0]}") for i in range(20)]
    got = result(spark, docs)
    assert {line for _, t in docs for line in t.split("\n")} == {line for t in got.values() for line in t.split("\n")} - {""}
    long = [line for t in got.values() for line in set(t.split("\n")) if len(line.split()) > 40]
    assert len(long) == len(set(long))
    assert all(got[i] == t for i, t in docs if i >= 1000 and len(pool[0].split()) < 40)


def test_a_passage_goes_though_its_lines_also_stand_alone_in_earlier_documents(spark):
    a, b = (" ".join(f"{c}{k}" for k in range(25)) for c in "ab")
    docs = [(1, a), (2, f"{a}\n{b}"), (3, f"{a}\n{b}"), (4, f"{b}\nown\n{a}\n{b}")]
    assert result(spark, docs) == {1: a, 2: f"{a}\n{b}", 3: "", 4: f"{b}\nown"}


def test_exactly_the_lines_of_repeated_passages_go(spark):
    rng = random.Random(5)
    pool = [" ".join([f"l{i}"] * rng.choice([1, 3, 6, 11])) for i in range(6)]
    docs = [(i, rng.choices(pool, k=rng.randint(1, 14))) for i in range(150)]
    expected, seen = {}, set()
    for i, lines in docs:
        runs = {(a, b): tuple(lines[a:b]) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)
                if sum(len(line.split()) for line in lines[a:b]) >= 12}
        gone = {k for (a, b), run in runs.items() if run in seen for k in range(a, b)}
        expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
        seen.update(runs.values())
    assert result(spark, [(i, "\n".join(lines)) for i, lines in docs], min_words=12) == expected


@settings(max_examples=200, deadline=None)
@given(st.permutations(range(9)), st.integers(0, 8))
def test_longest_run(other, drop):
    shared = [(i, i, other[i], 1) for i in range(9) if i != drop]
    best = [1] * len(shared)
    for i, row in enumerate(shared):
        best[i] += max((best[j] for j in range(i) if shared[j][2] < row[2]), default=0)
    run = longest_run(shared)
    assert len(run) == max(best)
    assert run == sorted(run) and [r[2] for r in run] == sorted(r[2] for r in run)


def test_moved_passages_are_found():
    assert aligned_blocks([(0, 0, 7, 50), (1, 2, 8, 5), (2, 3, 1, 50), (3, 4, 4, 9)]) == [(3, 3), (0, 2)]


def test_odd_rows(spark):
    docs = [(1, None), (None, "\n".join(PASSAGE)), (2, ""), (3, "\n".join(PASSAGE)), (3, "\n".join(PASSAGE)), (4, "a\n" * 5000)]
    rows = without_repeats(frame(spark, docs)).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in rows) == sorted((str(i), str(t)) for i, t in docs)
    assert rows[0].asDict().keys() == {"doc_id", "text", "doc", "blocks", "removed_lines"}
    assert without_repeats(frame(spark, docs).limit(0)).count() == 0
