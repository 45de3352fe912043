"""Remove passages that repeat an earlier document, by pairwise alignment of lines.

A passage is a run of adjacent lines with enough words.  For every line, the shortest such
run that begins there and the one that ends there are hashed; together they cover every
longer passage.  A run that several documents share points from each of them to the first
document that has it, so a run in n documents makes n - 1 pairs, never all pairs, and
frequent lines need no cap.  The shared lines of each pair are aligned as in patience diff,
in the longest run that keeps both orders, then in passages that moved.  Blocks of adjacent
aligned lines are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.store import keep

MIN_WORDS = 40  # shorter repeats (licence lines, headings, common phrases) belong to their documents
BATCH_RUNS = 1 << 16


def shortest_runs(words: list[int], min_words: int) -> list[tuple[int, int]]:
    """Start and end of the shortest runs with ``min_words`` that begin or end at each line."""
    total = list(accumulate(words, initial=0))
    begin = {(a, bisect_left(total, total[a] + min_words)) for a in range(len(words))}
    end = {(bisect_right(total, total[b] - min_words) - 1, b) for b in range(1, len(total))}
    return sorted((a, b) for a, b in begin | end if a >= 0 and b < len(total))


def _runs(min_words: int):
    """Hashed runs with the place of their first line among those with words, and all their lines."""
    def batch_of(out: tuple[list, ...]) -> pa.RecordBatch:
        numbers = pa.list_(pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.int32(), numbers, numbers))],
            names=["doc", "hash", "place", "lines", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_digest, xxh3_64_intdigest
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [], [])
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                split = [(i, w) for i, w in enumerate(map(str.split, text.as_py().split("\n"))) if w]
                lines, words = [i for i, _ in split], [len(w) for _, w in split]
                hashes = b"".join(xxh3_64_digest(" ".join(w).encode("utf-8", "surrogatepass")) for _, w in split)
                for a, b in shortest_runs(words, min_words):
                    hashed = xxh3_64_intdigest(hashes[8 * a:8 * b]) - (1 << 63)
                    for column, value in zip(out, (doc, hashed, a, lines[a:b], words[a:b])):
                        column.append(value)
                    if len(out[0]) == BATCH_RUNS:
                        yield batch_of(out)
                        out = ([], [], [], [], [])
            yield batch_of(out)
    return run


Shared = tuple[int, int, int, int]  # place here, line here, place in the other document, words


def longest_run(shared: list[Shared]) -> list[Shared]:
    """The most lines that stand in the same order in both documents, found with patience piles."""
    ends: list[int] = []  # the smallest other place that ends a run of each length
    tops: list[int] = []
    back = [-1] * len(shared)
    for i, (_, _, other, _) in enumerate(shared):
        pile = bisect_left(ends, other)
        back[i] = tops[pile - 1] if pile else -1
        ends[pile:pile + 1] = [other]
        tops[pile:pile + 1] = [i]
    run, i = [], tops[-1] if tops else -1
    while i >= 0:
        run.append(shared[i])
        i = back[i]
    return run[::-1]


def passages(shared: Iterable[Shared]) -> list[list[Shared]]:
    """The shared lines in blocks that are adjacent in both documents."""
    blocks: list[list[Shared]] = []
    last = None
    for row in sorted(shared, key=lambda r: (r[0] - r[2], r[0])):
        if last and row[0] == last[0] + 1 and row[2] == last[2] + 1:
            blocks[-1].append(row)
        else:
            blocks.append([row])
        last = row
    return blocks


def aligned_blocks(shared: Iterable[Shared], min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """First and last line of each block that stands in both documents.

    Blocks are taken from the longest run first, then whole from the passages that it leaves
    out or breaks up, which moved or are repeated.
    """
    shared = sorted(shared)
    aligned = set(longest_run(shared))
    blocks = passages(aligned) + [b for b in passages(shared) if not aligned.issuperset(b)]
    return [(b[0][1], b[-1][1]) for b in blocks if sum(r[3] for r in b) >= min_words]


def repeated_blocks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document (``doc``) the blocks of lines (``first``, ``last``) that an earlier one has."""
    runs = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                .where("doc_id is not null and text is not null")
                .mapInArrow(_runs(min_words), "doc long, hash long, place int, lines array<int>, words array<int>"), "runs")
    first = (runs.groupBy("hash").agg(F.min(F.struct("doc", "place")).alias("first"), F.max("doc").alias("last_doc"))
             .where(F.col("last_doc") > F.col("first.doc"))
             .select("hash", F.col("first.doc").alias("earlier"), F.col("first.place").alias("other")))
    pairs = (runs.join(first, "hash").where(F.col("doc") > F.col("earlier"))
             .groupBy("doc", "earlier")
             .agg(F.collect_list(F.struct("place", "other", "lines", "words")).alias("shared")))

    @F.pandas_udf("array<struct<first:int,last:int>>")
    def align(shared: pd.Series) -> pd.Series:
        return pd.Series([[{"first": a, "last": b} for a, b in aligned_blocks(
            {(r["place"] + k, int(line), r["other"] + k, int(words)) for r in runs
             for k, (line, words) in enumerate(zip(r["lines"], r["words"]))}, min_words)] for runs in shared],
            dtype="object")

    return (pairs.select("doc", F.explode(align("shared")).alias("block"))
            .groupBy("doc").agg(F.collect_set("block").alias("blocks")))


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All rows of ``docs`` with repeated blocks cut from ``text``, and ``removed_lines``.

    The earlier document, by ``doc_id``, keeps its text.  Rows with a null id or text pass
    unchanged, as do repeated rows of one id, which are one document; a document that is
    wholly repeated gets an empty text.  All columns are kept, whatever their names;
    ``removed_lines`` replaces one of that name.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc"))
    found = rows.join(repeated_blocks(docs, min_words), "doc", "left")
    lines = F.split("row.text", "\n")
    left = F.filter(lines, lambda line, i: ~F.exists(
        "blocks", lambda b: (i >= b["first"]) & (i <= b["last"])))
    cut = F.col("blocks").isNotNull()
    result = found.select("row", F.when(cut, F.array_join(left, "\n")).otherwise(F.col("row.text")).alias("left"),
                          F.when(cut, F.size(lines) - F.size(left)).otherwise(0).alias("removed_lines"))
    return result.select(*(F.col("left").alias("text") if c == "text" else F.col("row").getField(c).alias(c)
                           for c in docs.columns if c != "removed_lines"), "removed_lines")
