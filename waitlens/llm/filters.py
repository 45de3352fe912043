"""Filters over 64-bit numbers, small enough to send to every task.

A filter is a bitmap with a bound on its size.  It holds every number that was put in and,
the fuller it is, some others, so it may only rule numbers out.  It is filled either from a
column, or from counts of many numbers: tasks count theirs by place in a table, in which
several numbers may share a place, and the blocks of the table are summed up apart.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 27  # 16 MB
COUNTED = "block long, places binary, counts binary"
_BLOCK_BITS = 16


class NumberFilter:
    def __init__(self, words: np.ndarray):
        self.words, self.bits = words, 64 * len(words)

    def holds(self, numbers: np.ndarray) -> np.ndarray:
        at = numbers % np.uint64(self.bits)
        word = self.words.view(np.uint64)[(at >> np.uint64(6)).astype(np.int64)]
        return (word >> (at % np.uint64(64))) & np.uint64(1) == 1


def number_filter(rows: DataFrame, column: str) -> NumberFilter:
    """A filter for the numbers of a column."""
    count = rows.count()
    bits = min(MAX_BITS, 1 << max(12, (16 * count).bit_length()))
    key = F.pmod(F.col(column), F.lit(bits))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(key, F.lit(64)).cast("int"))
    found = rows.groupBy(F.shiftright(key, 6).alias("at")).agg(F.bit_or(one).alias("word")).toArrow()
    words = np.zeros(bits // 64, dtype=np.int64)
    words[found["at"].to_numpy()] = found["word"].to_numpy()
    return NumberFilter(words)


def table_places(numbers: int) -> int:
    """Places of a table that counts so many numbers: one each, up to the bound."""
    return min(MAX_BITS, 1 << max(_BLOCK_BITS, numbers.bit_length()))


def counted(numbers: np.ndarray, places: int) -> pa.RecordBatch:
    """The numbers of one task by their place in the table, in one row a block (see ``COUNTED``)."""
    at, counts = np.unique(numbers % np.uint64(places), return_counts=True)
    block = (at >> np.uint64(_BLOCK_BITS)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(block, prepend=-1))
    return pa.RecordBatch.from_arrays(
        [pa.array(block[cuts]), *(pa.array([x.tobytes() for x in np.split(column, cuts)[1:]], pa.binary())
                                  for column in (at.astype("<u2"), counts.astype("<u4")))],
        names=["block", "places", "counts"])


def _summed(min_count: int):
    def run(parts: pa.Table) -> pa.Table:
        total = np.zeros(1 << _BLOCK_BITS, dtype=np.int64)
        for places, counts in zip(parts.column("places").to_pylist(), parts.column("counts").to_pylist()):
            total[np.frombuffer(places, "<u2")] += np.frombuffer(counts, "<u4")
        enough = total >= min_count
        rest = total[~enough].astype(float)
        return pa.table({"block": parts.column("block")[:1], "held": [int(total[enough].sum())],
                         "rest": [float(rest.sum())], "squares": [float(np.square(rest).sum())],
                         "bits": [np.packbits(enough, bitorder="little").tobytes()]})
    return run


class Frequent(NamedTuple):
    """A filter for frequent numbers, the occurrences of those it holds, and the mean list length of others."""
    filter: NumberFilter
    held: int
    mean_length: float


def frequent_numbers(counts: DataFrame, places: int, min_count: int) -> Frequent:
    """All numbers that occur at least ``min_count`` times in the ``counts`` of all tasks."""
    blocks = counts.groupBy("block").applyInArrow(
        _summed(min_count), "block long, held long, rest double, squares double, bits binary").toArrow().to_pydict()
    words = np.zeros((places >> _BLOCK_BITS, 1 << (_BLOCK_BITS - 6)), dtype=np.int64)
    for block, bits in zip(blocks["block"], blocks["bits"]):
        words[block] = np.frombuffer(bits, np.int64)
    rest = math.fsum(blocks["rest"])
    # Numbers that share a place by chance add their mean number to every list.
    length = math.fsum(blocks["squares"]) / rest - rest / places if rest else 1.0
    return Frequent(NumberFilter(words.ravel()), sum(blocks["held"]), max(1.0, length))
