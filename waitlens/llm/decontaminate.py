"""Find benchmark passages in a corpus with a positional inverted index.

The index is distributed by document: every task indexes the word positions of
its own documents, term by term.  The benchmark is a query set, sent to all tasks
in blocks of bounded size.  A phrase is found by taking the positions of its
rarest term and intersecting them, shifted by the terms' offsets, with the
positions of the other terms from rare to frequent.  With ``slop`` above 0 a term
may stand that many words from its place, which gives proximity matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitlens.llm.store import whole_text
from waitlens.llm.words import ALPHANUMERIC, text_slices, word_hashes

WINDOW = 10
BLOCK_BYTES = 4 << 20

_HIT = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("length", T.LongType())])
_ARROW_HITS = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))


def phrases(items: list[tuple[str, str]], window: int = WINDOW) -> list[tuple[np.ndarray, list[str]]]:
    """Distinct runs of ``window`` words with the items holding them; a shorter item is one run."""
    found: dict[bytes, tuple[np.ndarray, set[str]]] = {}
    words, bounds = word_hashes([(t or "").encode() for _, t in items], ALPHANUMERIC)
    for (item, _), lo, hi in zip(items, bounds[:-1], bounds[1:]):
        for at in range(lo, max(lo, hi - window) + 1) if hi > lo else ():
            run = words[at:min(at + window, hi)]
            found.setdefault(run.tobytes(), (run, set()))[1].add(item)
    return [(run, sorted(ids)) for run, ids in found.values()]


class PhraseIndex:
    """Word positions of some documents, for the terms of a query set."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms  # sorted and distinct

    def build(self, words: np.ndarray) -> None:
        place = np.searchsorted(self.terms, words)
        place[place == len(self.terms)] = 0
        at = np.flatnonzero(self.terms[place] == words)
        order = np.argsort(place[at], kind="stable")
        self.positions = at[order]
        self.first = np.searchsorted(place[at][order], np.arange(len(self.terms) + 1))

    def find(self, run: np.ndarray, slop: int = 0) -> np.ndarray:
        """Start positions of the phrase whose terms have the numbers ``run``."""
        counts = self.first[run + 1] - self.first[run]
        if not counts.all():
            return self.positions[:0]
        starts = None
        for k in np.argsort(counts, kind="stable"):
            listed = self.positions[self.first[run[k]]:self.first[run[k] + 1]] - k
            if starts is None:
                starts = listed
                continue
            near = np.searchsorted(listed, starts - slop)
            inside = near < len(listed)
            inside[inside] = listed[near[inside]] <= starts[inside] + slop
            starts = starts[inside]
            if not len(starts):
                break
        return starts


def _search(block, slop: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = block.value
        terms = np.unique(np.concatenate([q for q, _ in queries])) if queries else np.zeros(0, np.uint64)
        numbered = [(np.searchsorted(terms, q), ids) for q, ids in queries]
        index = PhraseIndex(terms)
        for batch in batches:
            hits: list[list] = batch.column("hits").to_pylist()
            n_words: list[int] = []
            documents = pa.RecordBatch.from_struct_array(batch.column("document"))
            for first, texts in text_slices(documents, size=1 << 25):
                words, bounds = word_hashes(texts, ALPHANUMERIC)
                n_words.extend(np.diff(bounds).tolist())
                if not queries or not len(words):
                    continue
                index.build(words)
                for run_, ids in numbered:
                    starts = index.find(run_, slop)
                    if not len(starts):
                        continue
                    doc = np.searchsorted(bounds, starts, side="right") - 1
                    fits = (starts >= 0) & (starts + len(run_) <= bounds[np.minimum(doc + 1, len(texts))])
                    for d, s in zip(doc[fits].tolist(), (starts - bounds[doc])[fits].tolist()):
                        hits[first + d].extend({"item_id": i, "start": s, "length": len(run_)} for i in ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(n_words, pa.int64()), pa.array(hits, _ARROW_HITS)],
                names=["document", "n_words", "hits"])
    return run


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in parts of about ``block_bytes``, one at a time."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             whole_text().alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // block_bytes
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()]


def phrase_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Every document with its number of words and all places where a benchmark phrase stands.

    Returns ``document`` (the whole row), ``n_words`` and ``hits``, an array of (item_id, start
    word, length).  Words are runs of letters, digits and non-ASCII characters, with A-Z read
    as a-z.  Null texts have no words and no hits; repeated documents are searched each;
    without benchmark items nothing is hit.
    """
    found = docs.select(F.struct("*").alias("document"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(T.ArrayType(_HIT)).alias("hits"))
    schema, context = found.schema, docs.sparkSession.sparkContext
    for items in benchmark_blocks(benchmark):
        found = found.mapInArrow(_search(context.broadcast(phrases(items, window)), slop), schema)
    return found


def contamination(matches: DataFrame) -> DataFrame:
    """Per document: words, words inside any hit, items found with a digest, and the verdict."""
    spans = F.array_sort(F.transform("hits", lambda h: F.struct(
        h["start"].alias("start"), (h["start"] + h["length"]).alias("end"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(a["end"], s["start"]))).alias("n"),
            F.greatest(a["end"], s["end"]).alias("end")))
    items = F.array_sort(F.array_distinct(F.col("hits.item_id")))
    return matches.select(
        "document.doc_id", "n_words", covered["n"].alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
