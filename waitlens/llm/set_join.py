"""Near-duplicate documents by an exact, size-aware similarity join of word shingles.

Documents with equal shingle sets are one set from the start.  Two sets can only reach
the similarity if they share elements in a short prefix of one common order (frequent
shingles last), which gives each set its signatures:

* a small set (light) enumerates the pairs of its prefix, subsets of fixed size 2, which
  few other sets share;
* a large set (heavy) is listed under each single element of its prefix, and the inverted
  lists are scanned;
* sets just above the boundary do both, so that no pair across it is missed.

The boundary is where enumerating pairs starts to cost more than scanning the lists.
Shingles and signatures are both counted over the whole corpus first: the one finds passages
that many documents share, however thinly they are spread, the other leaves out signatures
that no two sets have in common before they are moved.

Lists are compared in steps.  First every set of a list is compared with a few hubs;
that joins most groups of near copies.  Then every set outside the list's main component
is compared with all members of other components.  Pairs within a component need no look,
so a large group of near copies never gives all its pairs, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm.components import connected_components
from waitlens.llm.filters import COUNTED, NumberFilter, counted, frequent_numbers, number_filter, table_places
from waitlens.llm.store import batch_rows, keep, whole_text
from waitlens.llm.words import mix, shingle_hashes, text_slices, word_hashes

SHINGLE = 5
PERCENT = 75
FREQUENT = 16
HUBS = 3
PAIR_BYTES = 1 << 25  # of whole sets that a task compares at a time
_RANGES = 1024


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    words, bounds = word_hashes(texts)
    return [np.unique(shingle_hashes(words[a:b], SHINGLE)) for a, b in zip(bounds[:-1], bounds[1:])]


def set_number(shingles: np.ndarray) -> int:
    """A 64-bit checksum of a set, as a signed number."""
    from xxhash import xxh3_64_intdigest
    return xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def least_overlap(size: int) -> int:
    """Elements that a set of ``size`` shares with any set similar to it."""
    return -(-PERCENT * size // 100)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and size of every document's set."""
    for batch in batches:
        ids = batch.column("doc_id")
        for first, texts in text_slices(batch):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, len(sets)), pa.array([set_number(s) for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64())], names=["doc_id", "set", "size"])


def _sets_of(batches: Iterator[pa.RecordBatch], chosen: NumberFilter) -> Iterator[list[np.ndarray]]:
    """The sets of the documents that the filter holds, one slice of texts at a time."""
    for batch in batches:
        ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for first, texts in text_slices(batch):
            texts = [t for t, held in zip(texts, chosen.holds(ids[first:first + len(texts)])) if held]
            if texts:
                yield shingle_sets(texts)


def _counted_shingles(representatives: Broadcast, places: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _sets_of(batches, representatives.value):
            yield counted(np.concatenate(sets), places)
    return run


def light_boundary(list_length: float) -> int:
    """The largest size at which pairs cost no more than scanned lists.

    A prefix of p elements gives p (p + 1) / 2 pairs, or p lists with ``list_length`` sets each.
    """
    size = 2
    while size < 200 and (size + 1 - least_overlap(size + 1) + 2) / 2 <= list_length:
        size += 1
    return size


def signatures(shingles: np.ndarray, frequent: np.ndarray, boundary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of a set, the place of each key's last element in the set's order, and the key's elements.

    ``frequent`` says which shingles are.
    """
    n = len(shingles)
    order = np.lexsort((shingles, frequent))
    ranked = shingles[order[:n - least_overlap(n) + 2]]
    keys, places, parts = [], [], []
    if 100 * boundary >= PERCENT * n:
        one, two = np.triu_indices(len(ranked), 1)
        keys.append(mix(ranked[one] ^ mix(ranked[two])))
        places.append(two)
        parts.append(np.full(len(one), 2))
    if n > boundary:
        single = ranked[:n - least_overlap(n) + 1]
        keys.append(single)
        places.append(np.arange(len(single)))
        parts.append(np.full(len(single), 1))
    return np.concatenate(keys), np.concatenate(places), np.concatenate(parts)


def _counted_keys(shared: Broadcast, boundary: int, places: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        representatives, frequent = shared.value
        for sets in _sets_of(batches, representatives):
            keys = [signatures(s, frequent.holds(s), boundary)[0] for s in sets if len(s) > 1]
            if keys:
                yield counted(np.concatenate(keys), places)
    return run


def _postings(shared: Broadcast, boundary: int):
    """Every set under those of its keys that other sets may have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        representatives, frequent, repeated = shared.value
        for sets in _sets_of(batches, representatives):
            out = []
            for s in sets:
                if len(s) > 1:
                    common = frequent.holds(s)
                    found = signatures(s, common, boundary)
                    keys, places, parts = (x[repeated.holds(found[0])] for x in found)
                    out.append((keys.view(np.int64), np.full(len(keys), set_number(s)), np.full(len(keys), len(s)),
                                np.full(len(keys), len(s) - np.count_nonzero(common)), places, parts))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), t) for c, t in zip(zip(*out), (
                        pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int8()))],
                    names=["key", "set", "size", "rare", "place", "parts"])
    return run


def _chosen_sets(chosen: Broadcast, name: str, content):
    """The sets of the documents in the filter, each as ``content`` makes of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _sets_of(batches, chosen.value):
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_number(s) for s in sets], pa.int64()),
                 pa.array([content(s) for s in sets], pa.binary())], names=["set", name])
    return run


def sketch(shingles: np.ndarray) -> bytes:
    """How many elements fall into each of 1024 ranges, up to 255."""
    return np.minimum(np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=_RANGES), 255).astype(
        np.uint8).tobytes()


def _similar_sketches(one: pd.DataFrame) -> np.ndarray:
    """Whether two sets can be similar: they share no more of a range than the smaller part there."""
    x, y = (np.frombuffer(b"".join(one[c]), np.uint8).reshape(-1, _RANGES) for c in ("x", "y"))
    both = np.minimum(x, y).sum(axis=1, dtype=np.int64)
    union = x.sum(axis=1, dtype=np.int64) + y.sum(axis=1, dtype=np.int64) - both
    return (100 * both >= PERCENT * union) | (x == 255).any(axis=1) | (y == 255).any(axis=1)


def _similar_sets(part: pd.DataFrame) -> np.ndarray:
    linked = np.zeros(len(part), dtype=bool)
    for i, (x, y) in enumerate(zip(part["x"], part["y"])):
        one, two = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = len(np.intersect1d(one, two, assume_unique=True))
        linked[i] = 100 * both >= PERCENT * (len(one) + len(two) - both)
    return linked


def similar_pairs(texts: DataFrame, firsts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Those of the candidate pairs (``a``, ``b``) whose whole sets are similar.

    Sketches rule out most other pairs first, so that few whole sets are moved.
    """
    spark = texts.sparkSession
    pairs = keep(candidates, "candidates")
    for name, content, test in (("sketches", sketch, _similar_sketches), ("sets", np.ndarray.tobytes, _similar_sets)):
        ends = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        ids = keep(firsts.join(ends, "set").where("first_id is not null"), "chosen")
        chosen = spark.sparkContext.broadcast(number_filter(ids, "first_id"))
        sets = keep(texts.mapInArrow(_chosen_sets(chosen, name, content), f"set long, {name} binary"), name)
        largest = sets.agg(F.max(F.octet_length(name))).first()[0] or 1

        def check(parts: Iterator[pd.DataFrame], test=test) -> Iterator[pd.DataFrame]:
            for part in parts:
                yield part.loc[test(part), ["a", "b"]]

        one = sets.select(F.col("set").alias("a"), F.col(name).alias("x"))
        two = sets.select(F.col("set").alias("b"), F.col(name).alias("y"))
        with batch_rows(spark, PAIR_BYTES // (2 * largest)):
            pairs = keep(pairs.join(one, "a").join(two, "b").mapInPandas(check, "a long, b long"), "similar")
    return pairs


def _may_link(a: str, b: str):
    """What the sizes and places of two sets under one key allow, counted from their first common element."""
    size = {s: F.col(f"{s}.size") for s in (a, b)}
    rest = F.least(*(size[s] - F.col(f"{s}.place") - 1 for s in (a, b))) + F.col(f"{a}.parts")
    return ((100 * F.least(*size.values()) >= PERCENT * F.greatest(*size.values()))
            & ((100 + PERCENT) * rest >= PERCENT * (size[a] + size[b])))


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("p.set", "q.set").alias("a"), F.greatest("p.set", "q.set").alias("b")).distinct()


def placed(lists: DataFrame, components: DataFrame) -> DataFrame:
    """The lists whose sets are not yet all in one component, with each set's component."""
    known = lists.join(components.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    of_list = Window.partitionBy("key")
    split = (known.withColumn("low", F.min("component").over(of_list)).withColumn("high", F.max("component").over(of_list))
             .where("low < high").drop("low", "high"))
    return keep(split, "placed")


def hub_pairs(lists: DataFrame) -> DataFrame:
    """Every set of a list with the list's hubs.

    Hubs are the sets with the fewest rare shingles: of a group of near copies those that were
    edited least, which are similar to most others.  Most lists are short, so hubs are chosen
    after the lists are dealt by key: candidates from every task would take more room than the
    lists.  Both sides of the join read all columns of complete rows and so share what was dealt.
    """
    lists = lists.where(" and ".join(f"{c} is not null" for c in lists.columns)).repartition("key")
    order = [F.min(F.struct("rare", F.xxhash64("set", F.lit(k)), "set", "size", "place", "parts")) for k in range(HUBS)]
    hubs = (lists.groupBy("key").agg(F.array(*order).alias("hubs")).select("key", F.explode("hubs").alias("h"))
            .select("key", "h.rare", "h.set", "h.size", "h.place", "h.parts").distinct())
    return _pairs(lists.alias("p").join(hubs.alias("q"), "key")
                  .where((F.col("p.set") != F.col("q.set")) & (F.col("p.rare") >= F.col("q.rare")) & _may_link("p", "q")))


def remaining_pairs(lists: DataFrame) -> DataFrame:
    """Pairs of different components, with at least one side outside the list's main component."""
    main = (lists.groupBy("key", "component").count().groupBy("key")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    outside = lists.join(main, "key").where(F.col("component") != F.col("main"))
    return _pairs(outside.alias("p").join(lists.alias("q"), "key")
                  .where((F.col("p.component") != F.col("q.component")) & _may_link("p", "q")))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Classes of documents connected by shingle sets with a Jaccard similarity of 0.75 or more.

    Returns per row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable
    by links.  A text of fewer than five words is one shingle; a null or empty text has none
    and is linked with nothing.  Repeated rows are copies; rows with a null id get the class
    of their text; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    context = docs.sparkSession.sparkContext
    rows = keep(texts.mapInArrow(_summaries, "doc_id long, set long, size long"), "shingle-sets")
    firsts = keep(rows.where("size > 0").groupBy("set").agg(F.min("doc_id").alias("first_id"), F.first("size").alias("size")),
                  "first-documents")
    representatives = number_filter(firsts.where("first_id is not null"), "first_id")

    # A shingle is frequent if it is in far more sets than share a place of the table by chance.
    total = firsts.agg(F.sum("size")).first()[0] or 0
    places = table_places(total)
    frequent = frequent_numbers(texts.mapInArrow(_counted_shingles(context.broadcast(representatives), places), COUNTED),
                                places, FREQUENT + 2 * total // places)
    boundary = light_boundary(frequent.mean_length)
    keys = context.broadcast((representatives, frequent.filter))
    repeated = frequent_numbers(texts.mapInArrow(_counted_keys(keys, boundary, places), COUNTED), places, 2)
    shared = context.broadcast((representatives, frequent.filter, repeated.filter))
    lists = keep(texts.mapInArrow(_postings(shared, boundary),
                                  "key long, set long, size int, rare int, place int, parts byte"), "lists")

    links = similar_pairs(texts, firsts, hub_pairs(lists))
    links = links.union(similar_pairs(texts, firsts, remaining_pairs(placed(lists, connected_components(links)))))
    components = connected_components(links)

    member = firsts.join(components.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = keep(member.join(smallest, "component").select("set", "component_id"), "classes")
    return (rows.join(classes, "set", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
