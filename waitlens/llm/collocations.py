"""Phrases whose words occur together more often than apart, from truncated suffix trees.

Every word of a text begins a suffix, cut after five words.  The suffixes are partitioned
vertically, by the words they begin with: a beginning with more suffixes than fit into the
memory of one task is extended by one word, until all of them fit, and the beginnings are
dealt over groups of bounded size.  Each group is one subtree of the suffix tree, built on
its own by sorting; a phrase occurs as often as its node has leaves.

A phrase is no more frequent than any pair of adjacent words in it.  Pairs are therefore
counted first, in a table of bounded size in which several may share a place, and suffixes
end before the first pair that is too rare.  Equal suffixes are counted where they are read,
so a frequent phrase is no hot spot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm.filters import COUNTED, NumberFilter, counted, frequent_numbers, number_filter, table_places
from waitlens.llm.store import keep, whole_text
from waitlens.llm.words import classes, mix, text_slices, word_hashes

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
GROUP_SUFFIXES = 1 << 20
ENDS = b".,;:!?\n\v\f\r"  # no phrase reaches over these
NO_LANGUAGE = "und"
_HELD_PHRASES = 1 << 20
_WORDS = classes(b" \t" + ENDS)
_ENDS = classes(ENDS)


def numbered_words(texts: list[bytes], langs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word of the texts, by language, and the number of the piece it stands in."""
    from xxhash import xxh3_64_intdigest
    words, bounds = word_hashes(texts, _WORDS)
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    inside = _WORDS[data] != 0
    begins = inside & ~np.concatenate([[False], inside[:-1]])
    pieces = np.cumsum(_ENDS[data] == 0)[begins]
    salt = np.array([xxh3_64_intdigest(x.encode()) for x in langs], dtype=np.uint64)
    return mix(words ^ np.repeat(salt, np.diff(bounds))), pieces


def _lang() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE))


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blank = bytes.maketrans(ENDS + b"\t", b" " * (len(ENDS) + 1))
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, texts in text_slices(batch):
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(langs[first:], texts):
                by_lang.setdefault(lang, []).append(text)
            for lang, same in by_lang.items():
                words = Counter(b" ".join(same).lower().translate(blank).split(b" "))
                words.pop(b"", None)
                distinct = list(words)
                numbers, _ = numbered_words([b" ".join(distinct)], [lang])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(distinct), pa.string()), pa.array(distinct, pa.binary()).cast(pa.string()),
                     pa.array(numbers.view(np.int64)), pa.array(words.values(), pa.int64())],
                    names=["lang", "word", "number", "n"])


def extend(node: np.ndarray | int, words: np.ndarray) -> np.ndarray:
    """Numbers of the tree nodes one word below ``node``; the root is 0."""
    return mix(np.uint64(node) * np.uint64(3) + words + np.uint64(1))


def word_pairs(texts: list[bytes], langs: list[str], frequent: NumberFilter) -> tuple[np.ndarray, ...]:
    """All words of the texts, the places where a pair of frequent words begins, and the pairs' nodes."""
    words, pieces = numbered_words(texts, langs)
    known = frequent.holds(words)
    first = np.flatnonzero(known[:-1] & known[1:] & (pieces[:-1] == pieces[1:]))
    return words, first, extend(extend(0, words[first]), words[first + 1])


def _counted_pairs(frequent: Broadcast, places: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, texts in text_slices(batch):
                yield counted(word_pairs(texts, langs[first:first + len(texts)], frequent.value)[2], places)
    return run


def suffixes(texts: list[bytes], langs: list[str], filters: tuple[NumberFilter, NumberFilter]
             ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes of two to five words in frequent pairs, filled up with 0, and how often each occurs."""
    words, first, node = word_pairs(texts, langs, filters[0])
    first = first[filters[1].holds(node)]
    paired = np.zeros(len(words) + MAX_WORDS, dtype=bool)
    paired[first] = True
    table = np.zeros((len(first), MAX_WORDS), dtype=np.uint64)
    table[:, 0] = words[first]
    inside, node = np.ones(len(first), dtype=bool), extend(0, table[:, 0])
    for k in range(1, MAX_WORDS):
        inside &= paired[first + k - 1]
        table[inside, k] = words[first[inside] + k]
        node = extend(node, table[:, k])
    _, at, counts = np.unique(node, return_index=True, return_counts=True)
    return table[at], counts


def beginnings(table: np.ndarray, large: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shortest beginning of every suffix that is not among the ``large`` ones: its length and node.

    ``large`` has the sorted nodes of one, two and more words.  The length is 0 where the suffix ends before.
    """
    node = extend(0, table[:, 0])
    length, open_ = np.ones(len(table), dtype=np.int64), np.ones(len(table), dtype=bool)
    for k, nodes in enumerate(large, 1):
        at = np.searchsorted(nodes, node)
        open_ &= (at < len(nodes)) & (nodes[np.minimum(at, len(nodes) - 1)] == node) if len(nodes) else False
        node = np.where(open_, extend(node, table[:, k]), node)
        length = np.where(open_, np.where(table[:, k] != 0, k + 1, 0), length)
        open_ &= table[:, k] != 0
    return length, node


def _slices(batches: Iterator[pa.RecordBatch], filters: tuple[NumberFilter, NumberFilter]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, texts in text_slices(batch):
            table, counts = suffixes(texts, langs[first:first + len(texts)], filters)
            if len(table):
                yield table, counts


def _phrases(table: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Rows of equally long phrases with their counts."""
    size = table.shape[1]
    words = pa.ListArray.from_arrays(np.arange(0, table.size + 1, size, dtype=np.int32),
                                     pa.array(np.ascontiguousarray(table).view(np.int64).ravel()))
    return pa.RecordBatch.from_arrays([words, pa.array(counts.astype(np.int64))], names=["words", "n"])


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Equally long phrases and their counts, each phrase once."""
    table, counts = (np.concatenate(x) for x in zip(*parts))
    node: np.ndarray | int = 0
    for words in table.T:
        node = extend(node, words)
    _, first, same = np.unique(node, return_index=True, return_inverse=True)
    return table[first], np.bincount(same, weights=counts)


def _extensions(shared: Broadcast):
    """Occurrences of the beginnings one word longer than the longest large ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, large = shared.value
        size, held = len(large) + 1, []
        for table, counts in _slices(batches, filters):
            chosen = beginnings(table, large)[0] == size
            held = [merged([*held, (table[chosen, :size], counts[chosen])])]
            if len(held[0][0]) > _HELD_PHRASES:
                yield _phrases(*held.pop())
        if held:
            yield _phrases(*held.pop())
    return run


def _dealt_suffixes(shared: Broadcast, groups: int):
    """The suffixes of each group in one row a slice of texts, as places in a list of their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, large = shared.value
        for table, counts in _slices(batches, filters):
            length, node = beginnings(table, large)
            group = np.where(length > 0, length * groups + (node % np.uint64(groups)).astype(np.int64), -1)
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
            out: tuple[list, ...] = ([], [], [], [])
            for rows in np.split(order, cuts)[1:]:
                words, places = np.unique(table[rows], return_inverse=True)
                for column, value in zip(out, (int(group[rows[0]]), words.tobytes(), places.astype(
                        "<u2" if len(words) <= 1 << 16 else "<u4").tobytes(), counts[rows].astype("<u4").tobytes())):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), *(pa.array(c, pa.binary()) for c in out[1:])],
                names=["group", "words", "places", "counts"])
    return run


def frequent_nodes(table: np.ndarray, counts: np.ndarray, first: int, min_count: int
                   ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of ``first`` and more words in the tree of the given suffixes, with their leaves, length by length."""
    node: np.ndarray | int = 0
    for size in range(1, MAX_WORDS + 1):
        node = extend(node, table[:, size - 1])
        if size < first:
            continue
        _, at, same = np.unique(node, return_index=True, return_inverse=True)
        leaves = np.bincount(same, weights=counts)
        enough = leaves >= min_count
        yield table[at[enough], :size], leaves[enough]
        if size < MAX_WORDS:
            below = enough[same] & (table[:, size] != 0)
            table, counts, node = table[below], counts[below], node[below]


def _subtree(groups: int, min_count: int):
    def run(parts: pa.Table) -> pa.Table:
        tables, counts = [], []
        for words, places, n in zip(*(parts.column(c).to_pylist() for c in ("words", "places", "counts"))):
            counts.append(np.frombuffer(n, "<u4"))
            width = len(places) // (len(counts[-1]) * MAX_WORDS)
            tables.append(np.frombuffer(words, np.uint64)[np.frombuffer(places, f"<u{width}")].reshape(-1, MAX_WORDS))
        length = parts.column("group")[0].as_py() // groups
        return pa.Table.from_batches([_phrases(*nodes) for nodes in frequent_nodes(
            np.concatenate(tables), np.concatenate(counts), max(2, length), min_count)])
    return run


def phrase_counts(docs: DataFrame, words: DataFrame, min_count: int = MIN_COUNT,
                  group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Phrases of one to five words (``words``, by number) that occur at least ``min_count`` times, and ``n``.

    ``words`` has the ``number`` and occurrences ``n`` of all frequent words.
    """
    texts = docs.select(_lang().alias("lang"), whole_text().alias("text"))
    context = docs.sparkSession.sparkContext
    total = words.agg(F.sum("n")).first()[0] or 0
    frequent, places = number_filter(words, "number"), table_places(total)
    pairs = frequent_numbers(texts.mapInArrow(_counted_pairs(context.broadcast(frequent), places), COUNTED), places, min_count)
    filters = frequent, pairs.filter
    # No more than a few million beginnings can exceed the second bound, so their list stays small.
    limit = max(group_suffixes // 2, total >> 22, min_count)
    found = [words.select(F.array("number").alias("words"), "n")]
    large: list[np.ndarray] = []
    while len(large) < MAX_WORDS - 1:
        over = found[-1].where(F.col("n") > limit).select("words").toArrow()["words"].combine_chunks().flatten()
        if not len(over):
            break
        table, node = over.to_numpy().view(np.uint64).reshape(-1, len(large) + 1), 0
        for k in range(len(large) + 1):
            node = extend(node, table[:, k])
        large.append(np.sort(node))
        longer = texts.mapInArrow(_extensions(context.broadcast((filters, large))), "words array<long>, n long")
        found.append(keep(longer.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") > limit), "beginnings"))
    groups = 1 + pairs.held // group_suffixes
    dealt = texts.mapInArrow(_dealt_suffixes(context.broadcast((filters, large)), groups),
                             "group long, words binary, places binary, counts binary")
    trees = dealt.groupBy("group").applyInArrow(_subtree(groups, min_count), "words array<long>, n long")
    for phrases in found:
        trees = trees.union(phrases)
    return keep(trees, "phrases")


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words or more with the counts and score of their weakest cut.

    ``totals`` gives the occurrences of all words (``total``) by the number of a phrase's first word.
    """
    size = F.size("words")
    cuts = (phrases.where(size > 1).select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .withColumn("left", F.slice("words", 1, F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, size)))
    whole = "decimal(19,0)"
    score = F.expr(f"(cast(1000 * a as {whole}) * cast(total as decimal(18,0))) div "
                   "(cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    return (cuts.join(phrases.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
            .join(phrases.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
            .withColumn("number", F.col("words")[0]).join(totals, "number").withColumn("score", score)
            .groupBy("words").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))
            .select("words", "cut.*"))


def without_parts(phrases: DataFrame) -> DataFrame:
    """Leave out phrases that only occur within a longer one.

    A phrase within one that is longer by several words is also within one longer by one word,
    which occurs at least as often, so these suffice.
    """
    size = F.size("words")
    parts = (phrases.where(size > 2).select("a", F.explode(F.array(
        F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words"))
        .groupBy("words").agg(F.max("a").alias("longer")))
    return phrases.join(parts, "words", "left").where(F.coalesce(F.col("longer") < F.col("a"), F.lit(True))).drop("longer")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP,
                 group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The phrases of two to five words that belong together most, for every language.

    Returns ``lang``, ``rank``, ``phrase``, its occurrences ``a``, those of its two parts (``l``
    and ``r``) where it is cut at its weakest place, those of all words (``n``), and
    ``score``, 1000 times what the phrase occurs more often than by chance.  A null language
    is ``und``; null texts have no words; repeated rows count each; an empty table gives an
    empty one; other columns are ignored.
    """
    texts = docs.select(_lang().alias("lang"), whole_text().alias("text"))
    all_words = keep(texts.mapInArrow(_counted_words, "lang string, word string, number long, n long")
                   .groupBy("lang", "word", "number").agg(F.sum("n").alias("n")), "word-counts")
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = keep(all_words.where(F.col("n") >= min_count), "frequent-words")
    found = keep(scored(phrase_counts(docs, words, min_count, group_suffixes),
                        words.join(totals, "lang").select("number", "total")), "scored")

    spelt = (without_parts(found).select("*", F.posexplode("words").alias("at", "number"))
             .join(words.select("number", "lang", "word"), "number")
             .groupBy("words", "lang", "a", "l", "r", "n", "score")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
                  .alias("phrase")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelt.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
