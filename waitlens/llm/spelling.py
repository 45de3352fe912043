"""Group spelling variants: rare words one edit away from a much more frequent one.

Neighbours are found in a trie held as a table of edges, one level at a time.  A state is
a word, how much of it has been read, the trie node reached, and whether the one edit has
been made.  Each level joins all states with the edges of their nodes; a state that ends
its word on the last letter of another one, with the edit made, is a pair of neighbours.

An edit leaves one half of a word as it is, so every word is read from both ends, in a
trie of its own each, and may be edited in its later half only.  States therefore start at
nodes with a few letters, which few words share, and stay few.  Where a single word is left
below a node, the rest of it is compared at once, so a level is needed only where words
still share a beginning.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.store import keep, whole_text
from waitlens.llm.words import text_slices

MIN_LETTERS = 6
MIN_COUNT = 5
MIN_RATIO = 5  # how much more frequent the right spelling is
SLIP_EVERY = 199
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_HELD_WORDS = 1 << 19


def slipped(word: str, checksum: int, every: int = SLIP_EVERY) -> str:
    """The word, without one of its letters if ``every`` divides the checksum."""
    if checksum % every:
        return word
    at = checksum % len(word)
    return word[:at] + word[at + 1:]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          names=["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        ids = batch.column("doc_id")
        for first, texts in text_slices(batch):
            for i, text in enumerate(texts, first):
                start = zlib.crc32(f"{ids[i].as_py() or ''}:".encode())
                for run, n in Counter(_RUN.findall(text.lower().decode("utf-8", "surrogatepass"))).items():
                    word = slipped(run, zlib.crc32(run.encode(), start))
                    if len(word) >= MIN_LETTERS:
                        counts[word] += n
            if len(counts) > _HELD_WORDS:
                yield rows(counts)
                counts = Counter()
    yield rows(counts)


def word_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least six letters with their occurrences ``n``, if these are enough.

    A-Z counts as a-z.  One in 199 pairs of document and word, by the checksum of both, is
    read with a letter missing, everywhere in the document: a fixed rate of slips that makes
    results comparable between corpora.
    """
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), whole_text().alias("text"))
    return (texts.mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def next_states(states: DataFrame, depth: int) -> DataFrame:
    """Join the states at nodes of ``depth`` letters with the edges below them.

    ``states`` has the trie (``side``), ``word``, ``node``, letters read (``at``) and ``edited``.
    Returns the states one level down, and in ``near`` the neighbour of those that are done.
    A changed letter is only replaced by a greater one and a letter is only ever put in, so
    each pair is found from one of its words.
    """
    word, at = F.col("word"), F.col("at")
    edges = (states.where(~F.col("edited") & (F.char_length("word") > depth))
             .groupBy("side", "node", F.substring("word", depth + 1, 1).alias("letter"))
             .agg(F.count(F.lit(1)).alias("words"), F.min("word").alias("only"),
                  F.max(F.char_length("word") == depth + 1).alias("ends"),
                  F.array_join(F.collect_set(F.substring("word", depth + 2, 1)), "").alias("following")))
    letter, wanted = F.col("letter"), F.substring(word, at + 1, F.lit(1))
    late = ~F.col("edited") & (at >= F.floor((F.char_length("word") + F.col("side")) / 2))

    def move(condition, read: int) -> F.Column:
        """An edited state goes on only where the edges below have its next letter."""
        goes_on = F.contains("following", F.substring(word, at + read + 1, F.lit(1)))
        return F.when(condition & goes_on, F.struct((at + read).alias("at"), F.lit(True).alias("edited")))

    moves = F.array(
        F.when((letter == wanted) & ~F.col("edited") & (F.col("words") > 1),
               F.struct((at + 1).alias("at"), F.lit(False).alias("edited"))),
        move((F.col("edited") & (letter == wanted)) | (late & (wanted != "") & (letter > wanted)), 1),
        move(late & (letter != wanted), 0))
    rest = F.substring(word, F.col("to.at") + 1, F.char_length("word"))
    alone = F.col("words") == 1
    near = F.when(F.col("to.edited"), F.when(alone & (F.col("only") == F.concat("child", rest)), F.col("only"))
                  .when(~alone & F.col("ends") & (rest == ""), F.col("child")))
    open_end = ~alone & (~F.col("to.edited") | (rest != ""))
    return (states.join(edges, ["side", "node"]).where((letter == wanted) | late)
            .select("side", "word", F.concat("node", "letter").alias("child"), "words", "only", "ends", "following",
                    F.explode(moves).alias("to")).where("to is not null")
            .select("side", "word", F.col("child").alias("node"), "to.at", "to.edited", near.alias("near"), open_end.alias("open"))
            .where("near is not null or open"))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (``word``, ``near``) of words that differ by one letter more, less or other."""
    start = MIN_LETTERS // 2
    both = words.select(F.lit(0).alias("side"), "word").union(words.select(F.lit(1), F.reverse("word")))
    states = both.select("side", "word", F.substring("word", 1, start).alias("node"), F.lit(start).alias("at"),
                         F.lit(False).alias("edited"))
    found, depth = [], start
    while True:
        level = keep(next_states(states, depth), "spelling-states")
        found.append(level.where("near is not null").select("side", "word", "near"))
        states, depth = level.where("near is null").drop("near", "open"), depth + 1
        if states.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    pairs = pairs.select(*(F.when(F.col("side") == 1, F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")))
    return pairs.union(pairs.select("near", "word")).distinct()


def last_forms(forms: DataFrame, longest: int) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last one (``root``), over at most ``longest`` steps."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(0, longest - 1).bit_length()):
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = keep(roots.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")), "roots")
    return roots


def spelling_variants(docs: DataFrame, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO) -> DataFrame:
    """Every frequent enough word with the spelling it is a variant of.

    Returns ``word``; ``form``, its most frequent neighbour (of equals the smallest) if that is
    at least ``min_ratio`` times as frequent, else null; ``root``, the end of the chain of
    forms, which is the word itself without a form; its occurrences ``n``; the number of its
    neighbours ``n_near``; and ``form_n``.  Null texts have no words; repeated rows count each;
    an empty table gives an empty one; other columns are ignored.
    """
    words = keep(word_counts(docs, min_count), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n"))
    known = keep(words.join(near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")), "word", "left")
                 .withColumn("has_form", F.coalesce(F.col("best.near_n") >= min_ratio * F.col("n"), F.lit(False)))
                 .select("word", F.when(F.col("has_form"), F.col("best.near")).alias("form"), "n",
                         F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                         F.when(F.col("has_form"), F.col("best.near_n")).alias("form_n")), "forms")
    most = words.agg(F.max("n")).first()[0] or 1
    roots = last_forms(known.where("form is not null"), 1 + int(math.log(most, max(2, min_ratio))))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
