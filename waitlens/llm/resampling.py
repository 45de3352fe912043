"""Select documents that read like a target corpus, by importance resampling.

Two generative models over hashed n-grams are counted: one of labelled good documents
(the target), one of the whole corpus (the raw text).  A document's importance is the
ratio of its likelihoods under the two.  Adding Gumbel noise to the log importance and
taking the largest values draws a sample without replacement, in proportion to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.store import keep, whole_text
from waitlens.llm.toxicity import is_held_out
from waitlens.llm.words import PUNCTUATED, mix, word_hashes

BUCKETS = 1 << 14
# Labelled documents that the target model reads at most, chosen by hash of their id.
MAX_LABELLED = 12_000
# Importance is taken per n-gram, as if every document had this many, so that length does not decide.
EVEN_LENGTH = 100
_REPEATED = np.uint64(1)


def ngram_buckets(words: np.ndarray) -> np.ndarray:
    """Buckets of a text's words and word pairs; all pairs of a word with itself share one."""
    pairs = np.where(words[:-1] == words[1:], _REPEATED, mix(words[:-1] * np.uint64(3) + words[1:]))
    return (np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """N-grams per bucket over all texts; each task sends one vector of fixed size."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for part in parts:
            for lo in range(0, len(part), 500):
                words, bounds = word_hashes([t.encode("utf-8", "surrogatepass") for t in part["text"][lo:lo + 500]],
                                            PUNCTUATED)
                for a, b in zip(bounds[:-1], bounds[1:]):
                    total += np.bincount(ngram_buckets(words[a:b]), minlength=BUCKETS) if b > a else 0
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    rows = (docs.select(whole_text().alias("text")).mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS)
    for r in rows:
        counts[r.bucket] = r.n
    return counts


def kth_largest(values: DataFrame, column: str, k: int, enough: int = 10_000) -> float:
    """The ``k``-th largest value, by narrowing an interval with histograms; no global sort."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    inside, left = values, k
    while high is not None and high > low:
        step = (high - low) / 512
        if step == 0 or low + step == low:
            break
        part = F.least(F.floor((F.col(column) - low) / step), F.lit(511))
        bins = sorted(inside.groupBy(part.alias("bin")).count().collect(), reverse=True)
        for r in bins:
            if left <= r["count"]:
                break
            left -= r["count"]
        inside = inside.where(part == r.bin)
        if r["count"] <= enough:
            return inside.select(column).orderBy(F.desc(column)).limit(left).agg(F.min(column)).first()[0]
        low, high = inside.agg(F.min(column), F.max(column)).first()
    return low if low is not None else float("inf")


def importance_sample(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 0) -> DataFrame:
    """Score all documents and draw a share of them in proportion to their importance.

    ``labels`` has ``doc_id`` and ``quality`` (1: target).  ``share`` is by default the share
    of good documents among the labelled ones.  Returns ``doc_id``, ``held_out`` (never
    learned from), ``log_ratio`` per n-gram, and ``kept``.  Null and empty texts have a ratio
    of 0; rows that tie with the last one drawn are kept; without good labels all rows tie.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    if share is None:
        share = chosen.agg(F.avg("quality")).first()[0] or 1.0
    good = docs.select("doc_id", "text").join(F.broadcast(chosen.where("quality = 1")), "doc_id")  # bounded above
    target, raw = ngram_counts(good), ngram_counts(docs)
    ratio = (np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))
             if target.sum() else np.zeros(BUCKETS))

    @F.pandas_udf("double")
    def log_ratio(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            out = []
            for lo in range(0, len(texts), 500):
                words, bounds = word_hashes([t.encode("utf-8", "surrogatepass") for t in texts[lo:lo + 500]], PUNCTUATED)
                out += [ratio[ngram_buckets(words[a:b])].mean() if b > a else 0.0
                        for a, b in zip(bounds[:-1], bounds[1:])]
            yield pd.Series(out, dtype="float64")

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = keep(docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        log_ratio("text").alias("log_ratio"))
        .withColumn("priority", F.col("log_ratio") * EVEN_LENGTH - F.log(-F.log(uniform))), "importance")
    last = kth_largest(scored, "priority", max(1, round(share * scored.count())))
    return scored.select("doc_id", "held_out", "log_ratio", (F.col("priority") >= last).alias("kept"))
