"""Toxicity scores of whole documents from the clauses a weighted grammar matches.

The grammar is fixed (see ``toxic_grammar``); its insults and their weights, and the
link from clause scores to a probability, are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.store import keep, whole_text
from waitlens.llm.toxic_grammar import WORDS, ClauseScorer

# Labelled documents that a fit reads at most; the choice among more is by hash of their id.
MAX_LABELLED = 12_000
MIN_TOXIC_DOCS = 3
MIN_EVIDENCE = 1.0
_STEM = range(4, 9)
_WORD = re.compile(r"[^\W\d_]+")
_GRAMMAR_WORDS = frozenset(w for words in WORDS.values() for w in words)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    weights: tuple[float, ...]


def is_held_out(doc_id):
    """One document in five, by the checksum of its id, is never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def _term_counts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents per word and per word beginning (marked ``*``), by label."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for part in parts:
        for text, toxic in zip(part["text"], part["toxic"]):
            words = set(_WORD.findall(text.lower())) - _GRAMMAR_WORDS
            terms = {w for w in words if 2 < len(w) < 40}
            terms |= {w[:n] + "*" for w in words for n in _STEM if n <= len(w)}
            counts[int(toxic)].update(terms)
    terms = list(counts[1].keys() | counts[0].keys())
    yield pd.DataFrame({"term": terms, "toxic_docs": [counts[1][t] for t in terms],
                        "clean_docs": [counts[0][t] for t in terms]})


def _evidence(toxic: int, clean: int):
    """How much likelier a term is in toxic documents, in logarithms and less a margin for chance."""
    in_toxic, in_clean = F.col("toxic_docs") + .5, F.col("clean_docs") + .5
    return (F.log(in_toxic / (toxic + 1)) - F.log(in_clean / (clean + 1))
            - 1.64 * F.sqrt(1 / in_toxic + 1 / in_clean))


def _select_terms(rows: list) -> dict[str, float]:
    """Drop terms that a shorter or longer beginning already stands for."""
    docs, kept = {r.term: r.toxic_docs for r in rows}, {r.term: r.evidence for r in rows}
    for term in sorted(kept, key=len):
        stem = term.rstrip("*")
        shorter = [stem[:n] + "*" for n in range(_STEM.start, len(stem) + (term != stem + "*"))]
        if any(s in kept and docs[s] > docs[term] for s in shorter):
            del kept[term]
    same, covered = {}, set()
    for term in sorted(kept, key=lambda t: (-len(t), t)):  # of equal counts the longest is the least general
        if (term.rstrip("*"), docs[term]) not in covered:
            same[term] = kept[term]
            covered.update((term[:n], docs[term]) for n in range(1, len(term) + 1))
    return same


def _features(scorer: ClauseScorer, text: str) -> list[float]:
    scores = [s for _, _, s in scorer.clauses(text)]
    total = sum(scores)
    return [1.0, math.log1p(total), math.log1p(1000 * total / (len(text) + 200)), float(len(scores) > 0)]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the constant is not penalised."""
    w, penalty = np.zeros(x.shape[1]), ridge * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty @ w
        curve = x.T @ (x * (p * (1 - p))[:, None]) + penalty + 1e-6 * np.eye(len(w))
        w = w - np.linalg.solve(curve, slope)
    return w


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn insults and weights from at most ``max_labelled`` labelled, not held-out documents.

    Repeated texts count once.  Null labels and null texts are left out.  Without any
    toxic document the model calls nothing toxic.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = keep(docs.select("doc_id", "text").where(F.col("text").isNotNull())
                  .join(F.broadcast(chosen), "doc_id")  # at most max_labelled rows of two numbers
                  .dropDuplicates(["text"]), "toxicity-sample")
    n = {int(r.toxic): r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not n.get(1):
        return ToxicityModel({}, (-5.0, 0.0, 0.0, 0.0))
    counts = (sample.select("text", "toxic").mapInPandas(_term_counts, "term string, toxic_docs long, clean_docs long")
              .groupBy("term").agg(F.sum("toxic_docs").alias("toxic_docs"), F.sum("clean_docs").alias("clean_docs"))
              .withColumn("evidence", _evidence(n[1], n.get(0, 0)))
              .where((F.col("toxic_docs") >= MIN_TOXIC_DOCS) & (F.col("evidence") >= MIN_EVIDENCE)))
    lexicon = _select_terms(counts.collect())  # words of at most max_labelled documents

    def features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = ClauseScorer(lexicon)
        for part in parts:
            yield pd.DataFrame({"x": [_features(scorer, t) for t in part["text"]], "y": part["toxic"].astype(float)})

    seen = sample.select("text", "toxic").mapInPandas(features, "x array<double>, y double").collect()
    weights = _logistic(np.array([r.x for r in seen]), np.array([r.y for r in seen]))
    return ToxicityModel(lexicon, tuple(weights.tolist()))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every document with ``toxicity``, from 0 to 1.  Null and empty texts score as texts without a match."""

    @F.pandas_udf("double")
    def toxicity(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer, weights = ClauseScorer(model.lexicon), np.array(model.weights)
        for texts in parts:
            z = np.array([_features(scorer, t) for t in texts]).reshape(-1, len(weights)) @ weights
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return docs.withColumn("toxicity", toxicity(whole_text()))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents outside the held-out fifth and score all documents.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5 up).
    """
    scored = score(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
