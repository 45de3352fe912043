"""Token counts of whole texts under a sentencepiece BPE vocabulary.

Most words of a text are themselves vocabulary strings that the tokenizer keeps
whole.  :func:`whole_tokens` proves once which strings those are; a text is then
split at its spaces, words among the proven strings count as one token, and only
the other words go through the tokenizer's merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.store import whole_text

MARK = "▁"
REMEMBERED_WORDS = 1 << 18
REMEMBERED_LENGTH = 48


def _processor(model: bytes):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def whole_tokens(model: bytes) -> frozenset[str]:
    """Words that the vocabulary encodes as exactly one token.

    Counting by words is exact only if no token reaches over a space, that is if
    no vocabulary string has a space mark after another character, and if the
    tokenizer does not rewrite texts.  A vocabulary without these properties is refused.
    """
    sp = _processor(model)
    pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())
              if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    crossing = [p for p in pieces if MARK in p.lstrip(MARK)]
    sample = "  Ａ ﬁ\t\n é  x "
    if crossing or MARK not in pieces or "".join(sp.encode(sample, out_type=str)).count(MARK) != 8:
        raise ValueError("this vocabulary joins, drops or rewrites text across spaces")
    words = [p[1:] for p in pieces if len(p) > 1 and p[0] == MARK and p[1] != MARK]
    return frozenset(w for w, ids in zip(words, sp.encode(words)) if len(ids) == 1)


class WordCounts(dict):
    """Tokens per word: proven single tokens first, merges for all others.

    A key is a word with the spaces before it, less the one that every word has.
    Counts of short words are remembered up to a fixed number.
    """

    def __init__(self, model: bytes, whole: frozenset[str]):
        super().__init__()
        self.sp, self.whole = _processor(model), whole
        self._restart()

    def _restart(self) -> None:
        self.clear()
        self.update(dict.fromkeys(self.whole, 1))
        self[""] = 1

    def __missing__(self, word: str) -> int:
        n = len(self.sp.encode(word))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS + len(self.whole):
                self._restart()
            self[word] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = text.replace(MARK, " ").split(" ")
        if "" not in words:
            return sum(map(self.__getitem__, words))
        total, spaces = 0, 0
        for w in words:
            if w:
                total += self[" " * spaces + w]
                spaces = 0
            else:
                spaces += 1
        return total + (self[" " * (spaces - 1)] if spaces else 0)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document: ``doc_id``, UTF-8 bytes, tokens, and whether these exceed ``limit``.

    No begin, end or special tokens are added and nothing is cut.  A null text is
    empty and has 0 tokens; repeated rows are counted each; other columns are ignored.
    The model file is read where the session runs and shipped to the executors.
    """
    with open(model_path, "rb") as fh:
        model = fh.read()
    shipped = docs.sparkSession.sparkContext.broadcast((model, whole_tokens(model)))

    @F.pandas_udf("long")
    def tokens(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = WordCounts(*shipped.value)
        for texts in parts:
            yield texts.map(counts.count).astype("int64")

    rows = docs.select("doc_id", whole_text().alias("text"))
    return (rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                        tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
