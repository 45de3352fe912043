"""Token counts equal the tokenizer's own for any text."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from waitlens.llm.token_counts import WordCounts, count_tokens, whole_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def counts():
    with open(MODEL, "rb") as fh:
        model = fh.read()
    return WordCounts(model, whole_tokens(model))


ODD = ["", " ", "  ", "a", " a", "a ", "a  ", "  a   b ", "▁", "a▁b", "<s> </s>", "\n\n x\t y", "é" * 50,
       "the cat sat on the mat", "x" * 5000, "日本語 テキスト", "\U0001f600 ​", "<0x0A>", "a b"]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(counts, text):
    assert counts.count(text) == len(counts.sp.encode(text))


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n▁etao.,I'"), st.characters(exclude_categories=["Cs"]))))
def test_any_text(counts, text):
    assert counts.count(text) == len(counts.sp.encode(text))


def test_memory_of_words_is_bounded(counts, monkeypatch):
    monkeypatch.setattr("waitlens.llm.token_counts.REMEMBERED_WORDS", 10)
    for i in range(100):
        counts.count(f"unseen{i}word")
    assert len(counts) <= len(counts.whole) + 11


def test_table(spark):
    # Made-up rows: a null text, an empty one, a repeated row and a clashing extra column.
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "one two", 5), (3, "one two", 5), (None, "x", None)],
                                 "doc_id long, text string, n_tokens long")
    rows = sorted(tuple(r) for r in count_tokens(docs, MODEL, limit=1).collect() if r.doc_id)
    assert rows == [(1, 0, 0, False), (2, 0, 0, False), (3, 7, 2, True), (3, 7, 2, True)]
    assert count_tokens(docs.limit(0), MODEL).count() == 0
