"""Folding of event logs and the round trip through the template."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from waitlens.llm.chat import escape, fold_events, read_back, render, transcript_digest, unescape

EVENT = "conv_id long, message int, seq int, kind string, role string, text string, part string"


def test_events_fold_into_final_messages(spark):
    # A made-up log, out of order, with nulls, repeats and a clashing extra column.
    log = [(1, 1, 2, "delta", None, "lo", "x"), (1, 1, 1, "delta", "user", "Hel", "x"),
           (1, 2, 1, "delta", "assistant", "bad", "x"), (1, 2, 2, "restart", None, None, "x"),
           (1, 2, 3, "delta", None, "go", "x"), (1, 2, 4, None, None, "od", "x"),
           (1, 3, 1, "delta", "user", "draft", "x"), (1, 3, 2, "edit", None, "final", "x"),
           (1, 3, 3, "delta", None, "!", "x"), (2, 1, 1, "delta", None, None, "x"),
           (None, None, None, None, None, None, None), (1, 4, 5, "restart", "assistant", "gone", "x")]
    rows = fold_events(spark.createDataFrame(log, EVENT)).where("conv_id is not null").collect()
    assert sorted((r.conv_id, r.message, r.role, r.text) for r in rows) == [
        (1, 1, "user", "Hello"), (1, 2, "assistant", "good"), (1, 3, "user", "final!"), (1, 4, "assistant", ""),
        (2, 1, "", "")]
    assert fold_events(spark.createDataFrame([], EVENT)).count() == 0


CONTROL = st.lists(st.sampled_from(["<", "|", "\\", "[", "]", "/", "s>", "<|end|>", "<|text|>", "<|turn|>", "</s>",
                                    "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "x", "\n", "é", "$1", "\U0001f600"]))


def test_control_strings_round_trip(spark):
    texts = []

    @settings(max_examples=1500, deadline=None, database=None)
    @given(CONTROL)
    def collect(parts):
        texts.append("".join(parts))

    collect()
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", escape("text").alias("safe"), unescape(escape("text")).alias("back")).collect()
    assert all(r.back == r.text for r in rows)
    assert not [r.safe for r in rows if re.search(r"<\||</?s>|<</?SYS>>|\[/?INST\]", r.safe)]

    messages = [(i % 40, i, "assistant" if i % 3 else "us<|er", t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(messages, "conv_id long, message int, role string, text string")
    for r in read_back(render(frame)).collect():
        own = [m for m in messages if m[0] == r.conv_id]
        assert [(m.role, m.text) for m in r.messages] == [m[2:] for m in own]
        assert r.learned == "".join(m[3] for m in own if m[2] == "assistant")


def test_digest(spark):
    frame = spark.createDataFrame([(1, 1, "user", "hi"), (1, 2, "assistant", "yo")],
                                  "conv_id long, message int, role string, text string")
    r = transcript_digest(render(frame)).first()
    assert (r.n_turns, r.loss_chars) == (2, 2)
    assert r.turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\nyo\n").hexdigest()
    assert r.loss_sha256 == hashlib.sha256(b"yo").hexdigest()
