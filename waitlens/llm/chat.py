"""Chat transcripts for training, rebuilt from an event log.

A chat service logs events, not messages: streamed pieces of a reply, edits, and
restarts when a reply is generated anew.  The log is partitioned by conversation and
message, sorted by sequence number and folded into final messages, which are then
rendered with a template.  Everything is a DataFrame expression.

Template of a message: ``<|turn|>role<|text|>text<|end|>``.  Control strings inside
roles and texts (of this template and of other common ones) get a backslash after
their first character; :func:`unescape` takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELTA, EDIT, RESTART = "delta", "edit", "restart"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROL = r"(?=\||/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, also into one that has some already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log.

    Events have ``conv_id``, ``message``, ``seq``, ``kind``, ``role`` and ``text``.  A
    ``delta`` adds its text to the message, an ``edit`` replaces the text so far, and a
    ``restart`` clears it.  The role is the last one given.  Null texts and roles are
    empty, an unknown or null kind is a delta, and repeated events count each.
    """
    entry = F.struct("seq", F.col("kind").isin(EDIT, RESTART).alias("clears"), F.col("kind").alias("kind"),
                     F.coalesce("text", F.lit("")).alias("text"), F.col("role").alias("role"))
    log = F.array_sort(F.collect_list(entry))
    last = F.array_max(F.transform("log", lambda e, i: F.when(e["clears"], i + 1).otherwise(1)))
    live = F.filter(F.slice("log", last, F.size("log")), lambda e: F.coalesce(e["kind"] != RESTART, F.lit(True)))
    roles = F.filter("log", lambda e: e["role"].isNotNull())
    return (events.groupBy("conv_id", "message").agg(log.alias("log"))
            .select("conv_id", "message",
                    F.coalesce(F.try_element_at(roles, F.lit(-1))["role"], F.lit("")).alias("role"),
                    F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text")))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One formatted transcript per conversation.

    ``loss_spans`` are the places (start from 1, length, in characters) of the texts
    whose role is ``learn``: the only characters a model is trained to write.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    text = escape(F.col("text"))
    parts = messages.select("conv_id", "message", (F.col("role") == learn).alias("learn"),
                            F.concat(head, text, F.lit(END)).alias("part"), F.char_length(head).alias("head"),
                            F.char_length(text).alias("length"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("part")).over(before), F.lit(0)) + F.col("head") + 1
    placed = parts.withColumn("start", start.cast("int"))
    turns = F.array_sort(F.collect_list(F.struct("message", "part", "learn", "start", "length")))
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["length"]))
    return (placed.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.array_join(F.col("turns.part"), "").alias("formatted"), spans.alias("loss_spans")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Messages and trained text of rendered transcripts, parsed from the formatted text alone."""
    turns = F.filter(F.split("formatted", r"<\|turn\|>"), lambda t, i: i > 0)
    messages = F.transform(turns, lambda t: F.struct(
        unescape(F.split(t, r"<\|text\|>")[0]).alias("role"),
        unescape(F.split(F.split(t, r"<\|text\|>")[1], r"<\|end\|>")[0]).alias("text")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"], s["length"])))
    return formatted.select("conv_id", "formatted", messages.alias("messages"),
                            F.array_join(learned, "").alias("learned"))


def transcript_digest(formatted: DataFrame) -> DataFrame:
    """Per conversation: turns, digests of turns and trained text, and lengths in characters."""
    said = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return read_back(formatted).select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
