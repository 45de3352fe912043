"""Main text of web pages, with a template deduced per host.

Pages of one host come from few templates.  Element paths and text blocks are tokens; the
occurrence vector of a token says how often it stands in each page of the host.  Tokens with
equal vectors form an equivalence class.  A class that spans enough pages and has an element
is valid; nested in one another these classes are the template: its elements, and the text
that always comes with them (menus, legal notes, captions).  The pages' own text fills its
slots.  The slot with the articles is the deepest element that stands once in a page and
holds most of that own text, outside furniture (menus, notices, forms, comments and the
like).  The template only finds the slot: all text inside it stays, what every page repeats
too, such as the subheadings of recipes.

Vectors are never built: each is represented by sums over pages of hashed (page, count)
pairs, which Spark combines before it shuffles, so a host with a third of all pages is no
hot spot.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm.html_outline import blocks
from waitlens.llm.store import keep, whole_text

MIN_SUPPORT = 0.5
MIN_TEXT = 0.8
_SEPARATOR = " > "


def text_token(path: tuple[str, ...], text: str) -> int:
    """A text block in its place, as a signed number; 0 stands for no text."""
    from xxhash import xxh3_64_intdigest
    return xxh3_64_intdigest("\n".join((*path, text)).encode("utf-8", "surrogatepass")) - (1 << 63) or 1


def page_tokens(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per page and element path: how many such elements hold text, and how much outside furniture.

    The same per text block outside furniture, which has its number in ``text``.
    """
    for part in pages:
        out: dict[str, list] = defaultdict(list)
        for host, page, source in zip(part["host"], part["page"], part["html"]):
            found: dict[tuple[tuple[str, ...], int], list[int]] = defaultdict(lambda: [0, 0])
            before: tuple[str, ...] = ()
            for path, skipped, text in blocks(source):
                same = next((k for k, (a, b) in enumerate(zip(path, before)) if a != b), min(len(path), len(before)))
                for k in range(1, len(path) + 1):
                    element = found[path[:k], 0]
                    element[0] += k > same
                    element[1] += 0 if skipped else len(text)
                if not skipped:
                    block = found[path, text_token(path, text)]
                    block[0] += 1
                    block[1] += len(text)
                before = path
            for (path, token), (count, size) in found.items():
                for name, value in (("host", host), ("page", page), ("path", _SEPARATOR.join(path)),
                                    ("depth", len(path)), ("text", token), ("count", count), ("chars", size)):
                    out[name].append(value)
        yield pd.DataFrame(out, columns=["host", "page", "path", "depth", "text", "count", "chars"])


def article_slots(pages: DataFrame) -> DataFrame:
    """Per ``host`` the path of the ``slot`` that holds the articles."""
    tokens = pages.mapInPandas(
        page_tokens, "host string, page long, path string, depth int, text long, count int, chars long")
    vector = F.sum(F.pmod(F.xxhash64("page", "count"), F.lit((1 << 31) - 1)))
    found = keep(tokens.groupBy("host", "path", "depth", "text")
                 .agg(vector.alias("vector"), F.count(F.lit(1)).alias("pages"), F.max("count").alias("most"),
                      F.sum("chars").alias("chars"))
                 .where("text = 0 or pages > 1"), "tokens")
    hosts = found.groupBy("host").agg(F.max("pages").alias("all_pages"))
    is_element = F.col("text") == 0
    # A page has a bounded number of tokens, and a host at most twice as many that span half of its pages.
    template = (found.join(hosts, "host").where(F.col("pages") >= MIN_SUPPORT * F.col("all_pages"))
                .withColumn("valid", F.max(is_element).over(Window.partitionBy("host", "vector", "pages")))
                .where("valid"))
    around = F.transform(F.sequence(F.lit(1), "depth"), lambda n: F.array_join(
        F.slice(F.split("path", _SEPARATOR), F.lit(1), n), _SEPARATOR))
    repeated = (template.where(~is_element).select("host", "chars", F.explode(around).alias("path"))
                .groupBy("host", "path").agg(F.sum("chars").alias("repeated")))
    host = Window.partitionBy("host")
    elements = (template.where(is_element).join(repeated, ["host", "path"], "left")
                .withColumn("own", F.col("chars") - F.coalesce("repeated", F.lit(0)))
                # The pages of a host can all be copies, with no text of their own.
                .withColumn("own", F.when(F.max("own").over(host) > 0, F.col("own")).otherwise(F.col("chars")))
                .withColumn("all_own", F.max("own").over(host)))
    return (elements.where((F.col("most") == 1) & (F.col("own") > 0) & (F.col("own") >= MIN_TEXT * F.col("all_own")))
            .groupBy("host").agg(F.max_by("path", F.struct("depth", "own", "path")).alias("slot")))


def article_text(source: str, slot: str | None) -> str:
    """The text blocks of the page's article, one per line.

    The article is what an ``article`` or ``main`` element holds; in a page without one what
    fills the host's article slot, or else everything outside furniture.
    """
    found = [(path, text) for path, skipped, text in blocks(source) if not skipped]
    place = tuple(slot.split(_SEPARATOR)) if slot else ()
    marked = ([text for path, text in found if any(p.partition(".")[0] == tag for p in path)] for tag in ("article", "main"))
    inside = (next(filter(None, marked), None) or [text for path, text in found if path[:len(place)] == place]
              or [text for _, text in found])
    return "\n".join(inside)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Every page with its main text: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null html is empty, and an empty page has an empty text.  Pages without a url share one
    nameless host; repeated rows are extracted each; other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][^:/]*://([^/?#]+)", 1), F.lit("")))
    sources = pages.select("page_id", "url", host.alias("host"), whole_text("html").alias("html"))
    slots = keep(article_slots(sources.select("host", F.xxhash64("page_id", "url").alias("page"), "html")), "slots")

    @F.pandas_udf("string")
    def text(html: pd.Series, slot: pd.Series) -> pd.Series:
        return pd.Series([article_text(h, s) for h, s in zip(html, slot)], dtype="object")

    return (sources.join(slots, "host", "left").select("page_id", "url", text("html", "slot").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
