"""Corpus jobs by table folder: each takes ``(spark, location)`` and reads whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from waitlens.llm.collocations import collocations
from waitlens.llm.decontaminate import contamination, phrase_matches
from waitlens.llm.dense_packing import pack_without_padding
from waitlens.llm.exact_dedup import exact_duplicates
from waitlens.llm.html_template import extract_articles
from waitlens.llm.line_dedup import without_repeats
from waitlens.llm.packing import pack_documents
from waitlens.llm.resampling import importance_sample
from waitlens.llm.set_join import similar_documents
from waitlens.llm.spelling import spelling_variants
from waitlens.llm.store import read_text_table
from waitlens.llm.token_counts import count_tokens
from waitlens.llm.toxicity import toxicity_scores as score_toxicity


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learned from the ``toxic`` labels."""
    return score_toxicity(read_text_table(spark, location, "documents"),
                          read_text_table(spark, location, "labels"))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document stands in the benchmark, by runs of ten words."""
    return contamination(phrase_matches(read_text_table(spark, location, "documents").select("doc_id", "text"),
                                        read_text_table(spark, location, "benchmark")))


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary."""
    return count_tokens(read_text_table(spark, location, "documents"), tokenizer_file("piece_bpe_32k.model"))


def equal_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most."""
    return exact_duplicates(read_text_table(spark, location, "documents"))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences."""
    return pack_documents(read_text_table(spark, location, "documents"), tokenizer_file("byte_bpe_50k.json"))


def article_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every web page."""
    return extract_articles(read_text_table(spark, location, "pages"))


def quality_sample(spark: SparkSession, location: str) -> DataFrame:
    """Documents drawn by how much they read like those labelled good."""
    return importance_sample(read_text_table(spark, location, "documents"),
                             read_text_table(spark, location, "labels"))


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return without_repeats(read_text_table(spark, location, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Classes of documents that share most of their word shingles."""
    return similar_documents(read_text_table(spark, location, "documents"))


def dense_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every document's token pieces with their places in sequences that need no padding."""
    return pack_without_padding(read_text_table(spark, location, "documents"), tokenizer_file("byte_bpe_50k.json"))


def misspelt_words(spark: SparkSession, location: str) -> DataFrame:
    """Frequent words with the far more frequent word that each is a variant of."""
    return spelling_variants(read_text_table(spark, location, "documents"))


def common_phrases(spark: SparkSession, location: str) -> DataFrame:
    """For every language the phrases whose words belong together most."""
    return collocations(read_text_table(spark, location, "documents"))
