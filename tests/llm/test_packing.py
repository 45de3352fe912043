"""Packed sequences hold every token once, and use few sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from waitlens.llm.packing import Packer, byte_encoder, pack_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def encoder():
    with open(VOCABULARY, encoding="utf-8") as fh:
        return byte_encoder(fh.read())


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'setaoi,.19 　\u0085\x1c"),
                                  st.characters(exclude_categories=["Cs"]))))
def test_ids_are_the_vocabulary_librarys(library, encoder, text):
    assert encoder.encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids


def test_special_string(library, encoder):
    text = "a<|endoftext|> b"
    assert encoder.encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60), st.integers(0, 5))
def test_crossover_keeps_every_piece_once(lengths, seed):
    packer = Packer(np.array(lengths), size=50, seed=seed)
    child = packer.cross(packer.fresh(0), packer.fresh(0.5))
    fill = np.bincount(child, weights=lengths)
    assert len(child) == len(lengths) and fill.max() <= 50 and fill.min() > 0


def test_evolution_is_no_worse_than_best_fit():
    lengths = np.random.default_rng(3).integers(1, 1025, 3000)
    packer = Packer(lengths)
    assert packer.cost(packer.evolve([]))[0] <= packer.cost(packer.fresh(0))[0]


def check(rows, docs, library):
    tokens = {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in docs}
    seen, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        seen[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        ids = np.array(tokens[r.doc_id][r.start:r.start + r.length], dtype="<u4")
        assert len(ids) == r.length and r.ids_crc32 == zlib.crc32(ids.tobytes())
    for i, ids in tokens.items():
        parts = sorted(seen[i], key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert [r.start for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
        assert sum(r.length for r in parts) == len(ids) and all(r.length == 1024 for r in parts[1:])
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    return len(sequences), -(-sum(map(len, tokens.values())) // 1024)


def test_table(spark, library, sf001):
    frame = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    docs = [(r.doc_id, r.text) for r in frame.select("doc_id", "text").collect()]
    used, least = check(pack_documents(frame, VOCABULARY).collect(), docs, library)
    assert used <= 1.01 * least


def test_odd_rows(spark, library):
    docs = [(1, None), (2, ""), (3, "a " * 1023), (4, "a " * 5000), (5, "<|endoftext|>")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, length int")
    check(pack_documents(frame, VOCABULARY).collect(), docs, library)
    twice = frame.where("doc_id = 2").union(frame.where("doc_id = 2")).selectExpr("doc_id", "text")
    assert [r.length for r in pack_documents(twice, VOCABULARY).collect()] == [1, 1]
    assert pack_documents(frame.limit(0), VOCABULARY).count() == 0
