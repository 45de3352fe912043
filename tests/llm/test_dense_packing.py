"""Sequences without padding hold every token once."""

import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from waitlens.llm.dense_packing import Rooms, pack_lengths, pack_without_padding

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def padding(used: int, size: int) -> int:
    return 0 if used & (used - 1) == 0 else size - used


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), min_size=1, max_size=80))
def test_tree_finds_the_first_sequence_with_room(lengths):
    tree, rooms = Rooms(len(lengths), 64), [64] * len(lengths)
    for n in lengths:
        first = next(i for i, room in enumerate(rooms) if room >= n)
        rooms[first] -= n
        assert tree.first_fit(n) == first


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=80))
def test_every_id_is_packed_once_and_nothing_is_padded(lengths):
    seen = [[False] * n for n in lengths]
    for parts in pack_lengths(lengths, 64):
        assert padding(sum(n for _, _, n in parts), 64) == 0
        for i, first, n in parts:
            for k in range(first, first + n):
                assert not seen[i][k]
                seen[i][k] = True
    assert all(map(all, seen))


def test_few_documents_are_cut():
    lengths = np.random.default_rng(5).integers(1, 1500, 4000).tolist()
    pieces = defaultdict(int)
    for parts in pack_lengths(lengths):
        for i, _, _ in parts:
            pieces[i] += 1
    assert sum(n > 1 for n in pieces.values()) < 0.02 * len(lengths)


def check(rows, texts):
    library = Tokenizer.from_file(VOCABULARY)
    tokens = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts}
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        ids = np.array(tokens[r.doc_id][r.start:r.start + r.length], dtype="<u4")
        assert len(ids) == r.length > 0 and r.ids_crc32 == zlib.crc32(ids.tobytes())
        assert r.doc_tokens == len(tokens[r.doc_id])
    for i, ids in tokens.items():
        at = 0
        for r in sorted(documents[i], key=lambda r: r.start):
            assert r.start == at
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048 and padding(at, 2048) == 0


def test_table(spark, sf001):
    frame = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    texts = [(r.doc_id, r.text) for r in frame.select("doc_id", "text").collect()]
    check(pack_without_padding(frame, VOCABULARY, group_documents=300).collect(), texts)


def test_odd_rows(spark):
    texts = [(1, None), (2, ""), (3, "a " * 2047), (4, "a " * 9000), (5, "<|endoftext|>")]
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in texts], "doc_id long, text string, length int, row int")
    check(pack_without_padding(frame, VOCABULARY).collect(), texts)
    nameless = spark.createDataFrame([(None, "a b")] * 3 + [(2 ** 60 + 1, "a b")], "doc_id long, text string")
    packed = pack_without_padding(nameless, VOCABULARY).collect()
    assert sum(r.length for r in packed) == 4 * packed[0].doc_tokens
    assert {r.doc_id for r in packed} == {None, 2 ** 60 + 1}
    assert pack_without_padding(frame.limit(0), VOCABULARY).count() == 0
