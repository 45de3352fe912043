"""Pack documents into training sequences with a grouping genetic algorithm.

Documents are cut into pieces of at most one sequence; full pieces need no packing.
The others are dealt at random into shards of bounded size.  Each shard is packed by
several islands: populations that evolve in tasks of their own.  A child takes whole
well-filled sequences from one parent, drops the other parent's sequences that repeat
their pieces, and best-fits what was displaced.  Between epochs the best packing of
each island migrates to the next one; at the end a shard's islands meet.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm.store import keep, whole_text
from waitlens.llm.words import text_slices

SEQUENCE = 1024
SHARD_PIECES = 16_384
ISLANDS = 2
POPULATION = 4
GENERATIONS = 3
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoder(vocabulary: str):
    """An encoder for a byte-level BPE vocabulary file in JSON, with the file's own ids.

    The file writes bytes as printable characters: printable Latin-1 ones stand for
    themselves, the others for the characters from U+0100 on.
    """
    import tiktoken
    model = json.loads(vocabulary)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, vocabulary_path: str, end_id: int = 2, size: int = SEQUENCE) -> DataFrame:
    """Token ids of every document and its end mark, in pieces of ``size``; the first may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (unsigned 32-bit,
    little-endian).  A null or empty text is its end mark alone; repeated rows and null
    ids are packed like others; further columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as fh:
        shipped = docs.sparkSession.sparkContext.broadcast(fh.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(shipped.value)
        for batch in batches:
            ids = batch.column("doc_id")
            for first, texts in text_slices(batch):
                out: tuple[list, ...] = ([], [], [], [], [])
                for i, text in enumerate(texts, first):
                    tokens = encoder.encode_to_numpy(text.decode("utf-8", "surrogatepass"), allowed_special="all")
                    data = tokens.astype("<u4").tobytes() + end_id.to_bytes(4, "little")
                    n = len(data) // 4
                    stops = range(n % size or size, n + 1, size)
                    for k, stop in enumerate(stops):
                        start = stops[k - 1] if k else 0
                        for column, value in zip(out, (ids[i].as_py(), k, start, stop - start,
                                                       data[4 * start:4 * stop])):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.int64()),
                     pa.array(out[3], pa.int64()), pa.array(out[4], pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


class Packer:
    """Packings of one shard's pieces: an array with the sequence number of every piece."""

    def __init__(self, lengths: np.ndarray, size: int = SEQUENCE, seed: int = 0):
        self.lengths, self.size = lengths, size
        self.rng = np.random.default_rng(seed)

    def best_fit(self, packing: np.ndarray, loose: np.ndarray) -> np.ndarray:
        """Put the ``loose`` pieces, in this order, where the least room is left; number densely."""
        used = packing >= 0
        numbers, packing[used] = np.unique(packing[used], return_inverse=True)
        fill = np.bincount(packing[used], weights=self.lengths[used], minlength=len(numbers)).astype(int)
        by_room: list[list[int]] = [[] for _ in range(self.size + 1)]
        for number, room in enumerate((self.size - fill).tolist()):
            by_room[room].append(number)
        rooms = sum(1 << r for r in range(self.size + 1) if by_room[r])  # bit r: some sequence has room r
        free, chosen = len(numbers), []
        for length in self.lengths[loose].tolist():
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                number = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                number, room, free = free, self.size, free + 1
            chosen.append(number)
            left = by_room[room - length]
            if not left:
                rooms |= 1 << (room - length)
            left.append(number)
        packing[loose] = chosen
        return packing

    def fresh(self, noise: float) -> np.ndarray:
        """Best-fit decreasing, with the order blurred by ``noise``."""
        blurred = self.lengths * (1 + noise * self.rng.random(len(self.lengths)))
        return self.best_fit(np.full(len(self.lengths), -1), np.argsort(-blurred, kind="stable"))

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Sequences used; among equals the packing with fuller and emptier sequences is better."""
        fill = np.bincount(packing, weights=self.lengths)
        return len(fill), -float(np.square(fill / self.size).sum())

    def cross(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """``one`` with whole well-filled sequences of ``other`` put in."""
        fill = np.bincount(other, weights=self.lengths)
        inject = (fill >= np.quantile(fill, 0.5)) & (self.rng.random(len(fill)) < 0.5)
        moved = inject[other]
        broken = np.zeros(one.max() + 1, dtype=bool)
        broken[one[moved]] = True
        child = np.where(broken[one], -1, one)
        child[moved] = one.max() + 1 + other[moved]
        loose = np.flatnonzero(child < 0)
        return self.best_fit(child, loose[np.argsort(-self.lengths[loose], kind="stable")])

    def evolve(self, seeds: list[np.ndarray], population: int = POPULATION, generations: int = GENERATIONS
               ) -> np.ndarray:
        least = -(-int(self.lengths.sum()) // self.size)
        packings = [*seeds, *(self.fresh(0.02 * k) for k in range(population - len(seeds)))]
        for _ in range(generations):
            packings.sort(key=self.cost)
            if self.cost(packings[0])[0] <= least:
                break
            children = [self.cross(*(packings[i] for i in self.rng.choice(len(packings), 2, replace=False)))
                        for _ in range(population)]
            packings = sorted(packings + children, key=self.cost)[:population]
        return min(packings, key=self.cost)


_PIECE = ["length", "doc_id", "piece", "start", "ids_crc32"]


def _evolve(shard: pd.DataFrame) -> pd.DataFrame:
    """One epoch of one island; ``origin`` tells the packings apart that its pieces come with."""
    shard = shard.sort_values(["origin", *_PIECE, "number"], kind="stable")
    origins = [g for _, g in shard.groupby("origin")]
    pieces = origins[0].reset_index(drop=True)
    key = int(pieces["shard"][0]) * 1000 + int(pieces["island"][0])
    packer = Packer(pieces["length"].to_numpy(), seed=key % (1 << 32))
    seeds = [g["number"].to_numpy().copy() for g in origins if g["number"].iloc[0] >= 0]
    return pieces.assign(number=packer.evolve(seeds))


def pack(pieces: DataFrame, size: int = SEQUENCE, islands: int = ISLANDS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` in that sequence, without gaps.

    ``pieces`` has ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.  An
    empty table gives an empty table.
    """
    pieces = keep(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    full = pieces.where(F.col("length") == size).select(
        *_PIECE, (-1 - F.monotonically_increasing_id()).alias("sequence_id"))
    short = pieces.where(F.col("length") < size)
    shards = 1 + short.count() // SHARD_PIECES
    state = short.select(
        *_PIECE, F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
        F.lit(0).alias("origin"), F.lit(-1).cast("long").alias("number"))
    schema = state.schema
    evolved = state.groupBy("shard", "island").applyInPandas(_evolve, schema)
    moved = evolved.withColumn("origin", F.col("island")).withColumn("island", F.explode(F.array(
        F.col("island"), F.pmod(F.col("island") + 1, F.lit(islands)))))
    settled = moved.groupBy("shard", "island").applyInPandas(_evolve, schema)
    final = (settled.withColumn("origin", F.col("island")).withColumn("island", F.lit(islands))
             .groupBy("shard", "island").applyInPandas(_evolve, schema))
    packed = final.select(*_PIECE, (F.col("shard") * (1 << 32) + F.col("number")).alias("sequence_id"))
    return packed.union(full)


def with_offsets(packed: DataFrame) -> DataFrame:
    """Place the pieces of a sequence one after another."""
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece")
              .rowsBetween(Window.unboundedPreceding, -1))
    return packed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))


def pack_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokenise, cut and pack ``docs``; one row per piece with the checksum of its ids."""
    pieces = token_pieces(docs, vocabulary_path).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return with_offsets(pack(pieces)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
