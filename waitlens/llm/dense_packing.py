"""Pack documents into training sequences without padding, by first-fit decreasing.

Documents are dealt at random into groups of bounded size, and each group is packed on
its own.  The longest documents are placed first, each into the first sequence with room
for it; a tournament tree over the rooms, in which the larger of two rooms wins, finds
that sequence in a few steps.  What stands in the emptiest sequences is then cut to fill
the rooms of all others.  The rest, less than one sequence a group, goes into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.packing import byte_encoder
from waitlens.llm.store import keep, whole_text
from waitlens.llm.words import text_slices

SEQUENCE = 2048
GROUP_DOCUMENTS = 8192

Part = tuple[int, int, int]  # document's place in the group, first id, ids


class Rooms:
    """A tournament tree over the free places of a row of empty sequences."""

    def __init__(self, sequences: int, size: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.best = [size] * (2 * self.leaves)

    def first_fit(self, length: int) -> int:
        """Take ``length`` places in the first sequence that has them."""
        best, at = self.best, 1
        while at < self.leaves:
            at *= 2
            at += best[at] < length
        sequence = at - self.leaves
        best[at] -= length
        while at > 1:
            at //= 2
            best[at] = max(best[2 * at], best[2 * at + 1])
        return sequence


def pack_lengths(lengths: list[int], size: int = SEQUENCE) -> list[list[Part]]:
    """Sequences of parts of documents with 1 to ``size`` ids; all are full or as long as a power of two."""
    rooms, placed = Rooms(len(lengths), size), defaultdict(list)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        placed[rooms.first_fit(lengths[i])].append((i, 0, lengths[i]))
    fullest = sorted(placed.values(), key=lambda parts: -sum(n for _, _, n in parts))
    whole, rest = divmod(sum(lengths), size)
    loose = deque(part for parts in fullest[whole:] for part in parts)
    sequences = [(parts, size - sum(n for _, _, n in parts)) for parts in fullest[:whole]]
    sequences += [([], 1 << k) for k in reversed(range(size.bit_length())) if rest >> k & 1]
    for parts, room in sequences:
        while room:
            i, first, n = loose.popleft()
            if n > room:
                loose.appendleft((i, first + room, n - room))
                n = room
            parts.append((i, first, n))
            room -= n
    return [parts for parts, _ in sequences]


def tokenised(docs: DataFrame, vocabulary_path: str, end_id: int, size: int = SEQUENCE) -> DataFrame:
    """Per document its number of tokens, the ids before its full sequences, and these sequences' checksums."""
    with open(vocabulary_path, encoding="utf-8") as fh:
        shipped = docs.sparkSession.sparkContext.broadcast(fh.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(shipped.value)
        for batch in batches:
            for first, texts in text_slices(batch):
                counts, heads, sums = [], [], []
                for text in texts:
                    tokens = encoder.encode_to_numpy(text.decode("utf-8", "surrogatepass"), allowed_special="all")
                    tokens = np.append(tokens, end_id).astype("<u4")
                    head = len(tokens) % size
                    counts.append(len(tokens))
                    heads.append(tokens[:head].astype("<u2" if encoder.n_vocab <= 1 << 16 else "<u4").tobytes())
                    sums.append([zlib.crc32(tokens[a:a + size].tobytes()) for a in range(head, len(tokens), size)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(counts, pa.int64()),
                     pa.array(heads, pa.binary()), pa.array(sums, pa.list_(pa.int64()))],
                    names=["doc_id", "doc_tokens", "head", "full"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).mapInArrow(
        run, "doc_id long, doc_tokens long, head binary, full array<long>")


_PARTS = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def _pack_group(size: int):
    def run(group: pa.Table) -> pa.Table:
        docs, tokens, heads = (group.column(c).to_pylist() for c in ("doc_id", "doc_tokens", "head"))
        lengths = [n % size for n in tokens]
        ids = [np.frombuffer(h, f"<u{len(h) // n}").astype("<u4") for h, n in zip(heads, lengths)]
        base, out = group.column("group")[0].as_py() << 32, []
        for number, parts in enumerate(pack_lengths(lengths, size)):
            offset = 0
            for i, first, n in parts:
                out.append((docs[i], first, n, zlib.crc32(ids[i][first:first + n].tobytes()), tokens[i],
                            base + number, offset))
                offset += n
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out)], names=[c.split()[0] for c in _PARTS.split(", ")])
    return run


def pack_without_padding(docs: DataFrame, vocabulary_path: str, end_id: int = 1, size: int = SEQUENCE,
                         group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Every document's ids and its end mark, in pieces with their places in sequences.

    Returns per piece ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of unsigned 32-bit
    little-endian ids), ``doc_tokens``, ``sequence_id`` and ``offset``.  Ids before the full
    sequences of a long document are packed like a short document.  A null or empty text is
    its end mark alone; repeated rows and null ids are packed like others; an empty table
    gives an empty one; further columns are ignored.
    """
    tokens = keep(tokenised(docs, vocabulary_path, end_id, size).withColumn("row", F.monotonically_increasing_id()),
                  "tokenised")
    groups = 1 + tokens.count() // group_documents
    short = (tokens.where(F.col("doc_tokens") % size > 0)
             .select("doc_id", "doc_tokens", "head", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group")))
    packed = short.groupBy("group").applyInArrow(_pack_group(size), _PARTS)
    full = tokens.select("doc_id", "doc_tokens", "row", F.posexplode("full").alias("k", "ids_crc32")).select(
        "doc_id", (F.col("doc_tokens") % size + F.col("k") * size).alias("start"), F.lit(size).cast("long").alias("length"),
        "ids_crc32", "doc_tokens", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return packed.union(full)
