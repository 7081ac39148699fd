"""Pack documents into training sequences of a fixed token capacity with minimum bin slack."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pitchside.llm.common import small_batches, table, text_bytes
from pitchside.llm.word_ids import word_ids

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``room``.

    Subset sums are bits of an integer: bit s of ``reached[i]`` is set if the first i lengths
    can make the sum s.  The search ends as soon as ``room`` itself is reached, and the counts
    are read off backwards.
    """
    lengths, reached = [], [1]
    whole = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        sums = reached[-1]
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & whole
            if more == sums:
                break
            sums = more
            if sums >> room & 1:
                break
        lengths.append(length)
        reached.append(sums)
        if sums >> room & 1:
            break
    left, taken = reached[-1].bit_length() - 1, {}
    for i in range(len(lengths), 0, -1):
        while not reached[i - 1] >> left & 1:
            taken[lengths[i - 1]] = taken.get(lengths[i - 1], 0) + 1
            left -= lengths[i - 1]
    return taken


class Packer:
    """Packs a stream of documents; keeps at most ``pool_tokens`` tokens waiting.

    A document longer than a sequence gives full pieces at once; its remainder waits in the pool.
    """

    def __init__(self, capacity: int, first_sequence: int, pool_tokens: int):
        self.capacity, self.sequence, self.pool_tokens = capacity, first_sequence, pool_tokens
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.tokens = 0
        self.rows: list[tuple] = []

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, zlib.crc32(ids), doc_tokens, self.sequence, offset))
            offset += length
        self.sequence += 1

    def add(self, doc_id: int, ids: bytes) -> None:
        step, total = 4 * self.capacity, len(ids) // 4
        for at in range(0, len(ids), step):
            piece = (doc_id, at // 4, ids[at : at + step], total)
            if len(piece[2]) == step:
                self._place([piece])
            else:
                self.waiting[len(piece[2]) // 4].append(piece)
                self.tokens += len(piece[2]) // 4
        if self.tokens > self.pool_tokens:
            self.fill(self.pool_tokens // 2)

    def _take(self, room: int) -> list[tuple]:
        taken = []
        for length, count in fullest({k: len(v) for k, v in self.waiting.items()}, room).items():
            taken += [self.waiting[length].pop() for _ in range(count)]
            self.tokens -= length * count
            if not self.waiting[length]:
                del self.waiting[length]
        return taken

    def fill(self, leave: int) -> None:
        """Close sequences until at most ``leave`` tokens (or less than a sequence) wait."""
        while self.tokens > leave and self.tokens >= self.capacity:
            pieces = self._take(self.capacity)
            room = self.capacity - sum(len(p[2]) // 4 for p in pieces)
            if room:  # nothing fits exactly: cut the longest piece that waits
                pieces.append(self._cut(room))
            self._place(pieces)

    def _cut(self, room: int) -> tuple:
        """The first ``room`` tokens of the longest waiting piece; the rest waits on."""
        length = max(self.waiting)
        doc_id, start, ids, total = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        if length > room:
            self.waiting[length - room].append((doc_id, start + room, ids[4 * room :], total))
        self.tokens -= min(length, room)
        return doc_id, start, ids[: 4 * room], total

    def finish(self) -> None:
        """Close what is left in sequences whose lengths are powers of two, which need no padding."""
        self.fill(0)
        while self.tokens:
            room, pieces = 1 << (self.tokens.bit_length() - 1), []
            while room:
                pieces.append(self._cut(room))
                room -= len(pieces[-1][2]) // 4
            self._place(pieces)

    def drain(self) -> pa.RecordBatch:
        names = [field.split()[0] for field in PIECES.split(", ")]
        columns = list(zip(*self.rows, strict=True)) or [()] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 2048,
    end_id: int = 1,
    pool_tokens: int = 1 << 18,
) -> DataFrame:
    """Pack every document's token ids into sequences of at most ``capacity`` tokens.

    A document is its ids and then ``end_id``.  Null and empty texts are ``end_id`` alone; rows that
    repeat are packed each on its own; an empty table gives no pieces.  Only ``doc_id`` and
    ``text`` are read.  Each input partition packs what it reads, without a shuffle, so
    ``sequence_id`` carries the partition's number above bit 40.  Returns one row per piece.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_json)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40, pool_tokens)
        for batch in small_batches(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(text_bytes(batch.column(1))), strict=True):
                packer.add(doc_id, ids + end)
            yield packer.drain()
        packer.finish()
        yield packer.drain()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The JSON of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return tokenizer_path(name, folder).read_text()


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def pack_corpus(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of ``docs`` packed into sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
