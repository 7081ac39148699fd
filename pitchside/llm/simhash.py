"""Near-duplicates by SimHash: fingerprints that differ in few bits are linked."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.common import blocks_of_words, small_batches, table, text_bytes, with_places, without_places, written
from pitchside.llm.components import connected_components

#: Reference fingerprints of the distance tables: any fixed 64-bit numbers far from each other do.
REFERENCES = np.array([xxhash.xxh64_intdigest(bytes([i]), 0) for i in range(16)], np.uint64)


def fingerprint(text: bytes, words: int = 4, seed: int = 42) -> int:
    """SimHash of a text: bit i is set if it is set in over half the hashes of its word shingles."""
    bits, total, carried = np.zeros(64, np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for block in blocks_of_words(text):
        found = carried + block.lower().split()
        joined = b" ".join(found)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
        if len(found) >= words:
            starts = np.concatenate([[0], ends[:-1] + 1])
            spans = zip(starts[: len(found) - words + 1].tolist(), ends[words - 1 :].tolist(), strict=True)
            hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
            for at in range(0, len(hashes), 1 << 16):
                part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
                bits += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
            total += len(hashes)
        carried = found[-(words - 1) :] if words > 1 else []
    if not total and carried:
        hashes = np.array([digest(b" ".join(carried), seed)], "<u8")
        bits, total = np.unpackbits(hashes.view(np.uint8), bitorder="little").astype(np.int64), 1
    return int(np.packbits(2 * bits > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a text without words has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = [fingerprint(text, words) for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def block_masks(max_bits: int) -> list[int]:
    """Masks of two of ``max_bits + 2`` bit blocks: prints within ``max_bits`` agree under at least one."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of several distinct fingerprints, the index of the first one of its linked group.

    Distances to the reference fingerprints are computed once; where any of them differs by more
    than ``max_bits``, so do the fingerprints, and only the other pairs are compared bit by bit.
    A fingerprint is compared only with those that no group has taken yet.
    """
    group = np.arange(len(prints))
    distances = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    free = np.arange(len(prints))
    while len(free):
        first, free = free[0], free[1:]
        todo = [first]
        while todo and len(free):
            at = todo.pop()
            near = (np.abs(distances[free] - distances[at]) <= max_bits).all(1)
            near[near] = np.bitwise_count(prints[free[near]] ^ prints[at]) <= max_bits
            group[free[near]] = first
            todo += free[near].tolist()
            free = free[~near]
    return group


def link_fingerprints(prints: DataFrame, max_bits: int = 4, part_rows: int = 4096) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints whose links join all that differ in ``max_bits`` bits or fewer.

    Fingerprints that agree on two blocks of bits meet in a task, which returns at most one pair
    for each.  Where more than ``part_rows`` agree, they are dealt into parts and each pair of
    parts meets in a group of its own, so no group outgrows a task.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(block_masks(max_bits))])
    keyed = prints.select("fingerprint").distinct().select("fingerprint", F.inline(masks))
    sizes = keyed.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
    keyed = keyed.join(sizes, ["mask", "bits"])
    parts = F.ceil(F.col("n") / part_rows).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    keyed = keyed.select("mask", "bits", "fingerprint", own.alias("own"), other.alias("other"))
    keyed = keyed.select("mask", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    group = ["mask", "bits", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            keys = np.column_stack([held[c].to_numpy() for c in group])
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)]))
            yield pairs(held["fingerprint"].to_numpy()[: starts[-1]], starts[:-1])
            held = held.slice(starts[-1]).combine_chunks()
        if held is not None:
            yield pairs(held["fingerprint"].to_numpy(), np.array([0]))

    def pairs(values: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        values, sizes = values.view(np.uint64), np.diff(np.append(starts, len(values)))
        two = starts[sizes == 2]
        two = two[np.bitwise_count(values[two] ^ values[two + 1]) <= max_bits] if len(two) else two
        a, b = [values[two]], [values[two + 1]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            members = values[start : start + size]
            first = linked(members, max_bits)
            moved = first != np.arange(size)
            a.append(members[first[moved]])
            b.append(members[moved])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

    met = keyed.repartition(*group).sortWithinPartitions(*group)
    return met.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's fingerprint and ``component_id``, the smallest doc_id reachable over links.

    Null and empty texts have fingerprint 0 and are linked like any other.  Rows with equal ids or
    fingerprints are one node; a row without an id joins its group, or has no component.  An
    empty table gives no rows.
    """
    prints = written(fingerprints(docs, words), "fingerprints", "lz4")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "prints", "lz4")
    links = link_fingerprints(nodes, max_bits)
    ids = nodes.where("first_id is not null")
    pairs = (
        links.join(ids.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("x")), "a")
        .join(ids.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("y")), "b")
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
    )
    groups = connected_components(pairs)
    named = nodes.join(groups, nodes.first_id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    found = near_duplicates(table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each near-duplicate group with all its columns: the one with the smallest id, or any if none has one.

    Rows are told apart by their place, so ids that are null or repeat change nothing.  Null and empty texts are
    near-duplicates of each other.
    """
    placed, place = with_places(docs)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(place).alias("place")).alias("doc_id")
    found = near_duplicates(placed.select(row, "text"))
    return without_places(placed, place, found.where("doc_id != component_id").select("doc_id.place")).select(docs.columns)
