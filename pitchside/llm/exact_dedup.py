"""Exact duplicates by deterministic block naming.

Each document's text is cut into blocks of fixed size.  Equal blocks get the same integer name, then
equal pairs of adjacent names do, until one name is left of each document: equal names mean equal
texts, without any hash that could collide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.common import BLANK, small_batches, table, text_bytes, written


def text_blocks(docs: DataFrame, block_bytes: int = 4096, held_bytes: int = 1 << 24) -> DataFrame:
    """One row per block of every text without its white space.

    ``place`` numbers all blocks, ``row`` is the place of the text's first block.  A block that a task
    has met before has no ``block`` but, as ``same``, the place where it stood; a task remembers
    ``held_bytes`` of blocks at a time.  So a text that fills a third of the table is sent on once per
    task and not once per copy.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, chars long, sha string, blocks long, idx long, place long, same long, block binary"
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, known, held = TaskContext.get().partitionId() << 40, {}, 0
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
                chars = len(text.decode())
                text = text.translate(None, BLANK)
                sha, row, count = hashlib.sha256(text).hexdigest(), place, max(1, -(-len(text) // block_bytes))
                for i in range(count):
                    block = text[i * block_bytes : (i + 1) * block_bytes]
                    same = known.setdefault(block, place)
                    rows.append((row, doc_id, chars, sha, count, i, place, same, block if same == place else None))
                    held += len(block) if same == place else 0
                    place += 1
                if held > held_bytes:
                    known, held = {}, 0
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def text_names(blocks: DataFrame) -> DataFrame:
    """``row``, ``blocks`` and ``name``: texts with as many blocks are equal if and only if their names are.

    The name of a block, and of a pair of names, is the first place where it stands.
    """
    by_block = Window.partitionBy("block")
    named = blocks.where("block is not null").select("same", F.min("place").over(by_block).alias("name"))
    names = written(blocks.select("row", "blocks", "idx", "same").join(named, "same").select("row", "blocks", "idx", "name"), "names", "lz4")
    done = names.where("blocks = 1").select("row", "blocks", "name")
    left, width = names.where("blocks > 1"), 1
    longest = left.agg(F.max("blocks")).first()[0] or 1
    while width < longest:
        width *= 2
        pairs = left.groupBy("row", "blocks", F.expr("idx div 2").alias("idx")).agg(
            F.max(F.expr("if(idx % 2 = 0, name, null)")).alias("a"),
            F.coalesce(F.max(F.expr("if(idx % 2 = 1, name, null)")), F.lit(-1)).alias("b"),
        )
        pairs = written(pairs, "pairs", "lz4")
        place = F.col("row") + F.col("idx") * width
        first = written(pairs.groupBy("a", "b").agg(F.min(place).alias("name")), "pair-names", "lz4")
        left = pairs.join(first, ["a", "b"]).select("row", "blocks", "idx", "name")
        done = done.unionByName(left.where(F.col("blocks").between(width // 2 + 1, width)).select("row", "blocks", "name"))
        left = left.where(F.col("blocks") > width)
    return done


def exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """One row per document with its group of texts that are equal but for white space.

    ``keep_id`` is the document of the group that stays: the longest original text, then the smallest
    id.  Null texts count as empty, and empty texts as equal.  Of rows with equal ids too, one
    stays; rows without an id stay only if no other row of their length does.  Columns: doc_id,
    keep_id, group_size, kept, text_sha256 (of the text without white space).
    """
    blocks = written(text_blocks(docs, block_bytes), "blocks")
    rows = blocks.where("idx = 0").select("row", "doc_id", "chars", "sha").join(text_names(blocks), "row")
    # min() of a struct puts null first, so ids are led by whether they are missing
    order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = rows.groupBy("blocks", "name").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    return rows.join(written(groups, "groups", "lz4"), ["blocks", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates(table(spark, root, "documents"))
