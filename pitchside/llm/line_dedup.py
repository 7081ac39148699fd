"""Find lines that many documents share, and mark them in compressed per-document bitmaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.common import table, written

_BLANKS = r"\t\n\u000B\u000C\r "
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, other letters as they are; ``lower`` is the quick way where a text is ASCII alone."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(docs: DataFrame) -> DataFrame:
    """One row per line with a key: the 128-bit hash (k1, k2) of the line without outer blanks and case."""
    lines = docs.select("doc_id", "text_hash", F.posexplode(text_lines(ascii_lower(F.col("text")))).alias("pos", "line"))
    key = F.expr(f"trim(BOTH '{_BLANKS}' FROM line)")
    lines = lines.select("doc_id", "text_hash", "pos", key.alias("key")).where("key != ''")
    return lines.select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"))


def repeated_line_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Per document, the lines to drop: those whose key is found in ``min_docs`` documents or more.

    Returns ``doc_id``, ``text_hash`` and ``dropped``, a map from word number to a word of 64 bits, one bit a
    line; words without a set bit, and documents without a dropped line, are left out.  With ``keep_first``
    the first occurrence (smallest document, then position) stays.

    Line hashes are partitioned by range over (key, document), so that a line which a third of all
    documents share spreads over many tasks; each task streams its sorted rows to the first
    occurrence in each document and returns one count per key.
    """
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    lines = line_keys(hashed)
    ranged = lines.repartitionByRange("k1", "k2", "doc_id").sortWithinPartitions("k1", "k2", "doc_id", "pos")
    firsts = ranged.groupBy("k1", "k2", "doc_id").agg(F.min("pos").alias("pos"))
    shared = firsts.groupBy("k1", "k2").agg(
        F.count("*").alias("n_docs"), F.min(F.struct("doc_id", "pos")).alias("first_place")
    )
    shared = written(shared.where(F.col("n_docs") >= min_docs).select("k1", "k2", "first_place"), "shared-lines", "lz4")
    dropped = lines.join(shared, ["k1", "k2"])
    if keep_first:
        dropped = dropped.where(~F.struct("doc_id", "pos").eqNullSafe(F.col("first_place")))
    bit = F.expr("shiftleft(1L, pos % 64)")
    words = dropped.groupBy("doc_id", "text_hash", F.expr("pos div 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")
    )


def without_repeated_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """``docs`` with the marked lines taken out of ``text``, and ``n_lines`` and ``n_dropped`` (long) added.

    Null texts count as one empty line and come back empty.  Lines of blanks alone always stay.
    Repeated rows keep their number; documents without an id count as one document.
    """
    bitmaps = repeated_line_bitmaps(docs, min_docs, keep_first).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("dropped").alias("_dropped")
    )
    joined = docs.join(
        bitmaps, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left"
    )
    lines = text_lines(docs["text"])
    kept = F.filter(
        lines,
        lambda line, i: F.coalesce(F.expr("1L") * F.getbit(F.try_element_at("_dropped", F.floor(i / 64).cast("int")), i % 64), F.lit(0)) == 0,
    )
    text = F.when(F.col("_dropped").isNull(), F.coalesce(docs["text"], F.lit(""))).otherwise(F.array_join(kept, "\n"))
    counted = F.aggregate(F.coalesce(F.map_values("_dropped"), F.array().cast("array<bigint>")), F.lit(0).cast("long"), lambda n, w: n + F.bit_count(w))
    others = [docs[c] for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return joined.select(
        *others, text.alias("text"), F.size(lines).cast("long").alias("n_lines"), counted.alias("n_dropped")
    )


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as counts and a checksum."""
    done = without_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with lines that ten or more of them share only where they first occur; ``n_chars`` follows the text.

    The first occurrence stays so that a text with ten or more copies keeps one of them.
    """
    done = without_repeated_lines(docs, keep_first=True)
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done.select(docs.columns)
