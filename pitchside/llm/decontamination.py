"""Find benchmark questions in documents, also where their numbers, names or units were exchanged."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.common import small_batches, table, text_bytes, with_places, without_places, written

#: Measures that count as a unit when they follow a number.
UNITS = frozenset(
    b"% percent km m cm mm mile miles meter meters metre metres foot feet inch inches yard yards kg g mg lb lbs pound pounds "
    b"ounce ounces ton tons l ml litre litres liter liters gallon gallons cup cups s sec second seconds min minute minutes h "
    b"hour hours day days week weeks month months year years dollar dollars cent cents euro euros usd eur degree degrees mph "
    b"kmh watt watts volt volts".split()
)
#: Numbers in words.
NUMBER_WORDS = frozenset(
    b"zero two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million".split()
)
NAME, ENDS, NUMBER, UNIT = 1, 2, 4, 8
_OUTER = b".,;:!?()[]{}\"'`*#$&%|<>=+-_/\\~^@"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WINDOW = "pos int, hash long, slots array<string>"


class Codes(dict):
    """A word's code: a hash of its lower-case letters, and in the last four bits what it may stand for."""

    def __missing__(self, word: bytes) -> int:
        core = word.strip(_OUTER) or word
        low = core.lower()
        flags = ENDS if word[-1:] in b".!?:" or word[-2:-1] in b".!?" else 0
        if re.search(rb"\d", core) or low in NUMBER_WORDS:
            flags |= NUMBER
        elif low in UNITS:
            flags |= UNIT
        elif core.decode()[:1].isupper() and core != core.upper():
            flags |= NAME
        code = xxhash.xxh3_64_intdigest(low) & ~15 | flags
        if len(self) > 300_000:
            self.clear()
        self[word] = code
        return code


def template_windows(texts: list[bytes], codes: Codes, size: int, literals: int):
    """Hashes of all windows of ``size`` words with numbers, names and units replaced by placeholders.

    Yields twice (words, text number of each window, word number in all texts, first word of the text, hash, slots):
    once with names only inside sentences, once with every capitalised word as a name.  Windows with
    fewer than ``literals`` words of their own say too little and are left out.
    """
    split = [text.split() for text in texts]
    words = [word for each in split for word in each]
    sizes = np.array([len(each) for each in split])
    if len(words) < size:
        return
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    of_text, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    flags = (code & np.uint64(15)).astype(np.uint8)
    before = np.concatenate([[ENDS], flags[:-1]])
    before[first[sizes > 0]] = ENDS
    inside = (before & ENDS) == 0
    start = np.flatnonzero(of_text[: len(words) - size + 1] == of_text[size - 1 :])
    for names_inside in (True, False):
        name = (flags & NAME > 0) & (inside if names_inside else True)
        unit = (flags & UNIT > 0) & (before & NUMBER > 0)
        slot = np.select([flags & NUMBER > 0, unit, name], [1, 2, 3], 0)
        plain = np.where(slot > 0, slot.astype(np.uint64), code >> np.uint64(4))
        with np.errstate(over="ignore"):
            hashes = np.zeros(len(words) - size + 1, np.uint64)
            for i in range(size):
                hashes = (hashes ^ plain[i : len(words) - size + 1 + i]) * _MULTIPLIER
                hashes ^= hashes >> np.uint64(29)
        filled = np.concatenate([[0], np.cumsum(slot > 0)])
        enough = start[size - (filled[start + size] - filled[start]) >= literals]
        yield words, of_text, first, enough, hashes[enough], slot


def window_rows(words, of_text, first, start, hashes, slot, size: int) -> list[tuple]:
    """(text, position, hash, values in the placeholders) of some windows."""
    return [
        (t, i - f, h, [words[j].strip(_OUTER).lower().decode() for j in range(i, i + size) if slot[j]])
        for t, i, f, h in zip(
            of_text[start].tolist(), start.tolist(), first[of_text[start]].tolist(), hashes.view(np.int64).tolist(), strict=True
        )
    ]


def benchmark_windows(items: DataFrame, size: int, literals: int) -> DataFrame:
    """All template windows of the benchmark: item_id, pos, hash, slots."""
    kind = items.schema["item_id"].dataType.simpleString()
    return _windows(items.select("item_id", "text"), f"item_id {kind}, {WINDOW}", size, literals, None)


def _windows(rows: DataFrame, schema: str, size: int, literals: int, bitmap: bytes | None) -> DataFrame:
    key = rows.columns[0]
    types = [pa.int32(), pa.int64(), pa.list_(pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        bits = None if bitmap is None else np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little").astype(bool)
        for batch in small_batches(batches):
            found = []
            for words, of_text, first, start, hashes, slot in template_windows(text_bytes(batch.column(1)), codes, size, literals):
                if bits is not None:
                    known = bits[hashes & np.uint64(len(bits) - 1)]
                    start, hashes = start[known], hashes[known]
                found += window_rows(words, of_text, first, start, hashes, slot, size)
            if found:
                text, *columns = zip(*found, strict=True)
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), *arrays], names=[key, "pos", "hash", "slots"])

    return rows.mapInArrow(run, schema)


def hash_bitmap(windows: DataFrame, bits: int = 1 << 24) -> bytes:
    """A bitmap of fixed size with a bit set for every window hash; ``bits`` is a power of two."""
    place = F.col("hash").bitwiseAND(F.lit(bits - 1))
    parts = (
        windows.select(place.alias("place"))
        .groupBy((F.col("place") / 32768).cast("long").alias("part"))
        .agg(F.bitmap_construct_agg((F.col("place") % 32768)).alias("bits"))
        .collect()
    )
    whole = bytearray(bits // 8)
    for row in parts:
        whole[row.part * 4096 : row.part * 4096 + 4096] = row.bits
    return bytes(whole)


def in_order(matches: list[dict]) -> list[dict]:
    """The matches of the longest chain in which item and document both move on, with few changes of shift.

    A phrase that an item repeats with other values also meets its repetitions; those matches are not
    in the chain.  Of chains equally long, the one with more values left as they are is taken.
    """
    places = defaultdict(lambda: defaultdict(list))
    for match in matches:
        places[match["pos"]][match["doc_pos"] - match["pos"]].append(match)
    # after each matched position, the best chain (length less changes, equal values, matches, chain before) by its last shift
    order, ends = sorted(places), [{}]
    for pos in order:
        now = dict(ends[-1])
        for shift, here in places[pos].items():
            before = [(0, 0, None, None)]
            for last in ends[-1]:
                # a chain that ends further on in the document has to end earlier in the item
                chain = ends[bisect_left(order, pos - max(0, last - shift))].get(last)
                if chain:
                    before.append((chain[0] - (last != shift), chain[1], None, chain))
            length, equal, _, chain = max(before, key=lambda c: c[:2])
            equal += all(v["asked"] == v["found"] for match in here for v in match["values"])
            now[shift] = (length + 1, equal, here, chain)
        ends.append(now)
    chain, kept = max(ends[-1].values(), key=lambda c: c[:2]), []
    while chain:
        kept += chain[2]
        chain = chain[3]
    return kept


def exchanged(matches: list[dict], windows: int, min_share: float) -> tuple[float, bool] | None:
    """The share of an item's windows found and whether values differ; None if too few or exchanged inconsistently."""
    share = len({match["pos"] for match in matches}) / windows
    pairs = {(v["asked"], v["found"]) for match in matches for v in match["values"]}
    if share < min_share or len({asked for asked, _ in pairs}) < len(pairs):
        return None
    return share, any(asked != found for asked, found in pairs)


def contaminated(
    docs: DataFrame, items: DataFrame, size: int = 5, min_share: float = 0.8, literals: int = 3, drift: int = 16
) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``share`` of its windows found, ``reworded``.

    An item is found where ``min_share`` of its template windows follow each other as in the item
    (with up to ``drift`` / 2 words put in or left out) and its numbers, names and units are exchanged
    consistently: one value always for the same other one.  Where an item repeats a phrase, each of its
    windows is compared with its own counterpart.  ``reworded`` tells that some values were exchanged.  Null and empty texts hold nothing; items of fewer than ``size`` words are never found.
    Rows with equal ids count as one document, and items with equal ids as one item.

    Document windows pass a bitmap of the benchmark's hashes first, of 2 MB whatever the benchmark's size;
    those that pass are joined with the benchmark on the hash.
    """
    asked = written(benchmark_windows(items, size, literals), "benchmark-windows", "lz4")
    kind = docs.schema["doc_id"].dataType.simpleString()
    seen = _windows(docs.select("doc_id", "text"), f"doc_id {kind}, {WINDOW}", size, literals, hash_bitmap(asked))
    totals = asked.groupBy("item_id").agg(F.countDistinct("pos").alias("windows"))
    met = seen.withColumnsRenamed({"pos": "doc_pos", "slots": "doc_slots"}).join(asked.distinct(), "hash")
    shift = F.col("doc_pos") - F.col("pos")
    lanes = F.array(F.floor(shift / drift) * 2, F.floor((shift + drift // 2) / drift) * 2 + 1)
    met = met.withColumn("lane", F.explode(lanes))
    values = F.arrays_zip(F.col("slots").alias("asked"), F.col("doc_slots").alias("found")).alias("values")
    places = met.groupBy("doc_id", "item_id", "lane").agg(F.collect_set(F.struct("pos", "doc_pos", values)).alias("matches"))
    hits = F.size(F.array_distinct("matches.pos"))
    enough = places.join(totals, "item_id").where(hits / F.col("windows") >= min_share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for i, (matches, windows) in enumerate(zip(*(column.to_pylist() for column in batch.columns[2:]), strict=True)):
                result = exchanged(matches, windows, min_share) or exchanged(in_order(matches), windows, min_share)
                if result:
                    found.append((i, *result))
            if found:
                rows, shares, reworded = zip(*found, strict=True)
                ids = batch.select(["doc_id", "item_id"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*ids.columns, pa.array(shares, pa.float64()), pa.array(reworded, pa.bool_())],
                    names=["doc_id", "item_id", "share", "reworded"],
                )

    item_kind = items.schema["item_id"].dataType.simpleString()
    found = enough.select("doc_id", "item_id", "matches", "windows").mapInArrow(
        run, f"doc_id {kind}, item_id {item_kind}, share double, reworded boolean"
    )
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.min("reworded").alias("reworded"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold an item of the benchmark, with the item."""
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the rows that hold an item of the benchmark, with all their columns.

    Rows are told apart by their place, so ids that are null or repeat change nothing.
    """
    placed, place = with_places(docs)
    leaks = contaminated(placed.select(F.col(place).alias("doc_id"), "text"), table(spark, root, "benchmark"))
    return without_places(placed, place, leaks.select("doc_id")).select(docs.columns)
