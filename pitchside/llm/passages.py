"""Remove passages that stand in an earlier document too, by sorting suffixes.

A suffix array of all documents would have an entry for every byte.  Here only the suffixes at anchors
are exchanged between tasks: every window of ``length`` bytes has one anchor, which its own bytes
determine, so equal windows have equal anchors.  The work takes three passes over shards of documents:

1. each shard tells the hashes of its anchors, and learns which other shards have too;
2. each shard sends the text around those anchors, once per distinct text; tasks sort the suffixes of
   these texts and tell in which document each window stands first;
3. each shard removes the windows that stand first in another, earlier document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.common import table, text_bytes

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.uint64((1 << 24) - 1)
_LAST = np.iinfo(np.int64).max
_BLOCK = 1 << 20


def _joined(a: np.ndarray, b: np.ndarray, skip: int) -> np.ndarray:
    """Hashes of strings made of the one at i in ``a`` and the one at i + skip in ``b``."""
    with np.errstate(over="ignore"):
        mixed = a[: len(b) - skip] * _A
        mixed ^= mixed >> np.uint64(32)
        mixed += b[skip:]
        mixed *= _B
        mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of ``data[i : i + size]`` for every i, from hashes of strings of doubling length."""
    power, width, whole, done = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:
        if size & width:
            whole = power if whole is None else _joined(whole, power, done)
            done += width
        if 2 * width > size:
            return whole
        power, width = _joined(power, power, width), 2 * width


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return values if width == size else np.minimum(values[: len(values) - size + width], values[size - width :])


def runs(data: np.ndarray, length: int, core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of one text by anchor: first window, number of windows and hash of the anchor, a row per run.

    The anchor of a window is the leftmost string of ``core`` bytes in it with the smallest hash.
    """
    first, anchor, code = [], [], []
    for start in range(0, max(len(data) - length + 1, 0), _BLOCK):
        block = data[start : start + _BLOCK + length - 1]
        hashes = window_hashes(block, core)
        keys = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
        places = (sliding_min(keys, length - core + 1) & _PLACE).astype(np.int64)
        at = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        first.append(at + start)
        anchor.append(places[at] + start)
        code.append(hashes[places[at]])
    if not first:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    first, anchor, code = np.concatenate(first), np.concatenate(anchor), np.concatenate(code)
    fresh = np.concatenate([[True], anchor[1:] != anchor[:-1]])  # a run may go on in the next block
    first, code = first[fresh], code[fresh]
    return first, np.diff(np.append(first, len(data) - length + 1)), code


class BlindTrie:
    """Classes of equal strings among strings that share a long beginning.

    A node knows only the place of the first byte in which its strings differ.  A string goes down by
    those bytes alone to some leaf, and is compared in full with that one string.
    """

    def __init__(self) -> None:
        self.root: list | None = None  # [place, {byte: node}] or [string, class]
        self.classes = 0

    def _leaf(self, text: bytes) -> list:
        self.classes += 1
        return [text, self.classes - 1]

    def add(self, text: bytes) -> int:
        if self.root is None:
            self.root = self._leaf(text)
            return self.root[1]
        node = self.root
        while isinstance(node[1], dict):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[0] == text:
            return node[1]
        differ = int.from_bytes(node[0]) ^ int.from_bytes(text)
        place, other = len(text) - (differ.bit_length() + 7) // 8, node[0]
        above, node = None, self.root
        while isinstance(node[1], dict) and node[0] < place:
            above, node = node, node[1][text[node[0]]]
        leaf = self._leaf(text)
        if isinstance(node[1], dict) and node[0] == place:
            node[1][text[place]] = leaf
            return leaf[1]
        branch = [place, {other[place]: node, text[place]: leaf}]
        if above is None:
            self.root = branch
        else:
            above[1][text[above[0]]] = branch
        return leaf[1]


def suffix_classes(data: np.ndarray, starts: np.ndarray, length: int, shallow: int = 24) -> np.ndarray:
    """Equal numbers for equal strings ``data[start : start + length]``: deep-shallow suffix sorting.

    Multikey quicksort orders the suffixes by eight bytes at a time, as far as ``shallow`` bytes, and
    goes on only with those that are still tied; blind tries tell the rest apart.
    """
    tied, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, shallow, 8):
        word = np.zeros(len(tied), np.uint64)
        for i in range(8):
            word = word << np.uint64(8) | data[starts[tied] + depth + i]
        order = np.lexsort((word, group[tied]))
        tied, word = tied[order], word[order]
        fresh = np.concatenate([[True], (group[tied][1:] != group[tied][:-1]) | (word[1:] != word[:-1])])
        heads = np.flatnonzero(fresh)
        sizes = np.diff(np.append(heads, len(tied)))
        group[tied] = np.repeat(tied[heads], sizes)  # a group is named after one of its suffixes
        tied = tied[np.repeat(sizes > 1, sizes)]
        if not len(tied):
            return group
    tries: dict[int, BlindTrie] = {}
    names: dict[tuple[int, int], int] = {}
    text = data.tobytes()
    for i, start, g in zip(tied.tolist(), starts[tied].tolist(), group[tied].tolist(), strict=True):
        deep = tries.setdefault(g, BlindTrie()).add(text[start + shallow : start + length])
        group[i] = names.setdefault((g, deep), i)
    return group


def first_documents(codes: np.ndarray, docs: np.ndarray, sizes: np.ndarray, data: np.ndarray, length: int) -> tuple:
    """For each text of a run, the smallest document of each of its windows: (window, document) flat arrays.

    Equal texts are found first, by their own suffix order; only where an anchor has several texts are
    the windows inside them ordered too.
    """
    places = np.cumsum(sizes) - sizes
    padded = np.concatenate([data, np.zeros(2 * length, np.uint8)])
    texts = np.zeros(len(codes), np.int64)
    for size in np.unique(sizes):
        of_size = np.flatnonzero(sizes == size)
        texts[of_size] = of_size[suffix_classes(padded, places[of_size], int(size))]
    smallest = np.full(len(codes), _LAST)
    np.minimum.at(smallest, texts, docs)
    one = np.flatnonzero(texts == np.arange(len(codes)))
    _, anchor, number = np.unique(codes[one], return_inverse=True, return_counts=True)
    several = one[number[anchor] > 1]
    windows = sizes - length + 1
    offsets = np.cumsum(windows) - windows
    result = np.repeat(smallest[texts], windows)
    if len(several):
        inside = _ranges(windows[several])
        starts = np.repeat(places[several], windows[several]) + inside
        classes = suffix_classes(padded, starts, length)
        least = np.full(len(starts), _LAST)
        np.minimum.at(least, classes, np.repeat(smallest[several], windows[several]))
        result[np.repeat(offsets[several], windows[several]) + inside] = least[classes]
        rest = np.isin(texts, several) & (texts != np.arange(len(codes)))
        inside = _ranges(windows[rest])
        result[np.repeat(offsets[rest], windows[rest]) + inside] = result[np.repeat(offsets[texts[rest]], windows[rest]) + inside]
    return result, windows


def _ranges(sizes: np.ndarray) -> np.ndarray:
    """0 to size - 1 for every size, in a row."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _binary(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _schema(**types: pa.DataType) -> pa.Schema:
    return pa.schema([pa.field(name, kind) for name, kind in types.items()])


class Shard:
    """The runs of all documents of a shard, and its distinct anchors that others have too."""

    def __init__(self, rows: pa.Table, length: int, core: int):
        self.ids = rows["doc_id"].to_numpy(zero_copy_only=False)
        self.texts = [np.frombuffer(t, np.uint8) for t in text_bytes(rows["text"].combine_chunks())]
        self.length, self.core = length, core

    def runs(self) -> tuple[np.ndarray, ...]:
        """Text number, first window, number of windows, anchor hash."""
        found = [runs(text, self.length, self.core) for text in self.texts]
        return (np.repeat(np.arange(len(found)), [len(f[0]) for f in found]), *map(np.concatenate, zip(*found, strict=True)))


def without_repeats(docs: DataFrame, length: int = 50, core: int = 20, part_bytes: int = 1 << 22) -> DataFrame:
    """Remove every byte that is covered by a ``length``-byte string which an earlier document has too.

    Earlier means a smaller doc_id.  Rows without an id come last; rows with equal ids remove nothing
    from each other.  Null texts count as empty.  Returns ``doc_id``, ``kept`` (the remaining bytes),
    ``n_bytes``, ``n_removed`` and ``spans``, the removed runs as start and end.

    Documents are dealt into shards, and anchors into buckets, of about ``part_bytes`` of text each.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, total // part_bytes)
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"),
        "text",
        F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("shard"),
    )
    hashes_out = _schema(bucket=pa.int64(), shard=pa.int64(), codes=pa.binary())
    texts_out = _schema(bucket=pa.int64(), shard=pa.int64(), codes=pa.binary(), docs=pa.binary(), sizes=pa.binary(), data=pa.binary())
    firsts_out = _schema(shard=pa.int64(), heads=pa.binary(), tails=pa.binary(), counts=pa.binary(), docs=pa.binary())

    short_mask = np.uint32((1 << 31) - 1)

    def places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket of each anchor, and 31 more bits of its hash: enough to tell which may be shared."""
        return (codes % np.uint64(parts)).astype(np.int64), (codes // np.uint64(parts)).astype(np.uint32) >> np.uint32(1)

    def by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(bucket, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if len(part):
                yield int(bucket[part[0]]), part

    def tell_anchors(group: pa.Table) -> pa.Table:
        shard = Shard(group, length, core)
        text, _, _, codes = shard.runs()
        codes, first, inverse = np.unique(codes, return_index=True, return_inverse=True)
        other = np.zeros(len(codes), bool)
        other[inverse[shard.ids[text] != shard.ids[text[first]][inverse]]] = True
        bucket, short = places(codes)
        # the first bit tells that two documents of this shard have the anchor
        marked = short | other.astype(np.uint32) << np.uint32(31)
        number = group["shard"][0].as_py()
        return _binary([(b, number, marked[part].tobytes()) for b, part in by_bucket(bucket)], hashes_out)

    def find_shared(group: pa.Table) -> pa.Table:
        sent = [np.frombuffer(c, np.uint32) for c in group["codes"].to_pylist()]
        codes = np.concatenate(sent)
        _, inverse, count = np.unique(codes & short_mask, return_inverse=True, return_counts=True)
        shared = count > 1
        shared[inverse[codes > short_mask]] = True
        answers = np.split(shared[inverse], np.cumsum([len(c) for c in sent])[:-1])
        bucket = group["bucket"][0].as_py()
        rows = zip(group["shard"].to_pylist(), sent, answers, strict=True)
        return _binary([(bucket, shard, (c[keep] & short_mask).tobytes()) for shard, c, keep in rows], hashes_out)

    def send_texts(group: pa.Table, answers: pa.Table) -> pa.Table:
        if not group.num_rows:
            return _binary([], texts_out)
        shard = Shard(group, length, core)
        text, first, windows, codes = shard.runs()
        bucket, short = places(codes)
        pairs = zip(answers["bucket"].to_pylist(), answers["codes"].to_pylist(), strict=True)
        shared = [np.frombuffer(c, np.uint32).astype(np.int64) | b << 32 for b, c in pairs]
        shared = np.concatenate(shared or [np.zeros(0, np.int64)])
        known = np.flatnonzero(np.isin(short.astype(np.int64) | bucket << 32, shared))
        distinct: dict[tuple[int, bytes], int] = {}
        often: set[tuple[int, bytes]] = set()
        found = zip(codes[known].tolist(), text[known].tolist(), first[known].tolist(), windows[known].tolist(), strict=True)
        for code, t, start, count in found:
            key = (code, shard.texts[t][start : start + count + length - 1].tobytes())
            doc = int(shard.ids[t])
            if distinct.setdefault(key, doc) != doc:
                often.add(key)
                distinct[key] = min(distinct[key], doc)
        keys, owners = list(distinct), np.array(list(distinct.values()), np.int64)
        bucket, codes = places(np.array([k[0] for k in keys], np.uint64))
        # the first bit tells that several documents of this shard have the text
        sizes = np.array([len(k[1]) | (k in often) << 15 for k in keys], np.uint16)
        number, squeeze = group["shard"][0].as_py(), zstandard.ZstdCompressor(level=1)
        return _binary(
            [
                (b, number, codes[p].tobytes(), owners[p].tobytes(), sizes[p].tobytes(), squeeze.compress(b"".join([keys[i][1] for i in p.tolist()])))
                for b, p in by_bucket(bucket)
            ],
            texts_out,
        )

    def sort_suffixes(group: pa.Table) -> pa.Table:
        def column(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(group[name].to_pylist()), kind)

        codes, owners = column("codes", np.uint32), column("docs", np.int64)
        data = np.frombuffer(b"".join(map(zstandard.ZstdDecompressor().decompress, group["data"].to_pylist())), np.uint8)
        sizes, often = column("sizes", np.uint16).astype(np.int64) & 32767, column("sizes", np.uint16) > 32767
        firsts, windows = first_documents(codes, owners, sizes, data, length)
        text = np.repeat(np.arange(len(codes)), windows)
        starts = np.repeat(np.cumsum(sizes) - sizes, windows) + _ranges(windows)
        # consecutive windows of a text with the same first document are told together
        fresh = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (firsts[1:] != firsts[:-1])]))
        last = np.append(fresh[1:], len(text)) - 1
        news = often[text[fresh]] | (firsts[fresh] != owners[text[fresh]])
        fresh, last = fresh[news], last[news]
        hashes = window_hashes(data, length)
        home = np.repeat(group["shard"].to_numpy(), [len(c) // 4 for c in group["codes"].to_pylist()])[text[fresh]]
        columns = (hashes[starts[fresh]], hashes[starts[last]], (last - fresh + 1).astype(np.uint16), firsts[fresh])
        cuts = np.flatnonzero(np.diff(home)) + 1
        parts = zip(np.split(home, cuts), *(np.split(c, cuts) for c in columns), strict=True)
        return _binary([(int(part[0][0]), *(c.tobytes() for c in part[1:])) for part in parts if len(part[0])], firsts_out)

    def remove(group: pa.Table, answers: pa.Table) -> pa.Table:
        heads = np.frombuffer(b"".join(answers["heads"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(answers["counts"].to_pylist()), np.uint16).astype(np.int64)
        firsts = np.frombuffer(b"".join(answers["docs"].to_pylist()), np.int64)
        tails = np.frombuffer(b"".join(answers["tails"].to_pylist()), np.uint64)
        order = np.argsort(heads)
        heads, tails, counts, firsts = heads[order], tails[order], counts[order], firsts[order]
        likely = np.zeros(1 << 20, bool)
        likely[heads & np.uint64((1 << 20) - 1)] = True
        done = []
        for doc_id, text in zip(group["doc_id"].to_pylist(), text_bytes(group["text"].combine_chunks()), strict=True):
            data = np.frombuffer(text, np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            for start in range(0, max(len(data) - length + 1, 0) if len(heads) else 0, _BLOCK):
                hashes = window_hashes(data[start : start + _BLOCK + 2 * length], length)
                at = np.flatnonzero(likely[hashes[:_BLOCK] & np.uint64((1 << 20) - 1)])
                low, high = np.searchsorted(heads, hashes[at], "left"), np.searchsorted(heads, hashes[at], "right")
                at, each = np.repeat(at, high - low), np.repeat(low, high - low) + _ranges(high - low)
                end = at + counts[each] - 1
                # first and last window overlap: if both are equal, so is all between
                same = (end < len(hashes)) & (hashes[np.minimum(end, len(hashes) - 1)] == tails[each])
                at, end = at[same & (firsts[each] < doc_id)] + start, end[same & (firsts[each] < doc_id)] + start
                np.add.at(change, at, 1)
                np.add.at(change, end + length, -1)
            gone = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
            edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
            kept = data[~gone[1:-1]].tobytes()
            done.append((doc_id, kept, len(data), len(data) - len(kept), hashlib.sha256(kept).hexdigest(), edges.tolist()))
        return _binary(done, result_out)

    result_out = _schema(
        doc_id=pa.int64(), kept=pa.binary(), n_bytes=pa.int64(), n_removed=pa.int64(), kept_sha256=pa.string(), spans=pa.list_(pa.list_(pa.int64()))
    )
    by_shard = rows.groupBy("shard")
    hashes = by_shard.applyInArrow(tell_anchors, "bucket long, shard long, codes binary")
    shared = hashes.groupBy("bucket").applyInArrow(find_shared, "bucket long, shard long, codes binary")
    texts = by_shard.cogroup(shared.groupBy("shard")).applyInArrow(
        send_texts, "bucket long, shard long, codes binary, docs binary, sizes binary, data binary"
    )
    firsts = texts.groupBy("bucket").applyInArrow(sort_suffixes, "shard long, heads binary, tails binary, counts binary, docs binary")
    result = by_shard.cogroup(firsts.groupBy("shard")).applyInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, kept_sha256 string, spans array<array<long>>"
    )
    return result.withColumn("doc_id", F.when(F.col("doc_id") != _LAST, F.col("doc_id")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages of 50 bytes and more that an earlier document has, as counts and a checksum."""
    done = without_repeats(table(spark, root, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
