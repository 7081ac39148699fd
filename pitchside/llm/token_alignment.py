"""Align the tokens of two tokenizers on the same texts, and count which token ids go together.

Texts are cut into units, mostly words with the blank before them.  Neither tokenizer has a token that
reaches across such a cut, so a text's alignment is that of its units in a row, and each worker process
aligns a unit once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitchside.llm.common import small_batches, table, written
from pitchside.llm.packing import tokenizer_file, tokenizer_path

#: A unit starts with white space whose first character is a blank or line break behind a visible character,
#: or with a full stop or comma behind a letter.  It goes on to where the next one starts.
_BODY = r"(?:[^\sA-Za-z]++|[A-Za-z]++(?![.,]))*+[A-Za-z]*+"
_UNIT = re.compile(rf"(?:[ \n]\s*+|[.,]){_BODY}(?:[^\S \n]\s*+{_BODY})*+")
#: Sentencepiece tokens that reach across the start of a unit; a model that has any gets whole texts.
_CROSSING = re.compile("[^▁]▁|[A-Za-z][.,]|.\n|\n.", re.DOTALL)
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

BROADCAST_PAIRS = 2_000_000

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


class Unit(NamedTuple):
    """The alignment of a piece of text: its groups as text, and how often each pair of ids is linked."""

    groups: str
    n_a: int
    n_b: int
    n_groups: int
    pairs: bytes
    times: bytes


def byte_decoder() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others, in order, are the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_places(text: str, places: np.ndarray) -> np.ndarray:
    """Places between characters as places between bytes."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])[places]


def token_ends(stops: np.ndarray | None, tokens: list[bytes]) -> np.ndarray:
    """The byte at which each token ends, from the ends of the tokenizer's spans and the tokens' own bytes.

    A span as long as its token is a coarse cut.  Tokens that share a character, or are one byte of it, have spans
    that are longer or empty: there the decoded bytes are counted.
    """
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    counted = np.cumsum(sizes)
    return counted if stops is None else np.where(np.diff(stops, prepend=0) == sizes, stops, counted)


def slices(data: np.ndarray, edges: np.ndarray) -> list[bytes]:
    """The bytes of ``data`` between neighbouring edges."""
    whole, at = data.tobytes(), (edges * data.itemsize).tolist()
    return [whole[a:b] for a, b in zip(at, at[1:], strict=False)]


class Aligner:
    """Aligns a byte-level tokenizer (a) with a sentencepiece model (b)."""

    def __init__(self, tokenizer_json: str, model: bytes, max_units: int = 500_000):
        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model)
        decoder = byte_decoder()
        self._bytes_a = {i: bytes(decoder[c] for c in token) if all(c in decoder for c in token) else token.encode()
                         for token, i in self._a.get_vocab().items()}
        self._bytes_b, crossing = [], False
        for i in range(self._b.get_piece_size()):
            piece = self._b.id_to_piece(i)
            crossing |= bool(_CROSSING.search(piece))
            byte = _BYTE_PIECE.fullmatch(piece) if self._b.is_byte(i) else None
            self._bytes_b.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
        self._unit = re.compile(".+", re.DOTALL) if crossing else _UNIT
        self._max_units = max_units
        self._known: dict[str, Unit | None] = {}

    def units(self, texts: list[str]) -> list[list[Unit | None]]:
        """The aligned units of a blank and each text; None for one that a tokenizer doesn't give back unchanged."""
        found = [self._unit.findall(" " + text) for text in texts]
        missing = set().union(*found).difference(self._known)
        if len(self._known) + len(missing) > self._max_units:
            # the half that came first has the frequent units
            self._known = dict(islice(self._known.items(), self._max_units // 2))
            missing = set().union(*found).difference(self._known)
        # these would merge with a unit that is put before or after them
        alone = [unit for unit in missing if unit[0] in ".," or unit[-1].isspace()]
        others = missing.difference(alone)
        ascii_only = [unit for unit in others if unit.isascii()]
        for units in [[unit] for unit in alone] + [ascii_only, list(others.difference(ascii_only))]:
            if units:
                self._learn(units)
        return [[self._known[unit] for unit in units] for units in found]

    def _learn(self, units: list[str]) -> None:
        """Encode the units as a few texts and take the alignment apart at their ends."""
        texts = ["".join(units[at : at + 64]) for at in range(0, len(units), 64)]
        a = [self._a.encode(text, add_special_tokens=False) for text in texts]
        ids_a = np.array([i for one in a for i in one.ids])
        # a line break never merges with what follows: behind it a unit is cut as it is within a text
        if data := "".join(texts).encode() if all(map(str.isascii, texts)) else b"":
            ids_b = np.concatenate([self._b.encode("\n" + text, return_type="numpy")[2:] for text in texts])
            stops_a = stops_b = None  # every character is a byte: the tokens' own sizes are their spans
        else:
            whole = [text.encode() for text in texts]
            data = b"".join(whole)
            b = [self._b.encode(b"\n" + text, return_type="offset_mapping") for text in whole]
            ids_b = np.array([i for one in b for i in one["ids"][2:]])
            before = np.cumsum([0, *map(len, whole)]).tolist()
            stops_a = np.concatenate([
                at + byte_places(text, np.array([stop for _, stop in one.offsets])) for at, text, one in zip(before, texts, a, strict=False)
            ])
            stops_b = np.concatenate([at - 1 + np.array([stop for _, stop in one["offsets"][2:]]) for at, one in zip(before, b, strict=False)])
        bytes_a, bytes_b = [self._bytes_a[i] for i in ids_a.tolist()], [self._bytes_b[i] for i in ids_b.tolist()]
        if b"".join(bytes_a) != data or b"".join(bytes_b) != data:
            if len(units) == 1:
                self._known[units[0]] = None
            else:
                self._learn(units[: len(units) // 2])
                self._learn(units[len(units) // 2 :])
            return
        ends = token_ends(stops_a, bytes_a), token_ends(stops_b, bytes_b)
        unit_ends = np.cumsum([len(unit.encode()) for unit in units])
        self._known.update(zip(units, aligned_units(ids_a, ids_b, *ends, unit_ends), strict=True))


def aligned_units(ids_a: np.ndarray, ids_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, unit_ends: np.ndarray) -> Iterator[Unit]:
    """Group tokens of both sides between the bytes where both have an end, unit by unit."""
    shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
    last = np.searchsorted(shared, unit_ends)  # each unit's last group
    edges = np.concatenate([[0], last + 1])

    # all ids in order of group and side, each with the sign that follows it
    place = np.concatenate([2 * group_a, 2 * group_b + 1])
    order = np.argsort(place, kind="stable")
    place = place[order]
    sign = np.where(np.diff(place, append=-1) == 0, ",", np.where(place % 2 == 0, "|", ";"))
    sign[np.searchsorted(place, 2 * last + 1, "right") - 1] = "\n"
    ids = map(str, np.concatenate([ids_a, ids_b])[order].tolist())
    texts = "".join([part for pair in zip(ids, sign.tolist(), strict=True) for part in pair]).split("\n")

    # each id once for a group and side with its number, then every id of a with every one of b
    key_a, times_a = np.unique(group_a << 32 | ids_a, return_counts=True)
    key_b, times_b = np.unique(group_b << 32 | ids_b, return_counts=True)
    first_b = np.searchsorted(key_b >> 32, np.arange(len(shared) + 1))
    partners = np.diff(first_b)[key_a >> 32]
    left = np.repeat(np.arange(len(key_a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first_b[key_a[left] >> 32]
    pairs = (key_a[left] & 0xFFFFFFFF) << 32 | key_b[right] & 0xFFFFFFFF
    pair_edges = np.searchsorted(key_a[left] >> 32, edges)

    counts = [np.diff(np.searchsorted(group, edges)).tolist() for group in (group_a, group_b)]
    links = slices(pairs, pair_edges), slices(times_a[left] * times_b[right], pair_edges)
    return map(Unit, texts, *counts, np.diff(edges).tolist(), *links)


_aligners: dict[int, Aligner] = {}


def align_tokens(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Align both tokenizers on every text; adds the columns of ``ALIGNED`` to ``doc_id``.

    Both tokenizers encode a blank and the text.  ``groups`` holds the smallest runs of tokens that end at
    the same byte, as ``a1,a2|b1;a3|b2,b3`` with the ids of both.  Tokens of one group are linked;
    ``pairs`` has each linked pair of ids once, as ``a << 32 | b``, and ``times`` how often.  A text that
    is null or empty, or that a tokenizer changes, has no tokens: counts of 0 and empty lists.  Every
    row gives a row, whether ids repeat or are null.
    """
    key = hash((tokenizer_json, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _aligners:
            _aligners[key] = Aligner(tokenizer_json, model)
        aligner = _aligners[key]
        for batch in small_batches(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            rows = [aligned_text(units if text else [None]) for text, units in zip(texts, aligner.units(texts), strict=True)]
            pairs, times = ([r[k] for r in rows] for k in (5, 6))
            starts = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            columns = [pa.array([r[k] for r in rows], pa.string() if k == 4 else pa.int64()) for k in range(5)]
            lists = [pa.ListArray.from_arrays(starts, pa.array(np.concatenate(part))) for part in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *lists], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(field.split()[0] for field in ALIGNED.split(", "))]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {ALIGNED}")


def aligned_text(units: list[Unit | None]) -> tuple:
    """One row of ``ALIGNED`` from a text's units."""
    if None in units:
        none = np.empty(0, np.int64)
        return 0, 0, 0, 0, "", none, none
    groups, n_a, n_b, n_groups, pairs, times = zip(*units, strict=True)
    times = np.frombuffer(b"".join(times), np.int64)
    pairs = np.frombuffer(b"".join(pairs), np.int64)
    if times.max() < 100:
        pairs, total = np.unique(np.repeat(pairs, times), return_counts=True)
    else:
        pairs, place = np.unique(pairs, return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, times)
    return sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), ";".join(groups), pairs, total


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n`` (how many texts hold it linked) and ``best`` (whether no pair of the same a has more)."""
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    a = F.shiftright("pair", 32)
    highest = counts.groupBy(a.alias("a")).agg(F.max("n").alias("highest"))
    return counts.join(highest, a == F.col("a")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def link_counts(aligned: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of every aligned text with ``n_best``, its links whose pair is a best one, and ``count_sum``,
    the counts of its links' pairs added up.

    Counts of at most ``BROADCAST_PAIRS`` pairs are sent to the links; more are joined by shuffle.
    """
    rows = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = written(pair_counts(rows), "pair-bests")
    counts = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts
    links = rows.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )
    joined = rows.join(sums, "row", "left")
    return joined.select(*columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")])


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokenizer line up on every document."""
    model = tokenizer_path("piece_bpe_32k.model").read_bytes()
    aligned = align_tokens(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), model)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    found = link_counts(aligned.select(*counts, digest, "pairs", "times"), *counts, "groups_sha256")
    return found.select(*counts, "n_best", "count_sum", "groups_sha256")
