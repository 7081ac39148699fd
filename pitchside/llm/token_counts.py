"""Token counts that follow edits: only what an edit touches is encoded again."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.common import small_batches
from pitchside.llm.word_ids import word_ids

EDITS = "array<struct<turn:int,at:int,removed:int,inserted:string>>"
_BREAK = re.compile("[\t-\r ]")


def cut(text: str, chars: int) -> list[str]:
    """Segments of at least ``chars`` characters; each but the first starts with white space."""
    parts, start = [], 0
    while start < len(text):
        found = _BREAK.search(text, start + chars)
        end = found.start() if found else len(text)
        parts.append(text[start:end])
        start = end
    return parts or [""]


class CountTree:
    """Characters and tokens of a text's segments, summed in a binary tree.

    ``chars[1]`` and ``tokens[1]`` are the text's totals; the segments are the second half of the arrays.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.leaves = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, chars: list[int], tokens: list[int]) -> CountTree:
        leaves = 1 << (len(chars) - 1).bit_length()
        trees = []
        for values in (chars, tokens):
            tree = [0] * leaves + values + [0] * (leaves - len(values))
            for i in range(leaves - 1, 0, -1):
                tree[i] = tree[2 * i] + tree[2 * i + 1]
            trees.append(tree)
        return cls(*trees)

    def find(self, at: int) -> tuple[int, int]:
        """The segment that holds or ends at a character, and the character's place in it."""
        i = 1
        while i < self.leaves:
            i *= 2
            if at > self.chars[i]:
                at -= self.chars[i]
                i += 1
        return i, at

    def put(self, i: int, chars: int, tokens: int) -> None:
        self.chars[i], self.tokens[i] = chars, tokens
        while i > 1:
            i //= 2
            self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
            self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def edit(self, text: str, at: int, removed: int, inserted: str) -> tuple[str, int, str]:
        """Replace ``removed`` characters at ``at``; returns the new text, a segment and its text, which must be encoded again.

        That starts at the segment the edit touches, or at an earlier one where the edit took the white space
        away that set them apart.  The segment has no tokens until ``put`` sets them.
        """
        at = min(max(at, 0), len(text))
        removed = min(max(removed, 0), len(text) - at)
        first, inside = self.find(at)
        last, rest = self.find(at + removed)
        start, end = at - inside, at + removed - rest + self.chars[last]
        text = text[:at] + inserted + text[at + removed :]
        end += len(inserted) - removed
        while start and not _BREAK.match(text, start, max(end, start + 1)):
            first -= 1
            start -= self.chars[first]
        for i in range(first + 1, last + 1):
            self.put(i, 0, 0)
        self.put(first, end - start, 0)
        return text, first, text[start:end]


def int_lists(column: pa.Array) -> list[list[int]]:
    """The lists of numbers of a column without nulls."""
    values, edges = column.values.to_numpy().tolist(), column.offsets.to_numpy().tolist()
    return [values[a:b] for a, b in pairwise(edges)]


def token_trees(docs: DataFrame, tokenizer_json: str, segment_chars: int = 512) -> DataFrame:
    """``doc_id``, ``text`` and the count tree of every document (``chars`` and ``tokens``, see CountTree).

    The tokenizer is one that drops white space.  Null texts count as empty, with 0 tokens.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = pa.list_(pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_json)
        for batch in small_batches(batches):
            parts = [cut(text or "", segment_chars) for text in batch.column(1).to_pylist()]
            counts = iter(encoder.count([p.encode() for each in parts for p in each]))
            trees = [CountTree.of([len(p) for p in each], [next(counts) for _ in each]) for each in parts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([t.chars for t in trees], numbers), pa.array([t.tokens for t in trees], numbers)],
                names=["doc_id", "text", "chars", "tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text string, chars array<int>, tokens array<int>")


def edited_trees(trees: DataFrame, edits: DataFrame, tokenizer_json: str) -> DataFrame:
    """Texts and trees after ``edits`` (doc_id, turn, at, removed, inserted), applied in the order of ``turn``.

    ``at`` and ``removed`` count characters of the text as the earlier edits left it; what lies outside
    the text is cut off, and nulls count as 0 or empty.  Adds ``tokens_before``, ``tokens_after`` and ``encoded_chars``.
    Documents without edits come back as they are; edits of unknown documents have no effect.
    """
    kind = trees.schema["doc_id"].dataType.simpleString()
    each = F.struct(*(F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in ("turn", "at", "removed")),
                    F.coalesce("inserted", F.lit("")).alias("inserted"))
    lists = edits.groupBy("doc_id").agg(F.sort_array(F.collect_list(each)).cast(EDITS).alias("edits"))
    rows = trees.join(lists, "doc_id", "left").select("doc_id", "text", "chars", "tokens", "edits")
    numbers = pa.list_(pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_json)
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            trees = [CountTree(*each) for each in zip(int_lists(batch.column(2)), int_lists(batch.column(3)), strict=True)]
            before, encoded, changed = [tree.tokens[1] for tree in trees], [0] * len(trees), []
            for i, edits in enumerate(batch.column(4).to_pylist()):
                for one in edits or []:
                    texts[i], segment, new = trees[i].edit(texts[i] or "", one["at"], one["removed"], one["inserted"])
                    encoded[i] += len(new)
                    changed.append((trees[i], segment, new))
            # the batch's changed segments are encoded together; of a segment's texts the last counts, none if it is empty now
            counts = encoder.count([new.encode() for _, _, new in changed])
            for (tree, segment, _), tokens in zip(changed, counts, strict=True):
                tree.put(segment, tree.chars[segment], tokens if tree.chars[segment] else 0)
            columns = [texts, [t.chars for t in trees], [t.tokens for t in trees], before, [t.tokens[1] for t in trees], encoded]
            types = [pa.string(), numbers, numbers, pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["doc_id", "text", "chars", "tokens", "tokens_before", "tokens_after", "encoded_chars"],
            )

    return rows.mapInArrow(
        run,
        f"doc_id {kind}, text string, chars array<int>, tokens array<int>, "
        "tokens_before long, tokens_after long, encoded_chars long",
    )
