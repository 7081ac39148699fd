"""Group the spelling variants of words: near words that are much more frequent give the form.

Candidates come from an index of grams of variable length.  A gram that many words have is extended by the
next character until it is rare, so lists of words with a gram in common stay short.  One edit
changes only the grams around it; each word therefore needs a lookup under only a few of its grams.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.common import small_batches, written

#: Every character but the letters of ASCII and Latin-1, in Latin-1; there one byte is one code point.
_NO_LETTER = re.compile(rb"[^A-Za-z\xc0-\xff]+")
_START, _END = "^", "$"


def word_counts(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of words that are long and frequent enough.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF in whole texts, with A-Z in lower case.
    Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                letters = _NO_LETTER.sub(b" ", (text or "").encode("latin-1", "replace"))
                counts.update(letters.lower().split(b" "))
            if len(counts) > 500_000:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    def rows(counts: Counter[bytes]) -> pa.RecordBatch:
        long = [word for word in counts if len(word) >= min_letters]
        words = [word.decode("latin-1") for word in long]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in long], pa.int64())], names=["word", "n"])

    found = docs.select("text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def frequent_grams(words: DataFrame, longest: int, max_list: int = 32, max_grams: int = 200_000) -> dict[str, int]:
    """Grams of 2 to ``longest`` characters that more words have than a list should hold, with their number.

    A word has at most ``longest`` times its length of grams.  The least number counted as frequent rises with all
    grams of all words, so there are never more than ``max_grams`` frequent ones, however many words there are.
    """
    marked = F.concat(F.lit(_START), "word", F.lit(_END))
    grams = words.select(marked.alias("w")).select("w", F.explode(F.sequence(F.lit(2), F.lit(longest))).alias("size"))
    grams = grams.where("length(w) >= size").select(F.explode(F.expr("transform(sequence(1, length(w) - size + 1), i -> substring(w, i, size))")).alias("gram"))
    total = words.agg(F.sum((F.length("word") + 2) * (longest - 1))).first()[0] or 0
    least = max(max_list, total // max_grams)
    return {r.gram: r.n for r in grams.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > least).collect()}


def index_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[str, int]]:
    """The grams under which a word is indexed, each with its number among equal grams of the word.

    From every place the word gives the shortest gram that is not frequent, at most ``longest`` characters.  Which
    one that is depends on its own characters only, so an edit affects no gram but those that cover it.  Words that
    are one edit apart thus share all but that many grams, and have one in common among as many and
    one more, taken from the rarest.
    """
    text = _START + word + _END
    grams, covering = [], [0] * (len(text) + 1)
    for start in range(len(text) - 1):
        stop = start + 2
        while stop < len(text) and stop - start < longest and text[start:stop] in frequent:
            stop += 1
        grams.append(text[start:stop])
        covering[start] += 1
        covering[stop] -= 1
    affected = most = 0
    for change in covering:
        affected += change
        most = max(most, affected)
    seen: Counter[str] = Counter()
    numbered = []
    for gram in grams:
        seen[gram] += 1
        numbered.append((frequent.get(gram, 0), gram, seen[gram]))
    return [(gram, number) for _, gram, number in sorted(numbered)[: most + 1]]


def near_words(words: DataFrame, min_letters: int = 6) -> DataFrame:
    """Both directions (``word``, ``near``, and ``n``, the near word's number) of all pairs of words that are
    one inserted, deleted or replaced code point apart."""
    longest = min_letters  # a word always has more grams than can cover one character
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4096):
            found = [index_grams(word, frequent.value, longest) for word in batch.column(0).to_pylist()]
            place = pa.array([i for i, grams in enumerate(found) for _ in grams], pa.int32())
            keys = pa.array([f"{gram}{number}" for grams in found for gram, number in grams], pa.string())
            # which letters a word has, as bits: one edit changes at most two
            masks = pa.array([sum(1 << b for b in {ord(c) % 63 for c in word}) for word in batch.column(0).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([keys, *(c.take(place) for c in (*batch.columns, masks))], names=["gram", "word", "n", "letters"])

    index = written(words.select("word", "n").mapInArrow(run, "gram string, word string, n long, letters long"), "grams", "lz4")
    a, b = index.alias("a"), index.alias("b")
    near = F.expr(
        "a.gram = b.gram AND a.word < b.word AND abs(length(a.word) - length(b.word)) <= 1 "
        "AND bit_count(a.letters ^ b.letters) <= 2 AND levenshtein(a.word, b.word, 1) = 1"
    )
    pairs = a.join(b, near).selectExpr("a.word AS x", "a.n AS x_n", "b.word AS y", "b.n AS y_n").distinct()
    return pairs.selectExpr("stack(2, x, y, y_n, y, x, x_n) AS (word, near, n)")


def spelling_variants(words: DataFrame, ratio: int = 5, min_letters: int = 6) -> DataFrame:
    """Each word's form and root; takes distinct ``word`` of at least ``min_letters`` code points with ``n``.

    ``form`` is the most frequent near word (of equal ones the first in code-point order) if it has at least
    ``ratio`` times the word's number, else null; ``root`` is where following the forms ends.  Also
    returns ``n``, ``n_near`` (the number of near words) and ``form_n``.  An empty table gives no rows.
    """
    words = written(words.select("word", "n"), "words")
    best = near_words(words, min_letters).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))
    takes = -F.col("best.n") >= ratio * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", F.when(takes, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(takes, -F.col("best.n")).alias("form_n"),
    )
    forms = written(forms, "forms")
    roots = roots_of(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots_of(steps: DataFrame) -> DataFrame:
    """Follow the steps from ``word`` to ``root`` to their ends; each pass doubles how far a step reaches."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots", "lz4")
        if steps.where("next IS NOT NULL").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")
