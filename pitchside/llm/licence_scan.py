"""Find licence phrases and licence texts with one generalised suffix automaton over their words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitchside.llm.common import blocks_of_words, small_batches, table, text_bytes
from pitchside.llm.licence_texts import BASE_PHRASES, NAMING_PHRASES, TEXTS

#: ASCII letters lower-cased, digits and all bytes beyond ASCII kept, the rest turned to blanks.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

FOUND = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label:string,start:bigint,end:bigint,covered:double>>"
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass
class State:
    """A set of word strings that end at the same places of the texts."""

    length: int = 0
    link: int = -1
    next: dict[bytes, int] = field(default_factory=dict)
    ends: list[tuple[int, int]] = field(default_factory=list)  # text, number of words up to the end
    phrases: list[tuple[int, int]] = field(default_factory=list)  # words, phrase


class SuffixAutomaton:
    """Every string of words of several texts; ``phrases`` are told wherever they end."""

    def __init__(self, texts: list[list[bytes]], phrases: list[list[bytes]]):
        self.states = [State()]
        for number, words in enumerate(texts + phrases):
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, word)
                if number < len(texts):
                    self.states[last].ends.append((number, i + 1))
            if number >= len(texts):
                self.states[last].phrases.append((len(words), number - len(texts)))
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            self.states[state.link].ends += state.ends
        for state in sorted(self.states[1:], key=lambda s: s.length):
            state.phrases = state.phrases + self.states[state.link].phrases

    def _extend(self, last: int, word: bytes) -> int:
        states = self.states
        known = states[last].next.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = len(states)
        states.append(State(states[last].length + 1, 0))
        while last >= 0 and word not in states[last].next:
            states[last].next[word] = new
            last = states[last].link
        if last >= 0:
            target = states[last].next[word]
            exact = states[target].length == states[last].length + 1
            states[new].link = target if exact else self._split(last, word, target)
        return new

    def _split(self, at: int, word: bytes, target: int) -> int:
        """A state of its own for the strings of ``target`` that are one word longer than those of ``at``."""
        states, copy = self.states, len(self.states)
        states.append(State(states[at].length + 1, states[target].link, dict(states[target].next)))
        states[target].link = copy
        while at >= 0 and states[at].next.get(word) == target:
            states[at].next[word] = copy
            at = states[at].link
        return copy


@dataclass
class Scanner:
    """Streams texts through the automaton; a match of a licence text counts from ``min_words`` words on."""

    base: dict[str, str]
    naming: dict[str, str]
    texts: dict[str, str]
    min_words: int = 6
    max_gap: int = 12
    min_share: float = 0.5

    def __post_init__(self) -> None:
        phrases = [words_of(p.encode()) for p in (*self.base, *self.naming)]
        self.phrase_labels = [*self.base.values(), *self.naming.values()]
        self.text_labels = list(self.texts)
        bodies = [words_of(t.encode()) for t in self.texts.values()]
        self.text_words = [len(b) for b in bodies]
        self.states = SuffixAutomaton(bodies, phrases).states
        self.vocabulary = frozenset().union(*bodies, *phrases)

    def scan(self, text: bytes) -> tuple:
        """The fields of FOUND for one text."""
        states, vocabulary, root = self.states, self.vocabulary, self.states[0]
        total, at, length, before = 0, root, 0, -2
        places: list[tuple[int, int]] = []  # phrase, its first word
        matches: list[tuple[int, int, State]] = []  # end, words, state
        for block in blocks_of_words(text):
            words = words_of(block)
            for i in [i for i, word in enumerate(words) if word in vocabulary]:
                word, here = words[i], total + i
                following = at.next.get(word) if here == before + 1 else None
                if following is None:
                    if length >= self.min_words:
                        matches.append((before + 1, length, at))
                    if here != before + 1:
                        at, length = root, 0
                    while word not in at.next:
                        at = states[at.link]
                        length = at.length
                    following = at.next[word]
                at, length, before = states[following], length + 1, here
                for size, phrase in at.phrases:
                    if size <= length:
                        places.append((phrase, here - size + 1))
            total += len(words)
        if length >= self.min_words:
            matches.append((before + 1, length, at))
        return self._report(total, places, matches)

    def _report(self, total: int, places: list, matches: list) -> tuple:
        spans = self._chains(matches)
        base = [(p, start) for p, start in places if p < len(self.base)]
        starts = [start for _, start in base]
        base_labels = {self.phrase_labels[p] for p, _ in base}
        labels = {self.phrase_labels[p] for p, _ in places} | {s["label"] for s in spans}
        score = 1.0 if places else max((s["covered"] for s in spans), default=0.0)
        return (
            total, len(base), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base_labels)), ",".join(sorted(labels)), score, spans,
        )

    def _chains(self, matches: list) -> list[dict]:
        """Matches of one text in its own order, with small gaps, joined into spans that cover enough of it."""
        open_chains: dict[int, list[int]] = {}  # text: [start, end, end within the text, words covered]
        spans = []

        def close(text: int) -> None:
            start, end, _, covered = open_chains.pop(text)
            if covered >= self.min_share * self.text_words[text]:
                share = min(1.0, covered / self.text_words[text])
                spans.append({"label": self.text_labels[text], "start": start, "end": end, "covered": share})

        for end, length, state in matches:
            for text, place in dict(reversed(state.ends)).items():
                chain = open_chains.get(text)
                if chain and 0 <= end - length - chain[1] + length <= self.max_gap + length and place > chain[2]:
                    fresh = min(length, end - chain[1], place - chain[2])
                    open_chains[text] = [chain[0], end, place, chain[3] + fresh]
                else:
                    if chain:
                        close(text)
                    open_chains[text] = [end - length, end, place, length]
        for text in list(open_chains):
            close(text)
        return sorted(spans, key=lambda s: (s["start"], s["label"]))


def scan_licences(
    docs: DataFrame,
    base: dict[str, str] = BASE_PHRASES,
    naming: dict[str, str] = NAMING_PHRASES,
    texts: dict[str, str] = TEXTS,
) -> DataFrame:
    """Licence phrases and spans of licence texts in every document.

    Null and empty texts have no words.  Repeated rows are reported each on its own.  ``score`` is 1
    where a phrase names a licence, else the largest share of a licence text that is covered.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(base, naming, texts)
        for batch in small_batches(batches):
            columns = zip(*[scanner.scan(text) for text in text_bytes(batch.column(1))], strict=True)
            found = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {FOUND}")


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and texts in all documents."""
    return scan_licences(table(spark, root, "documents"))
