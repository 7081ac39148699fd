"""Token ids of words, remembered per worker process."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

#: The tokenizer's units in a word without apostrophes: letters, single digits, runs of other characters.
_UNITS = re.compile("[a-z\x80-\U0010ffff]+|[0-9]|[^a-z0-9\x80-\U0010ffff]+")
#: A letter and a sign or digit after it.  Apostrophes are left out, and ``<``, ``|`` and ``>``, which special tokens have.
_SIGNS = r"([a-zÀ-ÖØ-öø-ÿ])([!-&(-;=?@\[-`{}~])"
#: What looks like a special token once it is in lower case, but is none.
_CAPITALS = r"(<\|)([A-Za-z]*[A-Z])"


def letters(word: str) -> bool:
    """Whether a word is of letters alone, also in lower case: some capitals turn into a letter and a mark."""
    return word.isalpha() and (word.isascii() or word.lower().isalpha())


def units(word: str) -> list[str]:
    """A lower-case word cut where the tokenizer cuts it; uncut where only the tokenizer can tell.

    That is so for apostrophes (``'s`` is a unit), special tokens and characters beyond ASCII that are no letters.
    """
    if "'" in word or "<|" in word:
        return [word]
    cut = _UNITS.findall(word)
    return cut if word.isascii() or all(unit.isascii() or letters(unit) for unit in cut) else [word]


class WordIds:
    """Encodes texts word by word with a tokenizer that lower-cases and drops white space.

    Such a tokenizer never looks across white space, so a text's ids are its words' ids in a row.
    Most words repeat: each is encoded once and kept as little-endian 32-bit ids, up to
    ``max_words`` of them; then the half that came first stays, which has the frequent words.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 500_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # for words of lower-case letters alone the split pattern comes down to white space
        self._plain = Tokenizer.from_str(tokenizer_json)
        self._plain.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self._plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self._tokenizer.get_vocab()
        self._ends_unit = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_unit[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._max_words = max_words
        self._known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        starts, word, ids = self._look_up(texts)
        placed = pa.array(ids, pa.large_binary()).take(word)
        return pc.binary_join(pa.ListArray.from_arrays(starts, placed), pa.scalar(b"", pa.large_binary())).to_pylist()

    def count(self, texts: list[bytes]) -> list[int]:
        """How many ids each text has."""
        starts, word, ids = self._look_up(texts)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return np.diff(np.concatenate([[0], np.cumsum(sizes[word])])[starts]).tolist()

    def _look_up(self, texts: list[bytes]) -> tuple[pa.Array, pa.Array, list[bytes]]:
        """Where each text's words start, which distinct word each is, and the distinct words' ids.

        Signs and digits that follow a letter count as words of their own: fewer words are distinct then.
        """
        lower = pc.ascii_lower(pc.replace_substring_regex(pa.array(texts, pa.binary()).cast(pa.string()), _CAPITALS, r"\1 \2"))
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(lower, _SIGNS, r"\1 \2"))
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        missing = [word for word in distinct if word not in self._known]
        if len(self._known) + len(missing) > self._max_words:
            self._known = dict(islice(self._known.items(), self._max_words // 2))
            missing = [word for word in distinct if word not in self._known]
        self._learn(missing)
        return words.offsets, coded.indices, list(map(self._known.__getitem__, distinct))

    def _learn(self, words: list[str]) -> None:
        known = self._known
        plain = [word for word in words if letters(word)]
        cut = {word: units(word) for word in set(words).difference(plain)}
        parts = set(chain.from_iterable(cut.values())).difference(known, plain)
        plain += [part for part in parts if letters(part)]
        known.update(self._encoded(plain, [part for part in parts if not letters(part)]))
        known.update((word, b"".join([known[unit] for unit in units])) for word, units in cut.items() if len(units) > 1)

    def _encoded(self, letters: list[str], mixed: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of each word.  Words of letters alone are one unit each to the tokenizer: they go through it
        as one text, which is much faster, and come apart at the ids that end a unit."""
        (one,) = self._plain.encode_batch_fast([" ".join(letters)], add_special_tokens=False)
        ids = np.array(one.ids, "<u4")
        ends = np.flatnonzero(self._ends_unit[ids]) + 1
        if len(ends) == len(letters):
            data, edges = ids.tobytes(), [0, *(4 * ends).tolist()]
            yield from zip(letters, [data[a:b] for a, b in pairwise(edges)], strict=True)
        else:
            mixed = letters + mixed
        for word, one in zip(mixed, self._tokenizer.encode_batch_fast(mixed, add_special_tokens=False), strict=True):
            yield word, np.array(one.ids, "<u4").tobytes()


_encoders: dict[tuple[int, int], WordIds] = {}


def word_ids(tokenizer_json: str) -> WordIds:
    """This process's encoder for a tokenizer; tasks that run in the same worker share it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    key = (len(tokenizer_json), hash(tokenizer_json))
    if key not in _encoders:
        _encoders[key] = WordIds(tokenizer_json)
    return _encoders[key]
