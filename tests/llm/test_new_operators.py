"""Spelling variants, token alignment and embedding groups against brute force, and the pipeline's filters.

All texts, words and vectors are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitchside.llm import embedding_dedup
from pitchside.llm.decontamination import drop_contaminated
from pitchside.llm.embedding_dedup import groups_of, near_vectors
from pitchside.llm.packing import tokenizer_file, tokenizer_path
from pitchside.llm.quality import keep_good
from pitchside.llm.simhash import keep_one_of_each
from pitchside.llm.spelling import index_grams, spelling_variants, word_counts
from pitchside.llm.token_alignment import align_tokens, link_counts

rng = random.Random(5)


def edits(word: str) -> set[str]:
    """All words of the tests' letters that are one edit away."""
    letters = "abcé"
    out = {word[:i] + word[i + 1 :] for i in range(len(word))}
    out |= {word[:i] + c + word[j:] for i in range(len(word) + 1) for c in letters for j in (i, i + 1) if j <= len(word)}
    return out - {word}


def test_spelling_variants(spark):
    words = ["".join(rng.choices("abcé", k=rng.randrange(5, 9))) for _ in range(300)] + ["abcabc" * 40, "ABCabca"]
    texts = [" ".join(rng.choices(words, weights=[3000 / (i + 1) for i in range(len(words))], k=400)) for _ in range(40)]
    texts += [None, "", "abcabca1abcabca-É×÷ " * 9]
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").replace("A", "a").replace("B", "b").replace("C", "c")))
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: edits(w) & set(known) for w in known}
    form = {}
    for word, n in known.items():
        best = min(near[word], key=lambda w: (-known[w], w), default=None)
        if best and known[best] >= 5 * n:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    rows = [(i, t, i) for i, t in enumerate(texts)]
    found = spelling_variants(word_counts(spark.createDataFrame(rows, "doc_id long, text string, word int")))
    assert {tuple(r) for r in found.collect()} == want and form
    assert spelling_variants(word_counts(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_words_one_edit_apart_share_an_index_gram():
    words = ["".join(rng.choices("ab", k=rng.randrange(6, 10))) for _ in range(200)]
    grams = Counter(f"^{w}$"[i : i + n] for w in words for n in range(2, 7) for i in range(len(w) + 3 - n))
    frequent = {gram: n for gram, n in grams.items() if n > 9}
    index = {w: set(index_grams(w, frequent, 6)) for w in words}
    for word in index:
        assert all(index[word] & index[other] for other in edits(word) & set(index))


def test_token_alignment(spark):
    texts = ["Is it, naïve? 中文 😀😀 it's", None, "", " ", "two  blanks\n\n\tand tabs \r\n end.  ", "▁ is no blank", "<|endoftext|> </s> <0x0A>"]
    texts += ["".join(rng.choices(["a", "b", " ", "\n", "\t", "é", "😀", "中", "'s", "1", ".", ",", " the"], k=30)) for _ in range(200)]
    model = tokenizer_path("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json"))), SentencePieceProcessor(model_file=str(model))
    a.encode_special_tokens = True
    want, links = {}, {}
    for i, text in enumerate(texts):
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        data = (" " + (text or "")).encode()
        bytes_a = [a.decoder.decode([a.id_to_token(x)]).encode() for x in ids_a]
        if b"\xef\xbf\xbd" in b"".join(bytes_a):  # parts of a character: take their bytes from the vocabulary
            bytes_a = [vocabulary_bytes(a.id_to_token(x)) for x in ids_a]
        pieces = [b.id_to_piece(x) for x in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(x) else p.replace("▁", " ").encode() for x, p in zip(ids_b, pieces, strict=True)]
        links[i] = Counter()
        if not text or b"".join(bytes_b) != data:
            want[i] = (0, 0, 0, "")
            continue
        ends_a, ends_b = np.cumsum(list(map(len, bytes_a))).tolist(), np.cumsum(list(map(len, bytes_b))).tolist()
        groups, k, m = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            left, right = ids_a[k : ends_a.index(end) + 1], ids_b[m : ends_b.index(end) + 1]
            k, m = k + len(left), m + len(right)
            groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
            links[i].update((x, y) for x in left for y in right)
        want[i] = (len(ids_a), len(ids_b), len(groups), ";".join(groups))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), model.read_bytes())
    found = {r.doc_id: r for r in link_counts(aligned, "doc_id", "n_a", "n_b", "n_groups", "groups").collect()}
    assert {i: (r.n_a, r.n_b, r.n_groups, r.groups) for i, r in found.items()} == want
    held = Counter(pair for each in links.values() for pair in each)
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    for i, each in links.items():
        assert found[i].count_sum == sum(n * held[pair] for pair, n in each.items())
        assert found[i].n_best == sum(n for pair, n in each.items() if held[pair] == highest[pair[0]])


def vocabulary_bytes(token: str) -> bytes:
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
    return bytes(signs[c] for c in token)


@pytest.mark.parametrize("shard", [(3000, 6000), (150, 200)])
def test_embedding_groups(spark, monkeypatch, shard):
    monkeypatch.setattr(embedding_dedup, "SHARD_ROWS", shard[0])
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", shard[1])
    numbers = np.random.default_rng(3)
    base = numbers.normal(size=(500, 32))
    copies = np.concatenate([base[:1].repeat(120, 0), base[1:40].repeat(3, 0)])
    vectors = np.concatenate([base, copies + numbers.normal(size=copies.shape) * 0.08, base[:9]])
    labels = [int(i % 7 == 0) for i in range(len(vectors))]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(hits, False)
    rows = [(i, v.tolist(), x, 0) for i, (v, x) in enumerate(zip(vectors, labels, strict=True))]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0]]
    rows += [(1000 + i, v, 0, 0) for i, v in enumerate(odd)] + [(1100, rows[0][1], None, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node int").repartition(3)
    found = {r.vec_id: r for r in near_vectors(frame).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in [*range(1000, 1007), 1100])
    links = np.array([found[i].n_links for i in range(len(vectors))])
    assert (links <= hits.sum(1)).all() and links.sum() >= 0.98 * hits.sum()
    assert np.mean([found[i].component_id == g for i, g in enumerate(groups_of(hits))]) > 0.98
    assert near_vectors(spark.createDataFrame([], frame.schema)).count() == 0


def test_pipeline_filters_judge_each_row_by_itself(spark, tmp_path):
    item = "A farmer sold 14 crates of ripe apples on Monday and then gave 9 crates to his old neighbour Paul."
    story = "The match was decided late when the keeper left his goal and the ball went over him into the net."
    other = "Rain fell on the hills for days, so the river rose and people carried their things to higher ground."
    docs = [(1, story), (1, other), (None, story), (None, item), (2, item), (2, "Quite another short text."), (3, other), (3, other), (4, None), (5, "")]
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, _place string")

    def texts(frame):
        assert frame.columns == rows.columns
        return sorted((r.doc_id or 0, r.text or "") for r in frame.collect())

    left = texts(drop_contaminated(spark, rows, str(tmp_path)))
    assert left == sorted((i or 0, t or "") for i, t in docs if t != item)
    one_each = texts(keep_one_of_each(spark, rows, str(tmp_path)))
    assert one_each == [(1, other), (1, story), (2, item), (2, "Quite another short text."), (4, "")]

    junk = "WIN $$$ CASH NOW ### click"
    labelled = [(i, f"{story} {other} {i}" if i % 2 else f"{junk} {i} " * 9, i % 2) for i in range(10, 400)]
    spark.createDataFrame([(i, q) for i, _, q in labelled], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    bad = f"{junk} 12 " * 9
    held_out = next(i for i in range(11, 400, 2) if crc32(str(i).encode()) % 5 == 0)  # its label is not learnt from
    mixed = [(i, t) for i, t, _ in labelled] + [(None, bad), (held_out, bad), (None, f"{other} {story}")]
    kept = keep_good(spark, spark.createDataFrame(mixed, "doc_id long, text string"), str(tmp_path)).collect()
    assert not [r for r in kept if "CASH" in r.text] and len(kept) == 196
    empty = spark.createDataFrame([], "doc_id long, text string")
    for stage in (keep_good, keep_one_of_each, drop_contaminated):
        assert stage(spark, empty, str(tmp_path)).count() == 0
