"""Text corpus operators against brute force, on small documents made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitchside.llm.components import connected_components
from pitchside.llm.decontamination import contaminated
from pitchside.llm.exact_dedup import exact_duplicates
from pitchside.llm.licence_scan import scan_licences
from pitchside.llm.line_dedup import without_repeated_lines
from pitchside.llm.packing import fullest, pack_documents, tokenizer_file
from pitchside.llm.passages import BlindTrie, without_repeats
from pitchside.llm.quality import fit_quality, score_quality
from pitchside.llm.simhash import linked, near_duplicates
from pitchside.llm.token_counts import CountTree, edited_trees, token_trees
from pitchside.llm.warc import archive_records, register
from pitchside.llm.word_ids import WordIds
from pitchside.session import new_work_dir

random.seed(7)
#: Texts of few letters share many passages; nulls, blanks, repeated and very long texts are among them.
PARTS = ["".join(random.choice("abc \n") for _ in range(300)) for _ in range(5)]
TEXTS = ["".join(p[a : a + random.randrange(150)] for p, a in ((random.choice(PARTS), random.randrange(200)) for _ in range(5))) for _ in range(60)]
TEXTS += [None, "", " \n ", "É é x", TEXTS[0], TEXTS[1], " " + TEXTS[1], "word " * 30_000]
DOCS = [(i * 37 % 101, text) for i, text in enumerate(TEXTS)] + [(5, "twice"), (5, "twice"), (None, "no id")]


@pytest.fixture(scope="module")
def docs(spark):
    # the extra columns are named like ones that the operators use
    rows = [(i, text, 1, "x") for i, text in DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, name int, component string").repartition(3)


def order(rows):
    return sorted(rows, key=repr)


def test_repeated_passages(docs):
    rows = [(i, (text or "").encode()) for i, text in DOCS]
    first: dict[bytes, float] = {}
    for i, data in rows:
        for p in range(len(data) - 49):
            key = data[p : p + 50]
            first[key] = min(first.get(key, np.inf), np.inf if i is None else i)
    want = []
    for i, data in rows:
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < (np.inf if i is None else i):
                gone[p : p + 50] = True
        want.append((i, len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    for size in (1 << 22, 4000):
        found = without_repeats(docs, part_bytes=size).collect()
        assert order((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == order(want)
        assert all(sum(b - a for a, b in r.spans) == r.n_removed for r in found)


def test_blind_trie_tells_equal_strings():
    trie, strings = BlindTrie(), [bytes(random.choice(b"ab") for _ in range(7)) for _ in range(500)]
    classes = [trie.add(s) for s in strings]
    assert len(set(strings)) == len(set(classes)) == len(set(zip(strings, classes, strict=True)))


def test_only_blanks_are_stripped_from_lines(spark):
    lines = ["half", "hal", "\x0bfoo\x0c", "Foo\t", "f", "tunnel\\", "u000C"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id for r in without_repeated_lines(docs, 2).where("n_dropped > 0").collect()} == {2, 3}


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(docs, keep_first):
    def key(line):
        return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    places: dict[str, list] = {}
    for i, text in DOCS:
        for p, line in enumerate((text or "").split("\n")):
            places.setdefault(key(line), []).append((i is not None, i or 0, p))
    want = []
    for i, text in DOCS:
        lines = (text or "").split("\n")
        drop = [
            bool(key(x)) and len({a[:2] for a in places[key(x)]}) >= 3 and not (keep_first and (i is not None, i or 0, p) == min(places[key(x)]))
            for p, x in enumerate(lines)
        ]
        want.append((i, len(lines), sum(drop), "\n".join(x for x, d in zip(lines, drop, strict=True) if not d)))
    found = without_repeated_lines(docs, 3, keep_first)
    assert found.columns == ["doc_id", "name", "component", "text", "n_lines", "n_dropped"]
    assert order((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in found.collect()) == order(want)


def test_a_text_with_many_copies_is_packed_once(spark, tmp_path):
    text = "\n".join(f"Match {i} was won by a late goal after {i * 7} minutes of play." for i in range(6))
    spark.createDataFrame([(i, text) for i in range(12)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").agg(F.sum("length").alias("n"))
    whole = len(WordIds(tokenizer_file("word_bpe_49k.json")).encode([text.encode()])[0]) // 4 + 1
    # a text left empty is packed as its end token alone
    assert [tuple(r) for r in tokens.where("n > 1").collect()] == [(0, whole)]


def test_exact_duplicates(docs):
    groups: dict[str, list] = {}
    for i, text in DOCS:
        groups.setdefault(re.sub(r"[\t-\r ]", "", text or ""), []).append((-len(text or ""), i is None, i))
    want = []
    for i, text in DOCS:
        bare = re.sub(r"[\t-\r ]", "", text or "")
        want.append((i, min(groups[bare])[2], len(groups[bare]), hashlib.sha256(bare.encode()).hexdigest()))
    found = exact_duplicates(docs, block_bytes=64).collect()
    assert order((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == order(want)
    assert sum(r.kept for r in found) == len(groups)


def test_near_duplicates(docs):
    found = near_duplicates(docs).collect()
    assert len(found) == len(DOCS)
    nodes = sorted({(r.doc_id, r.fingerprint) for r in found if r.doc_id is not None})
    group = {i: i for i, _ in nodes}
    for _ in nodes:
        for i, f in nodes:
            for j, g in nodes:
                if ((f ^ g) & (1 << 64) - 1).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    assert {(r.doc_id, r.component_id) for r in found if r.doc_id is not None} == set(group.items())


def test_linked_fingerprints_form_chains():
    chain = np.array([(1 << 4 * i) - 1 for i in range(16)], np.uint64)
    assert set(linked(chain, 4)) == {0} and list(linked(chain, 3)) == list(range(16))


def test_components_of_a_path_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}


def test_benchmark_items_reworded_consistently(spark):
    item = "Natalia sold clips to 48 of her friends in April, and then Natalia sold half as many clips in 3 hours."
    other = item.replace("Natalia", "Greta").replace("48", "12").replace("April", "June").replace("hours", "minutes")
    texts = [f"So. {item} End", f"So. {other} End", other.replace("then Greta", "then Paul"), "Clean text about clips and friends in April.", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert order(map(tuple, contaminated(rows, items).select("doc_id", "item_id", "reworded").collect())) == [(0, 7, False), (1, 7, True)]


def test_benchmark_items_that_repeat_a_phrase(spark):
    item = (
        "A baker sold 14 loaves of bread on Monday, 20 loaves of bread on Tuesday and 9 loaves of bread on Friday. "
        "How many loaves did he sell?"
    )
    other = item.replace("14", "31").replace("20", "45").replace("9", "62").replace("Tuesday", "Sunday")
    longer = item.replace("did he sell", "did he then really sell")
    between = item.replace("Monday, 20", "Monday, then 20")
    clean = "A baker sold 14 loaves of bread on Monday, and nobody knows how many were left."
    texts = [text for text in (item, other, longer, between, clean) for _ in range(16)]
    # each text starts at every place within a lane of shifts
    rows = spark.createDataFrame([(i, "so " * (i % 16) + text) for i, text in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r.doc_id: r.reworded for r in contaminated(rows, items).collect()}
    assert found == {i: 16 <= i < 32 for i in range(64)}


def test_quality_of_held_back_texts(spark):
    good = [" ".join(random.choice(["the", "match", "was", "won", "by", "a", "late", "goal"]) for _ in range(80)) + "." for _ in range(300)]
    bad = ["### ".join(random.choice(["WIN", "CASH", "NOW", "$$$"]) for _ in range(80)) for _ in range(300)]
    rows = spark.createDataFrame([(i, t, int(i < 300)) for i, t in enumerate(good + bad)], "doc_id long, text string, quality int")
    model = fit_quality(rows, rows.where("doc_id % 3 > 0").select("doc_id", "quality"), examples=50)
    held = score_quality(rows.where("doc_id % 3 = 0"), model).join(rows, "doc_id")
    assert held.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97
    assert score_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).where("score between 0 and 1").count() == 2
    assert fit_quality(rows, rows.where("quality = 1").select("doc_id", "quality")) is None


def test_archives_read_back(spark):
    register(spark)
    long, pages = "long page é " * 20, []
    pages = [(1, "http://a\nb", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "\r\n\r\n" * 400)]
    folder = new_work_dir(spark, "warc-test")
    archive_records(spark.createDataFrame(pages, "page_id long, url string, html string")).write.format("warc").mode("append").save(folder)
    found = {r.record_id: r for r in spark.read.format("warc").load(folder).collect()}
    assert len(found) == 6 and found["<urn:page:2>"].record_type == "revisit" and found["<urn:page:2>"].refers_to == "<urn:page:1>"
    assert all(bytes(found[f"<urn:page:{i}>"].payload) == (html or "").encode() for i, _, html in pages if i != 2)
    assert {r.payload_bytes for r in found.values()} == {len((h or "").encode()) for _, _, h in pages}
    headers = spark.read.format("warc").schema("record_id string, record_type string").load(folder)
    assert [r.record_id for r in headers.where("record_type = 'revisit'").collect()] == ["<urn:page:2>"]


def test_licences(spark):
    texts = ["Under CC-BY NC 4.0. All rights reserved. cc by", None, "", "Éall rights reserved", "General public license, version 3"]
    rows = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (11, 3, 1, 9, "cc-by,reserved"), (0, 0, None, None, ""), (0, 0, None, None, ""), (3, 0, None, None, ""), (5, 1, 0, 0, "gpl"),
    ]
    assert rows[4].labels == "gpl,gpl-3.0" and rows[1].score == 0


def test_packing_loses_no_token(spark, docs):
    tokenizer = tokenizer_file("word_bpe_49k.json")
    pieces = pack_documents(docs, tokenizer, capacity=64).toPandas()
    ids = WordIds(tokenizer).encode([(text or "").encode() for _, text in DOCS])
    assert pieces.length.sum() == sum(len(x) // 4 + 1 for x in ids)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = sequence.length.sum()
        assert total <= 64 and total & (total - 1) == 0
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
    assert fullest({5: 2, 4: 1, 3: 3}, 11) in ({5: 1, 3: 2}, {4: 1, 5: 0, 3: 2}, {5: 1, 3: 2})


def test_pieces_hold_the_ids_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = tokenizer_file("word_bpe_49k.json")
    # made up: signs, digits and curly apostrophes, which cut words
    texts = ["it’s, (so) 3,5km! " * 9, None, "", "C’est’. " * 40, "plain words, " * 30]
    pieces = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer, capacity=64).collect()
    one = Tokenizer.from_str(tokenizer)
    for doc_id, text in enumerate(texts):
        ids, at = [*one.encode(text or "", add_special_tokens=False).ids, 1], 0
        for piece in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[piece.start : at], "<u4").tobytes())
        assert at == len(ids)


def test_words_encoded_alone_equal_the_whole_text():
    from tokenizers import Tokenizer

    tokenizer = tokenizer_file("word_bpe_49k.json")
    texts = ["It's 3,5km... “Né” don't", "Áb a b <|endoftext|>x", "x" * 500, "ΣΑΣ İx ﬁ ½ 中文。", ""]
    whole = [e.ids for e in Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in WordIds(tokenizer).encode([t.encode() for t in texts])] == whole


def test_words_keep_their_ids_beside_signs():
    from tokenizers import Tokenizer

    tokenizer = tokenizer_file("word_bpe_49k.json")
    # made up: curly apostrophes, marks after letters, and what only looks like a special token
    texts = ["it’s, c’est’. he’s!", "sign, sign. sign!! (sign) sign3 “sign”", "a÷. s×, c😀! 中。b", "<|ENDOFTEXT|> <|endoftext|>, it's: don't."]
    whole = [e.ids for e in Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)]
    encoder = WordIds(tokenizer)
    assert encoder.count([t.encode() for t in texts]) == [len(ids) for ids in whole]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode([t.encode() for t in texts])] == whole
    # one word is remembered, whatever signs follow it
    assert [word for word in encoder._known if word.startswith("sign")] == ["sign"]


def test_edited_segments_wait_for_their_tokens():
    tree = CountTree.of([4, 5, 6], [1, 1, 1])  # "four", " five", " sixes"
    text, segment, changed = tree.edit("four five sixes", 4, 1, "")
    assert (text, changed, tree.tokens[1]) == ("fourfive sixes", "fourfive", 1)
    tree.put(segment, len(changed), 2)
    assert (tree.chars[1], tree.tokens[1]) == (len(text), 3)


def test_token_counts_follow_edits(spark, docs):
    tokenizer = tokenizer_file("word_bpe_49k.json")
    edits = [(i, turn, random.randrange(400), random.randrange(30), random.choice(["", "new words", "\n", "x"])) for i in range(101) for turn in range(4)]
    changes = spark.createDataFrame(edits, "doc_id long, turn int, at int, removed int, inserted string")
    done = edited_trees(token_trees(docs, tokenizer, 40), changes, tokenizer).collect()
    counts = WordIds(tokenizer).encode([(r.text or "").encode() for r in done])
    assert len(done) == len(DOCS) and [r.tokens_after for r in done] == [len(x) // 4 for x in counts]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    tokenizer = tokenizer_file("word_bpe_49k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        without_repeats(none), without_repeated_lines(none), exact_duplicates(none), near_duplicates(none), scan_licences(none),
        pack_documents(none, tokenizer), token_trees(none, tokenizer), contaminated(none, items),
    ):
        assert result.count() == 0
