"""Licence scan, line dedup, language identification, subword scores and benchmark search on small texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordernest.llm import decontaminate
from ordernest.llm.decontaminate import benchmark_matches
from ordernest.llm.language_id import SAMPLE_TEXTS, identify_language, sample_candidates
from ordernest.llm.lattice_score import Lattice, lattice_scores
from ordernest.llm.license_scan import TEMPLATES, scan_licenses
from ordernest.llm.line_dedup import remove_repeated_lines

SCHEMA = "doc_id long, text string, score string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_every_licence_is_told_from_those_with_like_wording(spark):
    texts = [(label, t) for label, ts in TEMPLATES.items() for t in ts]
    texts += [("lgpl", TEMPLATES["lgpl"][0].replace("library", "program")), ("agpl", TEMPLATES["agpl"][0].replace(":", ";").lower())]
    rows = [(i, f"Words before. {t} Words after.", "x") for i, (_, t) in enumerate(texts)]
    rows.append((len(texts), f" {'word ' * 9}".join(t for _, t in texts), "x"))
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (label, text) in enumerate(texts):
        assert [s.label for s in found[i].spans] == [label], text
        assert (found[i].spans[0].first_word, found[i].spans[0].end_word) == (2, found[i].n_words - 2) or i >= len(texts) - 2
    assert [s.label for s in found[len(texts)].spans] == [label for label, _ in texts]
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_licence_phrases_and_notices(spark):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = [None, "", "MIT-License, and the mit\nlicense again", "submit license", "general public public license",
             "under the GNU General Public License or the Apache License", "été MIT License " + "x " * 5000 + "mit license",
             "words before " + notice + " words after", notice.replace("free of charge", "at no cost at all")]
    rows = [(i, t, "x") for i, t in enumerate(texts)] * 2
    found = scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[r.doc_id]))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        base = {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(base))
        assert base <= set(r.labels.split(",")) and 0 <= r.score <= 1
    by_id = {r.doc_id: r for r in found}
    assert by_id[7].labels == by_id[8].labels == "mit" and by_id[7].score == 1
    assert [(s.label, s.first_word) for s in by_id[7].spans] == [("mit", 2)]
    assert by_id[3].labels == ""


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(2)
    passage = "first\nsecond\nthird\nfourth"
    texts = [None, "", "a\nb", passage, f"own\n{passage}\nmore", f"{passage}\n{passage}", "first\nsecond\nother", "\n\n\n\n", "\n\n\n"]
    texts += ["\n".join(rng.choice("xyz") for _ in range(rng.randrange(12))) for _ in range(40)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        lines, covered = (text or "").split("\n"), set()
        for at in range(len(lines) - 2):
            window = tuple(lines[at:at + 3])
            if "".join(window).strip():
                covered |= {at, at + 1, at + 2} if window in seen else set()
                seen.add(window)
        kept = "\n".join(line for at, line in enumerate(lines) if at not in covered)
        expected[i] = (None if text is None else kept, len(covered))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, passage, "x")]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {**expected, None: (passage, 0)}
    assert all(r.score == "x" for r in found)
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_language_of_unseen_texts(spark):
    words = {"en": "the house and water with this which there should through", "de": "das haus und wasser mit dieser welche nicht durch über",
             "fr": "la maison et eau avec cette quelle être dans où"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=rng.randrange(20, 80))), lang)
            for i, lang in enumerate(sorted(words) * 60)]
    docs = spark.createDataFrame([*rows, (500, None, None), (501, "12 + 3 !", "en"), (502, "", "de"), (None, "the house " * 40_000, None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_language(docs, docs.where("doc_id % 3 = doc_id % 4")).collect()}
    unseen = [(i, lang) for i, _, lang in rows if i % 3 != i % 4]
    assert sum(found[i].lang_pred == lang for i, lang in unseen) >= 0.95 * len(unseen)
    assert [found[i].lang_pred for i in (500, 501, 502, None)] == ["und", "und", "und", "en"]
    assert all(0 <= r.lang_score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify_language(docs, docs.limit(0)).collect()} == {"und"}


def test_few_texts_are_ranked_for_the_language_sample(spark):
    docs = spark.range(0, 40_000, 1, 40).select(
        F.col("id").alias("doc_id"), F.lit("words").alias("text"), F.when(F.col("id") < 100, "de").otherwise("en").alias("lang"))
    smallest = docs.where("lang = 'en'").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_TEXTS).collect()
    found = [r.doc_id for r in sample_candidates(docs).collect()]
    assert {r.doc_id for r in smallest} | set(range(100)) <= set(found)
    assert len(found) == len(set(found)) <= 1.5 * SAMPLE_TEXTS + 100


def test_lattice_sums_all_segmentations():
    pieces = {b"a": 0.3, b"b": 0.2, b"ab": 0.1, b"ba": 0.05, b"aba": 0.02}
    lattice = Lattice(list(pieces), np.log(list(pieces.values())))

    def total(word: bytes) -> float:
        return 1.0 if not word else sum(p * total(word[len(s):]) for s, p in pieces.items() if word.startswith(s))

    words = [b"a", b"ab", b"aba", b"abab", b"bbababaab", b"a" * 60]
    assert np.allclose(lattice.log_likelihood(words), [math.log(total(w)) for w in words])


def test_lattice_of_a_long_text_without_spaces():
    pieces = {bytes([b]): 0.01 for b in range(1, 60)} | {bytes(range(i, i + n)): 0.001 * n for i in range(1, 40) for n in (2, 3, 17)}
    lattice = Lattice(list(pieces), np.log(list(pieces.values())))
    word = bytes(range(1, 60)) * 20_000  # over a million bytes
    reached, scale = [1.0], 0.0  # chance of reaching each of the last places, scaled
    for at in range(1, 120_001):
        reached.append(sum(pieces.get(word[at - n:at], 0) * reached[-n] for n in (1, 2, 3, 17) if n <= len(reached)))
        reached = reached[-17:]
        if reached[-1] < 1e-100:
            reached, scale = [r * 1e100 for r in reached], scale - 100 * math.log(10)
    assert lattice.log_likelihood([word[:120_000]])[0] == pytest.approx(math.log(reached[-1]) + scale, rel=1e-9)
    assert math.isfinite(lattice.log_likelihood([word])[0])


def test_word_model_scores(spark):
    texts = ["The cat sat", "the the\tDOG", None, "", "unseen words here", "x" * 30_000, "cat " * 20_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = lattice_scores(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 4, model).collect()
    tokens = [re.findall(r"[^ \t-\r]+", lower(t)) + [None] for t in texts]
    counts = Counter(w for words in tokens[:4] for w in words)
    n, v = sum(counts.values()), len(counts)
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel=1e-9)
        assert math.isfinite(r.score) and r.score < 0
    assert lattice_scores(spark.createDataFrame([], SCHEMA), F.lit(True), model).collect() == []


def test_benchmark_passages_within_the_edit_budget(spark):
    rng = random.Random(4)
    noise = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    item = noise(20)
    edited, broken = list(item), list(item)
    for at in range(10, 130, 30):  # 4 edits in 139 bytes
        edited[at] = "Z"
    for at in range(5, 135, 10):
        broken[at] = "Z"
    texts = [f"{noise(50)} {item.upper()} {noise(5)}", f"{noise(9)}\n\n{''.join(edited)}", "".join(broken), item[:100], None, "",
             noise(20_000) + " " + item.replace(" ", "\n"), item]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short"), (None, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in benchmark_matches(docs, benchmark).collect()}
    assert found == {(0, 7): 0, (1, 7): 4, (6, 7): 0, (7, 7): 0}
    assert benchmark_matches(docs, benchmark.limit(0)).collect() == []
    assert benchmark_matches(docs.limit(0), benchmark).collect() == []


def test_benchmark_in_several_blocks(spark, monkeypatch):
    items = [(i, f"item number {i} of this benchmark {i * 7919}") for i in range(9)]
    docs = spark.createDataFrame([(i, " and ".join(t for _, t in items[i::3]), "x") for i in range(3)], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(benchmark_matches(docs, benchmark).collect())
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 100)
    assert sorted(benchmark_matches(docs, benchmark).collect()) == whole
    assert {(r.doc_id, r.item_id) for r in whole if r.edits == 0} == {(i % 3, i) for i in range(9)}


def test_short_benchmark_items_match_as_whole_words(spark):
    items = ["cat", "été", "Nine bytes", "eleven char", "a", "12345678", "cat", " ", "x" * 12]
    texts = ["The CAT sat.", "concat cats", "(cat)", "so—cat…", "l'été", "étés", "nine\n bytes", "eleven chars", "eleven char", "a b 12345678", "", None,
             "word " * 40_000 + "cat", "x" * 13]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = {(r.doc_id, r.item_id, r.edits) for r in benchmark_matches(
        docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}

    def holds(text: str, item: str) -> bool:
        text, item = " ".join((text or "").lower().split()), " ".join(item.lower().split())
        return bool(item) and bool(re.search(re.escape(item) if len(item) >= 12 else rf"(?<!\w){re.escape(item)}(?!\w)", text))

    assert found == {(d, i, 0) for d, text in enumerate(texts) for i, item in enumerate(items) if holds(text, item)}


def test_long_texts_of_repeated_lines(spark):
    text = "\n".join(f"line {i}" for i in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, f"own\n{text}\nlast")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert found == {1: (text, 0), 2: ("own\nlast", 60_000)}
