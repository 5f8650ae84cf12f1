"""Sources, phrases and toxicity of a corpus, against plain counts and held-out labels."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordernest.llm import phrase_graph, source_divergence, toxicity
from ordernest.sources.tables import read_table
from table_checks import data_dir

ODD_TEXTS = [
    (1, None, "en", "a"), (2, "", "en", "b"), (3, "Ab ab AB, ab. ÉÉ éé", None, "a"), (4, "x" * 50_000 + " ab ab", "en", None),
    (5, "one two three " * 30, "en", "a"), (5, "one two three " * 30, "en", "a"), (6, "one\ttwo three!one two", "en", "b"),
    (7, ".,;:!?\n\r", "en", "c"), (8, "two three. two three. three", "en", "c"), (9, "12 34", "xx", "only"),
]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def expected_divergence(rows: list[tuple]) -> list[tuple]:
    times, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        sources[lang].add(source)
        times[lang, source].update(terms)
        holders[lang].update(set(terms))

    def shares(counts, kept):
        words = sum(counts[t] for t in kept) + len(kept)
        return {t: 1 + 10**9 * (counts[t] + 1) // words for t in kept}

    out = []
    for lang, names in sources.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]
        own = {s: shares(times[lang, s], kept) for s in names}
        every = shares(sum((times[lang, s] for s in names), Counter()), kept)
        for s in names:
            pairs = [(sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o) for o in names if o != s]
            terms = [((own[s][t] - every[t]) ** 2 // every[t], t) for t in kept if times[lang, s][t] and own[s][t] > every[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 200)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])]
    return sorted(out)


def expected_phrases(rows: list[tuple]) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in (1, 2, 3):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, times in counts.items():
        frequent = {p: a for p, a in times.items() if len(p) > 1 and a >= 10}
        inside = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * times[q]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((10**6 * a * a // (times[p[:k]] * times[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), times[p[:cut]], times[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:2000])]
    return sorted(out)


@pytest.fixture(params=["made up", "sf0.001", "odd"])
def docs(request, spark):
    if request.param != "made up":
        return read_table(spark, data_dir(request.param), "documents")
    # columns named like those of the operators' work tables
    return spark.createDataFrame(ODD_TEXTS, "doc_id long, text string, lang string, source string").withColumns(
        {c: F.lit("x") for c in ("term", "phrase", "n", "score", "place", "toxic")})


def test_source_divergence(docs):
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    assert sorted(map(tuple, source_divergence.audit_sources(docs).collect())) == expected_divergence(rows)


def test_phrases(docs):
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    assert sorted(map(tuple, phrase_graph.mine_phrases(docs).collect())) == expected_phrases(rows)


def test_longer_phrases(spark):
    docs = spark.createDataFrame([("en", "in spite of the rain. " * 9 + "in spite of it. the rain of it")], "lang string, text string")
    found = {r["phrase"]: r["a"] for r in
             phrase_graph.mine_phrases(docs, most_words=5, least_count=9, merged_percent=80).collect()}
    assert found["in spite of the rain"] == 9
    assert "in spite of" not in found and "the rain" not in found


def test_phrases_leave_counted_and_by_their_first_words(spark):
    texts = [("one two three. one two four. five", lang) for lang in ("en", "de")] * 20
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(8)
    edges = phrase_graph.edge_counts(docs.withColumn("text", F.col("text").cast("binary")), 3, 10)
    rows = edges.withColumn("place", F.spark_partition_id()).collect()
    assert {(r["lang"], r["phrase"]): r["n"] for r in rows if r["lang"] == "en"} == {
        ("en", p): n for p, n in {"one two three": 20, "one two four": 20, "two three": 20, "two four": 20, "three": 20, "four": 20, "five": 20}.items()}
    assert len(rows) == 14
    assert len({r["place"] for r in rows if r["phrase"].startswith("one two")}) == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert source_divergence.audit_sources(docs).count() == 0
    assert phrase_graph.mine_phrases(docs).count() == 0
    assert toxicity.score_toxicity(docs, labels).count() == 0


@pytest.mark.parametrize("text, kind", [
    ("You are an idiot.", "aimed_insult"), ("What an idiot", "insult"), ("You are not an idiot!", "negated"),
    ("He said: you are an idiot.", "reported"), ("I will kill you", "aimed_threat"), ("Kill the process", "threat"),
    ("He said so. You idiot", "aimed_insult"), ("Not now, you idiot", "aimed_insult"), ("Du bist ein Trottel", "aimed_insult"),
])
def test_clause_kinds(text, kind):  # made-up remarks
    clauses = dict(zip(toxicity.CLAUSES, toxicity.Grammar().clauses(text.encode())))
    assert clauses == {k: int(k == kind) for k in toxicity.CLAUSES}


def test_composed_table_equals_machines_in_turn():
    machines = (toxicity.negation, toxicity.reported_speech, toxicity.clause_kind)
    table = toxicity.compose(*machines)
    symbols = [(i * i + i // 3) % (toxicity.END + 1) for i in range(2000)]
    states, at = [0, 0, 0], 0
    for symbol in symbols:
        at, written = table[at][symbol]
        for i, machine in enumerate(machines):
            states[i], symbol = machine(states[i], symbol)
        assert written == symbol


def test_toxicity_of_held_out_texts(spark):
    docs, labels = (read_table(spark, data_dir("sf0.1"), t) for t in ("documents", "labels"))
    found = toxicity.score_toxicity(docs, labels.where("doc_id % 4 != 2")).join(labels.where("doc_id % 4 = 2"), "doc_id")
    n = {(r["toxic"], r["found"]): r["count"] for r in found.groupBy("toxic", (F.col("score") >= 0.3).alias("found")).count().collect()}
    assert n[1, True] / (n[1, True] + n[1, False]) > 0.85
    assert n[0, False] / (n[0, True] + n[0, False]) > 0.97


def test_toxicity_without_labels_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "you idiot"), (3, "you idiot"), (None, "ok " * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (3, 7), (None, 1)], "doc_id long, toxic int")
    scores = [(r["doc_id"], r["score"]) for r in toxicity.score_toxicity(docs.withColumn("toxic", F.lit(1)), labels).collect()]
    assert len(scores) == 5
    assert all((score > 0.3) == (doc_id == 3) and 0 <= score <= 1 for doc_id, score in scores)
