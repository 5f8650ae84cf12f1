"""Packing as an exact round trip, and the corpus pipeline's stages."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ordernest.llm import packing
from table_checks import data_dir

SCHEMA = "doc_id long, text string, offset string"


def test_packed_tokens_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 60)
    rng = random.Random(6)
    texts = [None, "", " ", "Été, l'eau\n\n  is   COLD\t!  ", "<|endoftext|> inside", "x" * 9000, "日本語 🎉 " * 900]
    texts += ["a" + " " * 1_000_000 + "b"]
    texts += [" ".join(rng.choices(["alpha", "beta", "1234", "it's", "gamma-ray", "\n"], k=rng.randrange(1, 900))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    folder = os.environ["TOKENIZER_DIR"]
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    placed = packing.pack_documents(docs, ranks)
    rows = placed.collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4") for t in texts]
    sequences: dict = {}
    pieces: dict = {}
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, part))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for doc, found in pieces.items():
        found.sort()
        assert [p[0] for p in found] == list(range(len(found))) and sum(p[2] for p in found) == len(ids[doc])
        assert len(found) == 1 or all(p[2] == 1024 for p in found[1:])
    assert len(pieces) == len(texts)
    whole = {r.sequence_id: r.ids for r in packing.sequences(docs, placed, ranks).collect()} if len(sequences) else {}
    for members in sequences.values():
        members.sort(key=lambda m: m[0])
        assert [m[0] for m in members] == [sum(m[1] for m in members[:i]) for i in range(len(members))]
        assert sum(m[1] for m in members) <= 1024
    assert sum(map(len, whole.values())) == sum(map(len, ids))
    assert len(sequences) <= 1.03 * sum(map(len, ids)) / 1024 + 1
    assert packing.pack_documents(docs.limit(0), ranks).collect() == []


def test_pipeline_stages_keep_clean_texts(spark):
    source = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    assert [f for _, f in corpus_pipeline.STAGES[:-1]]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source).cache()
        assert kept.columns == docs.columns, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), source).count() == 0, name
        docs = kept


def test_texts_without_any_label_are_kept(spark):
    texts = ["Some words", "été", "日本語", "12 + 3 !", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for table in (docs, docs.withColumn("lang", F.when(F.col("doc_id") == 3, "en"))):
        kept = corpus_pipeline.keep_known_languages(spark, table, "")
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_pipeline_packs_odd_tables(spark):
    found = corpus_pipeline.run(spark, data_dir("odd"))
    assert found.count() > 0 and "sequence_id" in found.columns
