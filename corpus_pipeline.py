"""Turn a raw corpus into packed training sequences.

Five stages, each a function ``(spark, docs, sf_dir) -> DataFrame`` over what the
stage before it kept. :func:`run` writes each stage's result to the checkpoint
folder and reads it back as the next one's input, so a failed run repeats one
stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.llm.decontaminate import benchmark_matches
from ordernest.llm.language_id import UNKNOWN, identify_language, labelled_texts
from ordernest.llm.line_dedup import remove_repeated_lines
from ordernest.llm.ngram_join import near_duplicates
from ordernest.llm.packing import pack_documents
from ordernest.operators.joins import aggregate_by_key
from ordernest.session import stored
from ordernest.sources.tables import read_table

# A text is rejected when the model gives its language less than this.
LEAST_CONFIDENCE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in none of the known languages: those without letters and
    those that fit no language clearly better than the others.

    Where no text with letters has a ``lang``, no language is known, and only the
    texts without letters are dropped."""
    has_letters = F.col("text").rlike(r"\p{L}")
    labelled = labelled_texts(docs)
    if labelled.where(has_letters).isEmpty():
        return docs.where(has_letters)
    found = identify_language(docs, labelled, keep_columns=True)
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_CONFIDENCE)
    return found.where(known).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three or more lines that an earlier text holds; a text
    with nothing left goes."""
    cut = remove_repeated_lines(docs)
    cut = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the text with the smallest id of each group of near duplicates."""
    others = near_duplicates(docs).where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that hold a passage of the evaluation benchmark."""
    found = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(aggregate_by_key(found, "doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token of the texts that are left in sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
