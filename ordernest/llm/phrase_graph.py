"""Collocations: word pairs and triples that stand together more often than apart.

Texts are cut into pieces at punctuation. The longest phrases of a piece are the
edges of a de Bruijn graph: each joins the phrase without its last word to the
phrase without its first one. The count of every shorter phrase follows from the
flow through its node: the edges that leave it, and the pieces that end there.

An edge with a word pair too rare to be reported is cut back to the node before it,
which leaves all flows as they are. A first pass finds such pairs with a table of
fixed size. A node whose whole flow runs through one edge is merged into that edge,
since the longer phrase says the same; so is one that passes a given share of its
flow to one edge.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordernest.llm.arrays import binary
from ordernest.llm.wordhash import mix, text_chunks, word_hashes, word_spans
from ordernest.operators.joins import aggregate_by_key
from ordernest.session import stored
from ordernest.sources.tables import read_table

# Longest phrase, in words, and the fewest occurrences of one.
MOST_WORDS = 3
LEAST_COUNT = 10
# A phrase goes when a longer one around it has this share of its occurrences, in percent.
MERGED_PERCENT = 50
# Phrases reported for each language.
TOP_PHRASES = 2000
# Stands for a missing language.
UNKNOWN = "und"
# Scores are whole numbers of this part of one.
SCALE = 1_000_000

# Phrases that a task holds before it passes their counts on.
HELD_PHRASES = 2_000_000
# Words of text whose phrases are added up together.
BUCKET_WORDS = 2_000_000

# Counters of word pairs, one byte each: the one table that goes to every task.
PAIR_COUNTERS = 1 << 24
COUNTER_SLICES = 16

# Punctuation becomes a word of its own, which ends a piece.
_END = b"."
_PIECE_BYTES = bytes(46 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))


def _pieces(texts: list[bytes]) -> list[bytes]:
    return [t.translate(_PIECE_BYTES).replace(_END, b" . ") + b" ." for t in texts]


def _pair_counters(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(pairs, counters)``: the places of words with another one after them in the same
    piece, and the counter of each such pair."""
    word = hashes != word_hashes([_END])[0][0]
    pairs = np.flatnonzero(word[:-1] & word[1:])
    mixed = mix(hashes[pairs] ^ mix(hashes[pairs + 1], 1), 2)
    return pairs, (mixed & np.uint64(PAIR_COUNTERS - 1)).astype(np.int64)


def frequent_pairs(docs: DataFrame, least_count: int) -> tuple[np.ndarray, int]:
    """For every counter, whether its word pairs can occur ``least_count`` times; and the
    number of words.

    Pairs that share a counter are added up, so none is missed. In a corpus with far more
    different pairs than counters most pass: the phrases stay the same, but more are moved."""
    limit = min(least_count, 255)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words = np.zeros(PAIR_COUNTERS, np.uint8), 0
        for _, texts in text_chunks(batches, "text"):
            hashes = word_hashes(_pieces(texts))[0]
            words += len(hashes)
            at, n = np.unique(_pair_counters(hashes)[1], return_counts=True)
            total[at] = np.minimum(total[at] + n, limit)
        if words:
            packed = [zlib.compress(part, 1) for part in total.reshape(COUNTER_SLICES, -1)]
            yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_SLICES), pa.int32()), binary(packed),
                                              pa.array([words] * COUNTER_SLICES, pa.int64())], names=["slice", "counts", "words"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words = np.zeros(PAIR_COUNTERS // COUNTER_SLICES, np.uint16), 0
        for batch in batches:
            words += pc.sum(batch.column("words")).as_py()
            for counts in batch.column("counts"):
                total = np.minimum(total + np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint8), limit)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), binary([np.packbits(total >= limit)]),
                                          pa.array([words], pa.int64())], names=["slice", "counts", "words"])

    schema = "slice int, counts binary, words long"
    found, words = np.zeros((COUNTER_SLICES, PAIR_COUNTERS // COUNTER_SLICES // 8), np.uint8), 0
    for row in docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect():
        found[row["slice"]], words = np.frombuffer(row["counts"], np.uint8), row["words"]
    return found.reshape(-1), words


def edge_counts(docs: DataFrame, most_words: int, least_count: int) -> DataFrame:
    """``lang, phrase, n``: the phrases of up to ``most_words`` words that start at the words of
    the texts, as far as their pairs can be frequent, with their counts.

    Phrases are dealt out by their first two words. On their way they are packed into sorted,
    compressed lists, which take far less room than rows. Phrases with the same first two
    words leave in one partition."""
    pairs_found, total_words = frequent_pairs(docs, least_count)
    buckets = -(-total_words // BUCKET_WORDS) or 1

    def packed(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        keys = ["bucket", "lang", "phrase"]
        counted = pa.concat_tables(held).group_by(keys).aggregate([([], "count_all")])
        counted = counted.sort_by([(k, "ascending") for k in keys]).combine_chunks()
        lists = counted.group_by(keys[:2], use_threads=False).aggregate([([], "count_all")])
        ends = np.cumsum(lists["count_all"].to_numpy())
        phrases, n = counted["phrase"], counted["count_all"].to_numpy()
        for first in range(0, len(ends), 1000):
            spans = [(ends[i - 1] if i else 0, ends[i]) for i in range(first, min(first + 1000, len(ends)))]
            part = lists.slice(first, len(spans)).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [part["bucket"].chunk(0), part["lang"].chunk(0),
                 binary([zlib.compress(b"\n".join(phrases.slice(i, j - i).to_pylist()), 1) for i, j in spans]),
                 binary([zlib.compress(n[i:j].tobytes(), 1) for i, j in spans])], names=["bucket", "lang", "phrases", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for part, texts in text_chunks(batches, "text"):
            hashes, ends, words = word_spans(_pieces(texts))
            pairs, counters = _pair_counters(hashes)
            frequent = np.zeros(len(words) + most_words, bool)
            frequent[pairs] = pairs_found[counters >> 3] >> (7 - (counters & 7)) & 1
            size = (hashes != word_hashes([_END])[0][0]).astype(np.int64)
            going = size > 0
            for i in range(most_words - 1):
                going = going & frequent[i:i + len(words)]
                size += going
            starts = hashes.copy()
            starts[:-1] ^= np.where(size[:-1] > 1, mix(hashes[1:], 1), np.uint64(0))
            bucket = (mix(starts, 3) % np.uint64(buckets)).astype(np.int32)
            lang = part.column("lang").take(pa.array(np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))))
            words = pa.array(words, pa.binary())
            for n in range(1, most_words + 1):
                at = np.flatnonzero(size == n)
                phrase = pc.binary_join_element_wise(*[words.take(pa.array(at + k)) for k in range(n)], b" ")
                held.append(pa.table({"bucket": bucket[at], "lang": lang.take(pa.array(at)), "phrase": phrase}))
            if sum(map(len, held)) > HELD_PHRASES:
                yield from packed(held)
                held = []
        if held:
            yield from packed(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for lang, phrases, counts in zip(*[batch.column(c) for c in ("lang", "phrases", "counts")]):
                phrases = pa.array(zlib.decompress(phrases.as_buffer()).split(b"\n"), pa.binary())
                n = np.frombuffer(zlib.decompress(counts.as_buffer()), np.int64)
                held.append(pa.table({"lang": pa.repeat(lang, len(n)), "phrase": phrases, "n": n}))
        edges = pa.concat_tables(held).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
        edges = edges.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])
        yield from edges.set_column(1, "phrase", edges["phrase"].cast(pa.string())).to_batches(max_chunksize=10_000)

    lists = docs.mapInArrow(run, "bucket int, lang string, phrases binary, counts binary")
    return lists.groupBy("bucket").applyInArrow(add, "lang string, phrase string, n long")


def phrase_counts(docs: DataFrame, most_words: int, least_count: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases up to ``most_words`` words with at least
    ``least_count`` occurrences; the empty phrase counts all words of a language."""
    edges = edge_counts(docs, most_words, least_count)
    # a node's flow: every edge adds to the phrases that it begins with
    starts = [F.substring_index("phrase", " ", k) for k in range(most_words)]
    frequent = (F.size(F.split("phrase", " ")) == most_words) & (F.col("n") >= least_count)
    reached = F.array_distinct(F.array_compact(F.array(*starts, F.when(frequent, F.col("phrase")))))
    flows = edges.select("lang", F.explode(reached).alias("phrase"), "n")
    return flows.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least_count) | (F.col("phrase") == ""))


def _joined(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def mine_phrases(docs: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT,
                 merged_percent: int = MERGED_PERCENT, top: int = TOP_PHRASES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``a`` counts the phrase. Cut in two after some word, its parts occur ``l`` and
    ``r`` times, and the cut scores ``a * a / (l * r)``; the weakest cut counts, of
    equal ones the first. ``n`` counts all words of the language. Phrases are ordered by
    score, then count, then text.

    Only A-Z are put in lower case. A NULL text is empty; a NULL language is ``und``.
    Repeated rows count once each, columns beside ``text`` and ``lang`` are ignored,
    and an empty table gives no rows. All counts are exact.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    counts = stored(phrase_counts(docs, most_words, least_count), "phrases")
    words = F.split("phrase", " ")
    phrases = counts.where(F.col("phrase") != "").withColumn("size", F.size(words))
    candidates = phrases.where(F.col("size") > 1)

    # nodes that pass enough of their flow to one longer phrase
    inner = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), "
                   "i -> array_join(slice(split(phrase, ' '), i, k), ' '))))")
    around = candidates.where(F.col("size") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("longer"))
    around = aggregate_by_key(around, ["lang", "phrase"], F.max("longer").alias("longer"))
    kept = candidates.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < merged_percent * F.col("n")))

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "size", cut.alias("cut")).select(
        "lang", "phrase", "a", "cut", _joined(words, 1, F.col("cut")).alias("left"),
        _joined(words, F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "times": name}), ["lang", side])
    # the squares may pass 64 bits
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    cuts = cuts.withColumn("score", F.call_function("div", a * a * F.lit(SCALE).cast("decimal(7,0)"), l * r))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "weakest.*").withColumn("rank", F.row_number().over(order))
    total = counts.where(F.col("phrase") == "").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_phrases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The collocations of every language in ``documents``."""
    return mine_phrases(read_table(spark, source_dir, "documents"))
