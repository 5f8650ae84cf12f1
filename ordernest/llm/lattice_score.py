"""Likelihood of texts under a unigram model of subwords, over all segmentations.

The pieces are those of an existing subword vocabulary. Their probabilities are
learned from the training texts: every distinct word is segmented once and its
pieces are counted as often as the word occurs. A text's probability is the sum
over *all* ways to cut its words into pieces, computed by a forward recursion
in log space, and not just that of the best cut.

Words are independent under the model, so each distinct word of the corpus is
scored once. Texts are handled in chunks of a few megabytes. A chunk keeps a
dictionary of its words, sorted by hash; the dictionaries meet in buckets of
hash ranges, where a word's counts are summed and its likelihood computed; the
answers return to the chunk in dictionary order. What is shuffled is one entry
per word and chunk, and no task holds the words of the whole corpus.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.llm.arrays import binary, flat, summed_arrays
from ordernest.llm.wordhash import mix, text_chunks, word_spans
from ordernest.session import stored
from ordernest.sources.tables import read_table

# Text whose words share one dictionary.
DICTIONARY_BYTES = 8 << 20
# The mark that the vocabulary puts before a word's first piece.
WORD_START = "▁".encode()
# Words scored together in one recursion.
LATTICE_WORDS = 1 << 14
# Places in words whose pieces are looked up at once.
LOOKUP_PLACES = 1 << 16


def _collect_words(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function: per chunk one row per bucket of its dictionary, and one
    row (bucket -1) with each text's words as places in the dictionary."""
    cuts = (np.arange(1, buckets, dtype=np.float64) * (2.0**64 / buckets)).astype(np.uint64)

    def dictionary(chunk: int, rows: list[tuple], hashes: list[np.ndarray], words: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(hashes)
        known, first, place = np.unique(every, return_index=True, return_inverse=True)
        sizes = np.array([r[2] for r in rows], dtype=np.int64)
        training = np.repeat(np.array([r[1] for r in rows], dtype=bool), sizes)
        counts = np.bincount(place[training], minlength=len(known)).astype(np.uint32)
        texts = np.concatenate(words)[first].tolist() if len(known) else []
        at = [0, *np.searchsorted(known, cuts).tolist(), len(known)]
        out = [(chunk, b, known[i:j].tobytes(), b" ".join(texts[i:j]), counts[i:j].tobytes(), None, None)
               for b, (i, j) in enumerate(zip(at, at[1:])) if j > i]
        docs = np.array([(r[0] or 0, r[1], r[2], r[0] is None) for r in rows], dtype=np.int64)
        out.append((chunk, -1, None, None, None, docs.tobytes(), place.astype(np.uint32).tobytes()))
        return pa.RecordBatch.from_pylist([dict(zip(_WORD_FIELDS, r)) for r in out], schema=_WORD_SCHEMA_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, hashes, words, held = [], [], [], 0
        chunk = TaskContext.get().partitionId() << 32
        for part, texts in text_chunks(batches, "text"):
            found, ends, spans = word_spans(texts)
            sizes = np.diff(np.concatenate([[0], ends]))
            rows += zip(part.column("doc_id").to_pylist(), part.column("training").to_pylist(), sizes.tolist())
            hashes.append(found)
            words.append(spans)
            held += sum(map(len, texts))
            if held >= DICTIONARY_BYTES:
                yield dictionary(chunk, rows, hashes, words)
                rows, hashes, words, held = [], [], [], 0
                chunk += 1
        if rows:
            yield dictionary(chunk, rows, hashes, words)

    return run


_WORD_FIELDS = ["chunk", "bucket", "hashes", "words", "counts", "docs", "places"]
_WORD_SCHEMA = "chunk long, bucket int, hashes binary, words binary, counts binary, docs binary, places binary"
_WORD_SCHEMA_ARROW = pa.schema([("chunk", pa.int64()), ("bucket", pa.int32())]
                               + [(n, pa.binary()) for n in _WORD_FIELDS[2:]])


class Pieces:
    """The pieces of a subword vocabulary as byte strings, for counting and scoring."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        strings = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                strings.append(bytes([int(piece[3:5], 16)]))
            else:
                strings.append(b"" if self.model.is_control(i) or self.model.is_unknown(i) else piece.encode())
        self.strings = sorted(set(strings) - {b""})
        place = {s: i for i, s in enumerate(self.strings)}
        self.of_id = np.array([place.get(s, len(self.strings)) for s in strings])
        self.longest = max(map(len, self.strings))

    def counts(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """How often each piece occurs when every word occurs ``weights`` times."""
        ids = self.model.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
        sizes = np.array([len(i) for i in ids], dtype=np.int64)
        each = self.of_id[np.fromiter((x for i in ids for x in i), dtype=np.int64, count=int(sizes.sum()))]
        return np.bincount(each, np.repeat(weights, sizes), minlength=len(self.strings) + 1)[:-1].astype(np.int64)


_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Lattice:
    """Log probabilities of words, summed over all their segmentations."""

    def __init__(self, strings: list[bytes], log_probability: np.ndarray):
        hashes = []
        for s in strings:
            h = 0
            for b in s:
                h = (h * int(_HASH_BASE) + b + 1) % (1 << 64)
            hashes.append(h)
        self.keys = mix(np.array(hashes, dtype=np.uint64))
        # a table with room for every key at its hash or shortly after it
        self.bits = np.uint64(64 - 18)
        self.table = np.full((1 << 18) + 64, -1, dtype=np.int32)
        self.reach = 1
        for i, k in enumerate(self.keys.tolist()):
            at = k >> int(self.bits)
            step = 0
            while self.table[at + step] >= 0:
                step += 1
            self.table[at + step] = i
            self.reach = max(self.reach, step + 1)
        self.score = np.append(log_probability, -np.inf)
        self.longest = max(map(len, strings))

    def piece_scores(self, hashes: np.ndarray) -> np.ndarray:
        keys = mix(hashes)
        at = (keys >> self.bits).astype(np.int64)
        found = np.full(len(keys), len(self.keys), dtype=np.int64)
        open_ = np.arange(len(keys))
        for step in range(self.reach):
            here = self.table[at[open_] + step]
            filled = here >= 0
            open_, here = open_[filled], here[filled]
            hit = self.keys[here] == keys[open_]
            found[open_[hit]] = here[hit]
            open_ = open_[~hit]
            if not len(open_):
                break
        return self.score[found]

    def log_likelihood(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's marginal probability."""
        out = np.zeros(len(words))
        sizes = np.array([len(w) for w in words])
        order = np.argsort(sizes, kind="stable")
        begin = 0
        while begin < len(order):
            # words of one length go through the recursion together; few at once when long
            size = int(sizes[order[begin]])
            end = int(np.searchsorted(sizes[order], size, side="right"))
            end = min(end, begin + max(1, LATTICE_WORDS * 16 // max(size, 16)))
            group = order[begin:end]
            letters = np.frombuffer(b"".join(words[i] for i in group), dtype=np.uint8).reshape(len(group), size)
            out[group] = self._forward(letters)
            begin = end
        return out

    def _forward(self, letters: np.ndarray) -> np.ndarray:
        """Positions ahead hold the log of the sum over all cuts that reach them.

        The pieces that start at a run of places are looked up first, all of one
        length at a time, so a long word costs one short step per place.
        """
        n, size = letters.shape
        codes = np.ascontiguousarray(letters.T).astype(np.uint64) + np.uint64(1)
        reached = np.full((size + 1, n), -np.inf)
        reached[0] = 0
        run = max(1, LOOKUP_PLACES // n)
        for begin in range(0, size, run):
            end = min(size, begin + run)
            longest = min(self.longest, size - begin)
            scores = np.full((end - begin, longest, n), -np.inf)
            h = np.zeros((end - begin, n), dtype=np.uint64)
            for length in range(1, longest + 1):
                starts = min(end, size - length + 1) - begin  # later ones leave no room for this length
                h = h[:starts] * _HASH_BASE + codes[begin + length - 1:begin + length - 1 + starts]
                scores[:starts, length - 1] = self.piece_scores(h.ravel()).reshape(starts, n)
            for i in range(begin, end):
                ahead = reached[i + 1:i + 1 + longest]
                np.logaddexp(ahead, reached[i] + scores[i - begin, :len(ahead)], out=ahead)
        return reached[size]


def lattice_scores(docs: DataFrame, training: Column, model_file: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``doc_id``, ``training`` (whether
    the row was learned from), ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``.

    Words are runs of bytes other than white space, A-Z as a-z; the end of a
    text counts as one more token. ``base_score`` is the log10 probability under
    a word model with add-one smoothing, ``score`` that under the subword model.
    ``training`` is a condition on the columns of ``docs``; NULL counts as false.
    A NULL or empty text is scored as its end token alone. Repeated rows are
    scored, and learned from, once each. An empty table gives an empty result.
    ``model_file`` is a subword vocabulary with byte fallback, so any text has a
    probability above zero.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(training, F.lit(False)).alias("training"),
                        F.col("text").cast("binary"))
    words = stored(texts.mapInArrow(_collect_words(buckets), _WORD_SCHEMA), "words")
    entries = words.where("bucket >= 0").select("chunk", "bucket", "hashes", "counts")

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_file)
        known, counts, texts = None, None, None
        for batch in batches:
            for h, c, w in zip(batch.column("hashes"), batch.column("counts"), batch.column("words")):
                h, c = flat(h, np.uint64), flat(c, np.uint32).astype(np.int64)
                w = np.array(w.as_py().split(b" "), dtype=object)
                if known is not None:
                    h, c, w = np.concatenate([known, h]), np.concatenate([counts, c]), np.concatenate([texts, w])
                    h, first, place = np.unique(h, return_index=True, return_inverse=True)
                    c, w = np.bincount(place, c, minlength=len(h)).astype(np.int64), w[first]
                known, counts, texts = h, c, w
        seen = np.flatnonzero(counts)
        total = np.zeros(len(pieces.strings), dtype=np.int64)
        for i in range(0, len(seen), LATTICE_WORDS):
            part = seen[i:i + LATTICE_WORDS]
            total += pieces.counts(texts[part].tolist(), counts[part])
        yield pa.RecordBatch.from_arrays([
            pa.array([key[0].as_py()], pa.int32()), binary([known]), binary([counts]), binary([b" ".join(texts.tolist())]),
            pa.array([int(counts.sum())]), pa.array([len(seen)]), binary([total])],
            names=["bucket", "hashes", "counts", "words", "n_tokens", "n_words", "pieces"])

    merged = stored(words.where("bucket >= 0").select("bucket", "hashes", "counts", "words").groupBy("bucket").applyInArrow(
        merge, "bucket int, hashes binary, counts binary, words binary, n_tokens long, n_words long, pieces binary"), "vocabulary")
    totals = merged.agg(F.sum("n_tokens").alias("tokens"), F.sum("n_words").alias("words")).first()
    ends = texts.where("training").count()
    n_tokens = (totals["tokens"] or 0) + ends
    n_distinct = (totals["words"] or 0) + (ends > 0)
    pieces = Pieces(model_file)
    # one number per piece of the vocabulary, and the end of a text as a further piece
    counted = summed_arrays(merged.select("pieces"), "pieces", len(pieces.strings)) + 1.0
    all_pieces = counted.sum() + ends + 1
    end_score = float(np.log10((ends + 1) / all_pieces))
    log_probability = np.log(counted / all_pieces)
    strings = pieces.strings

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(strings, log_probability)
        for batch in batches:
            for bucket, h, c, w in zip(*(batch.column(n) for n in ("bucket", "hashes", "counts", "words"))):
                score = lattice.log_likelihood([WORD_START + x for x in w.as_py().split(b" ")]) / np.log(10)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket.as_py()], pa.int32()), pa.array([h.as_py()]), pa.array([c.as_py()]), binary([score])],
                    names=["bucket", "hashes", "counts", "scores"])

    scored = merged.select("bucket", "hashes", "counts", "words").repartition(buckets, "bucket").mapInArrow(
        likelihoods, "bucket int, hashes binary, counts binary, scores binary")

    def answer(key: tuple, asked: pa.Table, known: pa.Table) -> pa.Table:
        hashes, counts, scores = (flat(known.column(n)[0], t) for n, t in
                                  (("hashes", np.uint64), ("counts", np.int64), ("scores", np.float64)))
        places = [np.searchsorted(hashes, flat(h, np.uint64)) for h in asked.column("hashes")]
        return pa.table({"chunk": asked.column("chunk"), "bucket": asked.column("bucket"),
                         "counts": binary([counts[p] for p in places]), "scores": binary([scores[p] for p in places])})

    answers = entries.select("chunk", "bucket", "hashes").groupBy("bucket").cogroup(scored.groupBy("bucket")).applyInArrow(
        answer, "chunk long, bucket int, counts binary, scores binary")

    def score_texts(key: tuple, texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known.column("bucket").to_numpy())
        counts = np.concatenate([np.zeros(0, np.int64), *(flat(known.column("counts")[int(i)], np.int64) for i in order)])
        scores = np.concatenate([np.zeros(0), *(flat(known.column("scores")[int(i)], np.float64) for i in order)])
        docs_ = flat(texts.column("docs")[0], np.int64).reshape(-1, 4)
        places = flat(texts.column("places")[0], np.uint32)
        stops = np.cumsum(docs_[:, 2])
        scale = n_tokens + n_distinct + 1

        def per_text(values: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(docs_))
            filled = docs_[:, 2] > 0
            if filled.any():
                sums[filled] = np.add.reduceat(values[places], (stops - docs_[:, 2])[filled])
            return sums

        base = per_text(np.log10((counts + 1) / scale)) + np.log10((ends + 1) / scale)
        return pa.table({
            "doc_id": pa.array(docs_[:, 0], mask=docs_[:, 3] > 0), "training": docs_[:, 1] > 0, "n_tokens": docs_[:, 2] + 1,
            "n_known": per_text((counts > 0).astype(float)).astype(np.int64) + int(ends > 0),
            "base_score": base, "score": per_text(scores) + end_score})

    results = words.where("bucket < 0").select("chunk", "docs", "places").groupBy("chunk").cogroup(
        answers.groupBy("chunk")).applyInArrow(
        score_texts, "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double")
    return results.select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


# Texts are held out by a checksum of their id, so a text's side never changes.
HELD_OUT_PARTS, HELD_OUT_PART = 7, 2


def lattice_scores_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score the whole ``documents`` table, learning from six sevenths of it."""
    docs = read_table(spark, source_dir, "documents")
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_PARTS == HELD_OUT_PART
    return lattice_scores(docs, ~held_out, model_file).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
