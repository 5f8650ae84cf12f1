"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a fixed-length window; each
keeps its strongest response, and a softmax layer turns these into language
probabilities. The network is trained with numpy on a bounded sample of labelled
texts and then applied to every window of every text. A text's language is the
one with the highest mean probability over its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ordernest.llm.wordhash import text_chunks
from ordernest.sources.tables import read_table

# Predicted for texts without letters.
UNKNOWN = "und"
# The labelled sample: texts per language, and windows of each text, at most.
SAMPLE_TEXTS = 400
SAMPLE_WINDOWS = 4

WINDOW_BYTES = 256
EMBEDDING = 8
# Filters of each width, in bytes.
FILTERS = {2: 8, 3: 16, 4: 24}
WIDEST = max(FILTERS)
EPOCHS = 12
BATCH = 64
LEARNING_RATE = 0.01
# Windows scored at once; the work arrays then stay in the processor's cache.
SCORED_WINDOWS = 32

_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def letters(text: bytes) -> bytes:
    """The text's words in lower case with one space between; empty without a letter."""
    lower = text.decode("utf-8", "replace").lower()
    words = b" ".join(lower.encode().translate(_LETTERS).split())
    return words if words and (any(97 <= c <= 122 for c in words[:64]) or any(map(str.isalpha, lower))) else b""


def windows(text: bytes) -> np.ndarray:
    """The text's bytes in rows of a window each, the last one filled with spaces."""
    filled = text.ljust(-(-len(text) // WINDOW_BYTES) * WINDOW_BYTES)
    return np.frombuffer(filled, dtype=np.uint8).reshape(-1, WINDOW_BYTES)


class ByteNetwork:
    def __init__(self, languages: list[str]):
        rng = np.random.default_rng(7)
        n = sum(FILTERS.values())
        self.languages = languages
        # a narrower filter is one whose last places stay zero
        self.mask = np.concatenate([np.repeat([[float(k < width)] for k in range(WIDEST)], EMBEDDING, axis=0) * np.ones((1, count))
                                    for width, count in FILTERS.items()], axis=1).astype(np.float32)
        self.weights = {
            "embedding": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            "filters": (rng.normal(0, 0.3, (WIDEST * EMBEDDING, n)) * self.mask).astype(np.float32),
            "bias": np.zeros(n, np.float32),
            "out": rng.normal(0, 0.1, (n, len(languages))).astype(np.float32),
            "out_bias": np.zeros(len(languages), np.float32)}

    def _places(self, rows: np.ndarray) -> np.ndarray:
        """Embedded bytes under the widest filter at every place of each window."""
        embedded = self.weights["embedding"][rows].reshape(len(rows), -1)
        views = np.lib.stride_tricks.sliding_window_view(embedded, WIDEST * EMBEDDING, axis=1)[:, ::EMBEDDING]
        return np.ascontiguousarray(views)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights["out"] + self.weights["out_bias"]
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        out = []
        for i in range(0, len(rows), SCORED_WINDOWS):
            places = self._places(rows[i:i + SCORED_WINDOWS])
            response = places.reshape(-1, places.shape[2]) @ self.weights["filters"]
            pooled = response.reshape(*places.shape[:2], -1).max(axis=1) + self.weights["bias"]
            out.append(self._softmax(np.maximum(pooled, 0)))
        return np.concatenate(out)

    def train(self, rows: np.ndarray, labels: np.ndarray) -> None:
        """Adam on the cross-entropy; only a filter's strongest place gets a gradient."""
        rng = np.random.default_rng(11)
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(rows))
            for i in range(0, len(order), BATCH):
                at = order[i:i + BATCH]
                places = self._places(rows[at])
                response = places @ self.weights["filters"]
                strongest = response.argmax(axis=1)
                pooled = np.take_along_axis(response, strongest[:, None], axis=1)[:, 0] + self.weights["bias"]
                active = np.maximum(pooled, 0)
                error = self._softmax(active)
                error[np.arange(len(at)), labels[at]] -= 1
                error /= len(at)
                back = (error @ self.weights["out"].T) * (pooled > 0)
                inputs = np.take_along_axis(places, strongest[:, :, None], axis=1)  # window, filter, place
                to_input = (back[:, :, None] * self.weights["filters"].T[None]).reshape(-1, EMBEDDING)
                used = np.take_along_axis(rows[at], (strongest[:, :, None] + np.arange(WIDEST)).reshape(len(at), -1), axis=1)
                embedding = np.zeros_like(self.weights["embedding"])
                np.add.at(embedding, used.reshape(-1), to_input)
                gradients = {"embedding": embedding, "filters": np.einsum("bf,bfp->pf", back, inputs) * self.mask,
                             "bias": back.sum(axis=0), "out": active.T @ error, "out_bias": error.sum(axis=0)}
                step += 1
                for k, g in gradients.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] -= LEARNING_RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def labelled_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text, lang``) that can teach a language."""
    return docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")


def sample_candidates(labelled: DataFrame) -> DataFrame:
    """The rows of each ``lang`` whose ids have the smallest hashes: ``SAMPLE_TEXTS``
    and a few more, or all if there are fewer.

    Rows are counted by the magnitude of the hash, and those of the smallest
    magnitudes are taken, so a language's texts need not meet in one task.
    """
    magnitude = F.floor(4 * F.log2(F.xxhash64("doc_id").cast("double") + F.lit(2.0**63 + 1))).cast("int")
    placed = labelled.withColumn("magnitude", magnitude)
    counts = placed.groupBy("lang", "magnitude").agg(F.count(F.lit(1)).alias("n"))
    smaller = F.sum("n").over(Window.partitionBy("lang").orderBy("magnitude")) - F.col("n")
    needed = counts.withColumn("smaller", smaller).where(F.col("smaller") < SAMPLE_TEXTS).select("lang", "magnitude")
    return placed.join(F.broadcast(needed), ["lang", "magnitude"], "left_semi").select(*labelled.columns)


def train_network(labelled: DataFrame) -> ByteNetwork | None:
    """A network trained on at most ``SAMPLE_TEXTS`` texts of each ``lang`` and
    ``SAMPLE_WINDOWS`` windows of each, chosen by hash; None without any."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = sample_candidates(labelled).withColumn("at", F.row_number().over(order)).where(F.col("at") <= SAMPLE_TEXTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(3)
        for part, texts in text_chunks(batches, "text"):
            found = []
            for lang, text in zip(part.column("lang").to_pylist(), texts):
                rows = windows(letters(text))
                found += [(lang, rows[i].tobytes()) for i in rng.permutation(len(rows))[:SAMPLE_WINDOWS]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.binary()))],
                                                 names=["lang", "bytes"])

    # sorted, so that the same texts always give the same network
    found = sorted((r["lang"], bytes(r["bytes"])) for r in sample.select("lang", F.col("text").cast("binary")).mapInArrow(
        run, "lang string, bytes binary").collect())
    if not found:
        return None
    languages = sorted({lang for lang, _ in found})
    network = ByteNetwork(languages)
    network.train(np.stack([np.frombuffer(b, np.uint8) for _, b in found]), np.array([languages.index(lang) for lang, _ in found]))
    return network


def identify_language(docs: DataFrame, labelled: DataFrame, keep_columns: bool = False) -> DataFrame:
    """``docs`` (``doc_id, text`` or, with ``keep_columns``, all columns) with
    ``lang_pred`` (a language of ``labelled``) and ``lang_score`` (its mean probability).

    A text that is NULL or has no letter is ``und`` with score 0, as is every text
    when nothing is labelled. Of equally likely languages the first by name is
    taken. Repeated rows are judged once each.
    """
    network = train_network(labelled)
    docs = docs.drop("lang_pred", "lang_score")
    names = docs.columns if keep_columns else ["doc_id", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "text"):
            prepared = [letters(t) if network else b"" for t in texts]
            rows = [windows(t) for t in prepared]
            sizes = np.array([len(r) for r in rows])
            languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            filled = np.flatnonzero(sizes)
            if len(filled):
                every = network.predict(np.concatenate(rows))
                ends = np.cumsum(sizes)
                last = np.array([len(prepared[i]) - (sizes[i] - 1) * WINDOW_BYTES for i in filled])
                weights = np.full(len(every), WINDOW_BYTES, dtype=np.float64)
                weights[ends[filled] - 1] = last
                sums = np.add.reduceat(every * weights[:, None], (ends - sizes)[filled])
                means = sums / np.array([len(prepared[i]) for i in filled])[:, None]
                for i, mean in zip(filled, means):
                    languages[i] = network.languages[int(mean.argmax())]
                    scores[i] = min(float(mean.max()), 1.0)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(languages, pa.string()), pa.array(scores)],
                                             names=[*part.schema.names, "lang_pred", "lang_score"])

    schema = StructType([docs.schema[n] for n in names] + [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    return docs.select(*names).mapInArrow(run, schema)


# Texts are held out by a checksum of their id, so a text's side never changes.
HELD_OUT_PARTS, HELD_OUT_PART = 4, 2


def identify_language_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every text in ``documents``, learned from three quarters of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_PARTS == HELD_OUT_PART
    found = identify_language(docs, labelled_texts(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
