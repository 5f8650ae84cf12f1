"""Find passages of evaluation benchmarks in texts, with a budget of edits.

By the q-gram lemma, two strings of length m within k edits share at least
``m - q + 1 - k q`` q-grams, and those lie on neighbouring diagonals (text position
minus item position). So the shared 12-grams of each text and item are counted
in overlapping bands of diagonals, a band that reaches the bound is a candidate
region, and an alignment restricted to the band decides it. Items shorter than a
gram must stand in the text unchanged, as whole words. The benchmark goes to every
task in blocks of bounded size; texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.llm.wordhash import text_chunks
from ordernest.session import stored
from ordernest.sources.tables import read_table

GRAM_BYTES = 12
# Edits allowed per byte of a benchmark item.
EDIT_SHARE = 0.05
# Benchmark text compared in one pass over the corpus.
BLOCK_BYTES = 16 << 20
# Matching gram pairs counted at once.
PAIRS = 1 << 21
FILTER_BITS = 21

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def normal(text: bytes) -> bytes:
    """In lower case, every run of white space as one space."""
    return b" ".join(text.decode("utf-8", "replace").lower().encode().split())


def gram_hashes(raw: bytes) -> np.ndarray:
    """A hash of the 12 bytes at every position."""
    n = len(raw) - GRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    low, high = (np.ndarray((n,), "<u8", raw, offset, (1,)) for offset in (0, GRAM_BYTES - 8))
    return (low * _A) ^ (high * _B)


def short_hashes(raw: bytes, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes, fewer than a gram's, at every position."""
    n = len(raw) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    padded = raw + bytes(8)
    if size >= 8:
        low, high = (np.ndarray((n,), "<u8", padded, offset, (1,)) for offset in (0, size - 8))
        return (low * _A) ^ (high * _B)
    return np.ndarray((n,), "<u8", padded, 0, (1,)) & np.uint64((1 << 8 * size) - 1)


def is_word(raw: bytes, start: int, end: int) -> bool:
    """Whether no letter or digit stands right before or after the range."""
    before, after = raw[max(start - 4, 0):start].decode("utf-8", "ignore"), raw[end:end + 4].decode("utf-8", "ignore")
    return not before[-1:].isalnum() and not after[:1].isalnum()


class ShortItems:
    """Benchmark items of fewer bytes than a gram."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.by_size: dict[int, dict[bytes, list[int]]] = {}
        for item_id, text in items:
            self.by_size.setdefault(len(text), {}).setdefault(text, []).append(item_id)
        self.hashes = {size: np.array([short_hashes(t, size)[0] for t in texts]) for size, texts in self.by_size.items()}

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item_id, start, 0)``: the first place of every item in a text."""
        for number, text in enumerate(texts):
            for size, known in self.by_size.items():
                open_ = dict(known)
                for start in np.flatnonzero(np.isin(short_hashes(text, size), self.hashes[size])).tolist():
                    found = text[start:start + size]
                    if found in open_ and is_word(text, start, start + size):
                        for item_id in open_.pop(found):
                            yield number, item_id, start, 0


def edit_distance(item: bytes, text: bytes, low: int, high: int, budget: int) -> int | None:
    """Fewest edits that turn ``item`` into a part of ``text``, looking only at
    diagonals ``low`` to ``high``; None if over ``budget``."""
    pattern, width = np.frombuffer(item, np.uint8), high - low + 1
    padded = np.zeros(width + len(item), np.int16) - 1
    begin, end = max(low, 0), min(high + len(item), len(text))
    padded[begin - low:end - low] = np.frombuffer(text, np.uint8)[begin:end]
    steps, far = np.arange(width), len(item) + width
    row = np.zeros(width, np.int64)  # the match may start anywhere
    for i, letter in enumerate(pattern):
        cost = row + (padded[i:i + width] != letter)
        np.minimum(cost[:-1], row[1:] + 1, out=cost[:-1])
        row = np.minimum.accumulate(cost - steps) + steps
        if row.min() > budget:
            return None
    return int(min(row.min(), far))


class GramIndex:
    """The 12-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids = np.array([i for i, _ in items], dtype=np.int64)
        self.texts = [t for _, t in items]
        sizes = np.array([len(t) for t in self.texts], dtype=np.int64)
        # no more edits than leave at least one shared gram by the lemma
        self.budget = np.minimum((sizes * EDIT_SHARE).astype(np.int64), (sizes - GRAM_BYTES) // GRAM_BYTES)
        self.needed = sizes - GRAM_BYTES + 1 - self.budget * GRAM_BYTES
        grams = [gram_hashes(t) for t in self.texts]
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.keys, self.first, self.times = np.unique(flat[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[(self.keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True

    def candidates(self, raw: bytes, ends: np.ndarray) -> np.ndarray:
        """Rows ``(text, item, band)`` whose count of shared grams reaches the bound."""
        hashes = gram_hashes(raw)
        place = np.flatnonzero(self.filter[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        key = np.minimum(np.searchsorted(self.keys, hashes[place]), len(self.keys) - 1)
        hit = self.keys[key] == hashes[place]
        place, key = place[hit], key[hit]
        total, counted = np.cumsum(self.times[key]), []
        begin = 0
        while begin < len(place):
            end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + PAIRS, side="right")))
            times = self.times[key[begin:end]]
            entry = np.repeat(self.first[key[begin:end]] - (np.cumsum(times) - times), times) + np.arange(times.sum())
            where, item = np.repeat(place[begin:end], times), self.item[entry]
            text = np.searchsorted(ends, where, side="right")
            # diagonals counted from the longest item before the buffer, so never below zero
            step = np.maximum(self.budget[item], 1)
            half = (where - self.at[entry] + (1 << 20)) // step
            for band in (half, half - 1):  # bands of two steps, one step apart
                rows = np.stack([text, item, band])
                order = np.lexsort(rows)
                rows = rows[:, order]
                new = np.flatnonzero(np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)]))
                counted.append(np.vstack([rows[:, new], np.diff(np.append(new, rows.shape[1]))]))
            begin = end
        if not counted:
            return np.zeros((0, 3), dtype=np.int64)
        rows = np.concatenate(counted, axis=1)
        rows = rows[:, np.lexsort(rows[:3])]
        new = np.flatnonzero(np.concatenate([[True], (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)]))
        enough = np.add.reduceat(rows[3], new) >= self.needed[rows[1, new]]
        return rows[:3, new[enough]].T

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item_id, start, edits)``: the best match of every item found in a text."""
        raw = b"\0".join(texts)
        ends = np.cumsum([len(t) + 1 for t in texts])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, band in self.candidates(raw, ends).tolist():
            if best.get((text, item), (1, 0))[0] == 0:
                continue
            pattern, budget, offset = self.texts[item], int(self.budget[item]), int(ends[text]) - len(texts[text]) - 1
            step = max(budget, 1)
            low = band * step - (1 << 20) - offset
            found = texts[text].find(pattern, max(low - step, 0), max(low + 3 * step + len(pattern), 0))
            edits = 0 if found >= 0 else edit_distance(pattern, texts[text], low, low + 2 * step, budget)
            if edits is not None and edits <= budget:
                best[text, item] = min(best.get((text, item), (edits, 1 << 62)), (edits, found if found >= 0 else max(low, 0)))
        for (text, item), (edits, start) in sorted(best.items()):
            yield text, int(self.ids[item]), start, edits


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per text and benchmark item found in it: ``doc_id, item_id, start``
    (byte offset, within the edit budget, in the text with white space runs as one
    space and in lower case) and ``edits``.

    An item fits if at most 5 % of its bytes are edited; items under 24 bytes
    must occur unchanged, and those under 12 bytes also as whole words. NULL and
    empty items are ignored.
    A benchmark over ``BLOCK_BYTES`` is compared block by block, each block's matches
    written to the checkpoint folder, so that only one block is held at a time.
    Repeated rows of either table give repeated rows; NULL and empty texts give
    none. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    items, held, done = [], 0, []
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).toLocalIterator():
        text = normal(bytes(row["text"] or b""))
        if row["item_id"] is None or not text:
            continue
        if held >= BLOCK_BYTES:
            done.append(stored(_search(texts, items), "benchmark_matches"))
            items, held = [], 0
        items.append((row["item_id"], text))
        held += len(text)
    return reduce(DataFrame.unionByName, done, _search(texts, items))


def _search(texts: DataFrame, items: list[tuple[int, bytes]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long = [i for i in items if len(i[1]) >= GRAM_BYTES]
        indexes = [GramIndex(long)] if long else []
        if len(long) < len(items):
            indexes.append(ShortItems([i for i in items if len(i[1]) < GRAM_BYTES]))
        for part, chunk in text_chunks(batches, "text"):
            texts = [normal(t) for t in chunk] if indexes else []
            found = [match for index in indexes for match in index.matches(texts)]
            if found:
                ids = part.column("doc_id").to_pylist()
                text, item, start, edits = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[t] for t in text], pa.int64()), *(pa.array(c, pa.int64()) for c in (item, start, edits))],
                    names=["doc_id", "item_id", "start", "edits"])

    return texts.mapInArrow(run, "doc_id long, item_id long, start long, edits long")


def benchmark_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All items of ``benchmark`` found in the whole ``documents`` table."""
    return benchmark_matches(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
