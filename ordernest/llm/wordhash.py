"""64-bit hashes of words and word shingles, computed for many texts at once.

Texts are joined into one byte buffer. A polynomial prefix sum over the buffer
gives every word's hash by a subtraction, so the cost is a few array
operations per byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes that separate words: space and the controls \x09-\x0D.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

# Bytes of text handled at once inside a task; the work arrays then stay in the
# processor's cache.
CHUNK_BYTES = 128 << 10

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection for each seed)."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = mix(np.arange(256, dtype=np.uint64), 1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cache: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _cache or len(_cache["up"]) < n:
        size = max(n, CHUNK_BYTES + (1 << 16))
        _cache["up"], _cache["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _cache["up"], _cache["down"]


def _words(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    raw = (b" ".join(texts) + b" ").lower()
    buf = np.frombuffer(raw, dtype=np.uint8)
    gap = np.empty(len(buf) + 1, dtype=bool)
    gap[0], gap[1:] = True, _IS_SPACE[buf]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, stops = edges[0::2], edges[1::2]
    up, down = _power_tables(len(buf))
    total = np.zeros(len(buf) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[buf] * up[: len(buf)], out=total[1:])
    hashes = mix((total[stops] - total[starts]) * down[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return raw, hashes, np.searchsorted(starts, text_ends), starts, stops


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, ends)``: the word hashes of all texts in order, and for each
    text the index after its last word. A-Z count as a-z."""
    return _words(texts)[1:3]


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`word_hashes`, with the words themselves as byte strings."""
    raw, hashes, ends, _, _ = _words(texts)
    words = np.empty(len(hashes), dtype=object)
    words[:] = raw.split()
    return hashes, ends, words


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words of one text; of the whole
    sequence when it is shorter; none without words."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = words[:n].copy()
    for i in range(1, size):
        out *= np.uint64(_BASE)
        out += words[i : i + n]
    return mix(out, size)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    new = np.empty(len(values), dtype=bool)
    new[0] = True
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, ends = word_hashes(texts)
    begin, out = 0, []
    for end in ends:
        out.append(distinct(shingle_hashes(words[begin:end], size)))
        begin = end
    return out


def text_chunks(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of at most about ``max_bytes`` of text
    (one longer text is a slice of its own) with the texts as bytes; NULL
    gives an empty text."""
    for batch in batches:
        values = batch.column(column)
        if not pa.types.is_binary(values.type):
            values = values.cast(pa.binary())
        begin, texts, held = 0, [], 0
        for i, value in enumerate(values):
            text = value.as_py() or b""
            if texts and held + len(text) > max_bytes:
                yield batch.slice(begin, i - begin), texts
                begin, texts, held = i, [], 0
            texts.append(text)
            held += len(text)
        if texts:
            yield batch.slice(begin), texts
