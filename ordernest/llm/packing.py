"""Pack tokenised documents into sequences of a fixed length.

A document longer than a sequence is cut into pieces: full sequences, which
need no packing, after one shorter piece. The short pieces are packed by rounds
of best fit. In each round, groups of bounded size are packed side by side,
largest first, each into the fullest bin with room. Nearly full bins are
emitted. The others go on as single items to the next round, in fewer groups,
until one group holds them all or a round no longer saves a bin. No task packs
more than a group, and what a round leaves is a small part of its input.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordernest.llm.wordhash import text_chunks
from ordernest.session import stored
from ordernest.sources.tables import read_table

SEQUENCE_TOKENS = 1024
# Appended to every document.
END_TOKEN = 2
# Items that one task packs in a round.
GROUP_ITEMS = 50_000
# A bin with fewer free tokens than this is emitted at once.
NEARLY_FULL = 8

# How the byte-level vocabulary splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

_PIECE = "struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long>"


def load_encoder(ranks_file: str):
    """The byte-level vocabulary as an encoder; a special token's own text in a
    document gets its id."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


# The encoder's pattern gives up on white space of several hundred thousand characters.
LONG_SPACE = re.compile(r"\s{100000}")


@functools.cache
def _load_tokenizer(ranks_file: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")


def document_ids(encoder, text: str, ranks_file: str) -> np.ndarray:
    """A document's token ids with the end token. Texts with very long white space go through
    the slower tokenizer beside ``ranks_file``, which gives the same ids."""
    if LONG_SPACE.search(text):
        ids = _load_tokenizer(ranks_file).encode(text, add_special_tokens=False).ids
    else:
        ids = encoder.encode(text, allowed_special="all")
    return np.array([*ids, END_TOKEN], dtype="<u4")


def cut(docs: DataFrame, ranks_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs`` and cut them: one row per piece with ``doc_id, piece,
    start, length, ids_crc32``. Only a document's first piece may be shorter
    than a sequence, unless the document fits in one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks_file)
        for part, texts in text_chunks(batches, "text"):
            rows = []
            for doc, text in zip(part.column("doc_id").to_pylist(), texts):
                ids = document_ids(encoder, text.decode("utf-8", "replace"), ranks_file)
                first = len(ids) % sequence_tokens or sequence_tokens
                begins = [0, *range(first, len(ids), sequence_tokens)]
                for piece, (i, j) in enumerate(zip(begins, [*begins[1:], len(ids)])):
                    rows.append((doc, piece, i, j - i, zlib.crc32(ids[i:j].tobytes())))
            columns = zip(*rows)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item: items largest first, each into the fullest bin
    that has room for it, else into a new one."""
    bins: list[int] = [0] * len(sizes)
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some bin has r free tokens
    made = 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, made
            made += 1
        bins[i] = chosen
        if room > size:
            by_room.setdefault(room - size, []).append(chosen)
            rooms |= 1 << (room - size)
    return bins


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces (``doc_id, piece, start, length, ids_crc32``, each no longer than
    ``capacity``) in sequences: adds ``sequence_id`` and ``offset``. Offsets in
    a sequence run from 0 without gaps. An empty table gives an empty one."""
    full = pieces.where(F.col("length") == capacity).withColumn("members", F.array(F.struct(*pieces.columns)))
    items = pieces.where(F.col("length") < capacity).select(
        F.col("length").alias("fill"), F.array(F.struct(*pieces.columns)).alias("members"))
    bin_schema = f"fill long, members array<{_PIECE}>"

    def fill_bins(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        # in a fixed order, so that a repeated task makes the same bins
        digest = np.array([zlib.crc32(repr(m[0]).encode()) for m in table.column("members").to_pylist()])
        table = table.take(pa.array(np.lexsort((digest, table.column("fill").to_numpy()))))
        sizes = table.column("fill").to_numpy()
        bins = np.array(best_fit(sizes.tolist(), capacity))
        order = np.argsort(bins, kind="stable")
        members = table.column("members").combine_chunks().take(pa.array(order))
        counts = np.diff(members.offsets.to_numpy())
        per_bin = np.bincount(bins[order], counts).astype(np.int64)
        offsets = pa.array(np.concatenate([[0], np.cumsum(per_bin)]), pa.int32())
        merged = pa.ListArray.from_arrays(offsets, members.flatten())
        yield pa.RecordBatch.from_arrays([pa.array(np.bincount(bins, sizes).astype(np.int64)), merged],
                                         names=["fill", "members"])

    done = [full.select("members")]
    items = stored(items, "short_pieces")
    left = items.count()
    while left:
        groups = -(-left // GROUP_ITEMS)
        dealt = items.withColumn("group", F.pmod(F.xxhash64("members"), F.lit(groups)))
        made, under = Observation(), F.col("fill") <= capacity - NEARLY_FULL
        bins = dealt.groupBy("group").applyInArrow(fill_bins, bin_schema).observe(
            made, F.count(F.lit(1)).alias("bins"), F.count_if(under).alias("under"))
        bins = stored(bins, "bins")
        # the same items would meet again after a round that saves no bin
        if groups == 1 or made.get["bins"] >= left:
            done.append(bins.select("members"))
            break
        done.append(bins.where(~under).select("members"))
        items, left = bins.where(under), made.get["under"]
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)
    numbered = sequences.withColumn("sequence_id", F.monotonically_increasing_id())
    placed = numbered.select("sequence_id", F.posexplode("members").alias("at", "p"), "members")
    before = F.aggregate(F.slice("members", F.lit(1), F.col("at")), F.lit(0).cast("long"), lambda sum_, m: sum_ + m["length"])
    return placed.select("p.*", "sequence_id", before.alias("offset"))


def pack_documents(docs: DataFrame, ranks_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document (``doc_id, text``) and its place: ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset``.

    A NULL or empty text is its end token alone. Repeated rows are packed once
    each; a NULL ``doc_id`` is kept. Other columns are ignored.
    """
    return pack(stored(cut(docs, ranks_file, sequence_tokens), "pieces"), sequence_tokens)


def sequences(docs: DataFrame, placed: DataFrame, ranks_file: str) -> DataFrame:
    """The packed token ids: one row per ``sequence_id`` with ``ids``, from the
    documents and the places that :func:`pack_documents` gave their pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks_file)
        for part, texts in text_chunks(batches, "text"):
            rows = []
            for text, places in zip(texts, part.column("places").to_pylist()):
                ids = document_ids(encoder, text.decode("utf-8", "replace"), ranks_file)
                rows += [(p["sequence_id"], p["offset"], ids[p["start"]:p["start"] + p["length"]].tolist()) for p in places]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                names=["sequence_id", "offset", "ids"])

    places = placed.groupBy("doc_id").agg(F.collect_list(F.struct("sequence_id", "offset", "start", "length")).alias("places"))
    parts = docs.select("doc_id", F.col("text").cast("binary")).join(places, "doc_id").select("text", "places").mapInArrow(
        run, "sequence_id long, offset long, ids array<long>")
    return parts.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids"))


def pack_documents_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, source_dir, "documents"), ranks_file)
