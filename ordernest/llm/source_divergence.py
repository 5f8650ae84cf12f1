"""How far the sources of a language differ in the words they use.

Every source of a language gives each term a smoothed share of its words. Two
sources are compared by summing ``(p - q)^2 / q`` over all terms. Most sources
lack most terms, so the sum starts from the value that holds when neither source
has the term, and only occurring terms correct it:

* a term that one source has corrects that source's comparison with all others;
  one number per source and count covers all such terms;
* a term that both have needs a correction of the pair. The terms' counts, in a
  fixed order of the sources and without the zeros, are inserted into a prefix
  tree with multiplicities. Terms whose counts begin alike share a path, so a pair
  is corrected once for a node and its ancestor, not once for every term.

The tree is cut into ranges of sorted rows. Each task walks its ranges in blocks,
and the corrections of all blocks add up to those of the whole tree.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordernest.llm.wordhash import text_chunks
from ordernest.session import stored
from ordernest.sources.tables import read_table

# Shares are whole numbers of this part of one.
SCALE = 1_000_000_000
# A term counts in a language when this many of its documents hold it.
LEAST_DOCUMENTS = 3
# Terms reported for each source, those with the largest divergence.
TOP_TERMS = 200

# Distinct terms that a task holds before it passes their counts on.
HELD_TERMS = 200_000
# Counts in the rows that are walked at once.
BLOCK_COUNTS = 1 << 18

# Letters in lower case, everything else below 128 as a space.
_TERM_BYTES = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalpha() else c if c >= 128 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and the texts that
    hold it, added up within tasks only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, texts) in held.items():
                terms = list(times)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array(times.values(), pa.int64()),
                     pa.array([texts[t] for t in terms], pa.int64())], names=["lang", "source", "term", "n", "docs"])

        held: dict = defaultdict(lambda: (Counter(), Counter()))
        for part, texts in text_chunks(batches, "text"):
            for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
                words = text.translate(_TERM_BYTES).split()
                times, holders = held[lang, source]
                times.update(words)
                holders.update(set(words))
            if sum(len(times) for times, _ in held.values()) > HELD_TERMS:
                yield from counted()
                held.clear()
        yield from counted()

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "lang string, source string, term string, n long, docs long")


def _share(n: Column, words: Column) -> Column:
    """Share of a term with ``n`` occurrences, in parts of ``SCALE``; ``words`` counts
    all words and one more for each term. Exact: the product may pass 64 bits."""
    product = (n + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", product, F.greatest(words, F.lit(1)).cast("decimal(19,0)")) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _np_divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def tree_corrections(rows: DataFrame) -> DataFrame:
    """``lang, a, b, value``: corrections for terms that both sources have.

    ``rows`` has ``lang``, ``path`` (an array of ``place, p, p0``: the source's
    place in the order, its share of the term, and its share of an absent term) and
    ``terms``, the number of terms with this path.
    """

    def walk(lang: np.ndarray, starts: np.ndarray, sizes: np.ndarray, terms: np.ndarray, items: list[np.ndarray]):
        place, p, p0 = items
        # places that a row shares with the row before it
        shared, same = np.zeros(len(sizes), np.int64), np.append(False, lang[1:] == lang[:-1])
        for depth in range(int(sizes.max())):
            rows = np.flatnonzero(same)
            rows = rows[(sizes[rows] > depth) & (sizes[rows - 1] > depth)]
            here, before = starts[rows] + depth, starts[rows - 1] + depth
            rows = rows[(place[here] == place[before]) & (p[here] == p[before])]
            if not len(rows):
                break
            shared[rows] += 1
            same[:] = False
            same[rows] = True
        summed = np.append(0, np.cumsum(terms))
        for depth in range(1, int(sizes.max())):
            nodes = np.flatnonzero(shared <= depth)
            times = summed[np.append(nodes[1:], len(sizes))] - summed[nodes]
            deep = sizes[nodes] > depth
            nodes, times = nodes[deep], times[deep]
            node = np.repeat(starts[nodes] + depth, depth)
            above = (starts[nodes][:, None] + np.arange(depth)).reshape(-1)
            times = np.repeat(times, depth)
            for a, b in ((node, above), (above, node)):
                value = (_np_divergence(p[a], p[b]) - _np_divergence(p[a], p0[b])
                         - _np_divergence(p0[a], p[b]) + _np_divergence(p0[a], p0[b]))
                yield np.repeat(lang[nodes], depth), place[a], place[b], value * times

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            langs = names.indices.to_numpy()
            paths, terms = batch.column("path"), batch.column("terms").to_numpy()
            offsets = paths.offsets.to_numpy().astype(np.int64)
            items = [paths.values.field(i).to_numpy() for i in range(3)]
            begin = 0
            while begin < len(terms):
                end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + BLOCK_COUNTS, "right")) - 1)
                block = slice(begin, end)
                found = list(walk(langs[block], offsets[block], np.diff(offsets[begin:end + 1]), terms[block], items))
                begin = end
                if not found:
                    continue
                lang, a, b, value = (np.concatenate(c) for c in zip(*found))
                if not len(value):
                    continue
                order = np.lexsort((b, a, lang))
                lang, a, b, value = lang[order], a[order], b[order], value[order]
                new = np.flatnonzero(np.append(True, (lang[1:] != lang[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(lang[new])), pa.array(a[new]), pa.array(b[new]),
                     pa.array(np.add.reduceat(value, new))], names=["lang", "a", "b", "value"])

    ordered = rows.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    return ordered.select("lang", "path", "terms").mapInArrow(run, "lang string, a long, b long, value long")


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` compares the source with each other one (``item``); part ``term``
    lists the terms that the source uses more than its language does, at most
    ``top_terms``. Larger values differ more; ties are ordered by ``item``.

    NULL texts, languages and sources count as empty. A source without terms is
    compared like any other. Repeated rows count once each, and columns beside
    ``text, lang, source`` are ignored. An empty table gives no rows. Sums are exact
    while a language has fewer than 500 million terms.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = term_counts(docs).repartition("lang", "term")
    counts = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = stored(kept.where(F.col("docs") >= least_documents).drop("docs"), "terms")
    uses = kept.select("lang", "term", "total", F.inline("counts"))

    # one row per source, with the sums that its shares need
    words = uses.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    per_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_words"))
    sources = docs.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("texts"))
    sources = sources.join(words, ["lang", "source"], "left").join(per_lang, "lang", "left").na.fill(0)
    order = Window.partitionBy("lang").orderBy(F.desc("words"), "source")
    sources = sources.select(
        "lang", "source", "terms", (F.col("words") + F.col("terms")).alias("words"),
        (F.col("lang_words") + F.col("terms")).alias("lang_words"), F.row_number().over(order).cast("long").alias("place"))
    sources = stored(sources.withColumn("p0", _share(F.lit(0), F.col("words"))), "sources")

    shares = uses.join(sources, ["lang", "source"]).select(
        "lang", "term", "source", "place", _share(F.col("n"), F.col("words")).alias("p"), "p0",
        _share(F.col("total"), F.col("lang_words")).alias("q"))

    first = sources.select("lang", F.col("place").alias("a"), F.col("p0").alias("a0"), "terms")
    second = sources.select("lang", F.col("place").alias("b"), F.col("p0").alias("b0"))
    pairs = first.join(second, "lang").where(F.col("a") != F.col("b"))
    absent = pairs.select("lang", "a", "b", (_divergence(F.col("a0"), F.col("b0")) * F.col("terms")).alias("value"))
    alike = shares.groupBy("lang", F.col("place").alias("a"), "p", F.col("p0").alias("a0")).agg(F.count(F.lit(1)).alias("n"))
    single = alike.join(second, "lang").where(F.col("a") != F.col("b"))
    p, a0, b0 = F.col("p"), F.col("a0"), F.col("b0")
    single = single.select("lang", F.inline(F.array(
        F.struct("a", "b", ((_divergence(p, b0) - _divergence(a0, b0)) * F.col("n")).alias("value")),
        F.struct(F.col("b").alias("a"), F.col("a").alias("b"),
                 ((_divergence(b0, p) - _divergence(b0, a0)) * F.col("n")).alias("value")))))
    paths = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("place", "p", "p0"))).alias("path"))
    paths = paths.groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms")).where(F.size("path") > 1)
    summed = absent.unionByName(single).unionByName(tree_corrections(paths)).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    names = sources.select("lang", "place", "source")
    compared = (summed.join(names.withColumnRenamed("place", "a"), ["lang", "a"])
                .join(names.select("lang", F.col("place").alias("b"), F.col("source").alias("item")), ["lang", "b"])
                .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    terms = shares.where(F.col("p") > F.col("q")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _divergence(F.col("p"), F.col("q")).alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    top = terms.withColumn("rank", ranked).where(F.col("rank") <= top_terms)
    return compared.withColumn("rank", ranked).unionByName(top)


def audit_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sources of ``documents`` compared by their terms."""
    return audit_sources(read_table(spark, source_dir, "documents"))
