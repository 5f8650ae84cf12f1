"""Remove passages of three or more lines that an earlier text already holds.

Every three consecutive lines form a window, and windows overlap. Windows are
hashed and counted over the whole corpus. All but the first occurrence of a
repeated window, in the order of ``doc_id`` and line, are covered, and the covered
lines are removed. Covered windows merge, so a repeated passage of any length
goes as a whole, while a line repeated on its own stays. Each removed line has
an equal line further up, so nothing is lost from the corpus.

Only column functions are used. What is shuffled is a hash, an id and a position
per line, combined per hash before the shuffle, so a passage shared by a third
of all texts does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.operators.joins import aggregate_by_key
from ordernest.sources.tables import read_table

WINDOW_LINES = 3


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, covered``: the sorted positions of the lines to remove, for texts that have any."""
    lines = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.split("text", "\n").alias("lines"))
    lines = lines.where(F.size("lines") >= WINDOW_LINES)
    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES)

    def window(i):
        text = [F.col("lines")[i + k] for k in range(WINDOW_LINES)]
        return F.when(F.trim(F.concat(*text)) != "", F.xxhash64(*text))  # blank lines alone are no passage

    windows = lines.select("doc_id", F.posexplode(F.transform(starts, window)).alias("at", "hash")).where("hash IS NOT NULL")
    first = aggregate_by_key(windows, "hash", F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("times"))
    later = windows.join(first.where("times > 1").drop("times"), "hash").where(F.struct("doc_id", "at") > F.col("first"))
    covered = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array(*[F.col("at") + k for k in range(WINDOW_LINES)])))))
    return later.groupBy("doc_id").agg(covered.alias("covered"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` cut by its repeated passages, and ``n_removed``, the
    number of lines removed.

    ``doc_id`` orders the texts: the smallest keeps a passage. Rows that repeat a
    ``doc_id`` count as one text. A NULL or empty text, one of fewer than three
    lines and one without a ``doc_id`` stay as they are; a text whose every line is
    removed becomes empty. Columns other than ``doc_id`` and ``text`` are kept,
    except that one named ``n_removed`` is replaced.
    """
    found = repeated_lines(docs).select(F.col("doc_id").alias("__doc"), F.col("covered").alias("__covered"))
    joined = docs.drop("n_removed").join(found, F.col("doc_id") == F.col("__doc"), "left")
    # only texts that lose lines are split again; the positions left are found in one pass
    joined = joined.withColumn("__lines", F.when(F.col("__covered").isNotNull(), F.split("text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__covered")
    kept = F.transform(left, lambda i: F.col("__lines")[i])
    return joined.select(
        *[F.when(F.col("__covered").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(c) if c == "text" else F.col(c)
          for c in docs.columns if c != "n_removed"],
        F.coalesce(F.size("__covered"), F.lit(0)).alias("n_removed"))


def remove_repeated_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
