"""Tone of customers' remarks and of order and line-item comments, to surface complaints.

Remarks are judged by a model of their words and word pairs, learned from the stars
that some writers gave. Comments, which nobody rated, are judged by a word list: a
comment is split into lower-case words with built-in string functions; the
words found in a small positive and a small negative word list are counted
inside the JVM (no Python per row). More negative than positive words make a
complaint, more positive a compliment, otherwise the tone is neutral.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.sources.tables import read_table, read_tables

TONES = ["complaint", "neutral", "compliment"]
# Places that words and word pairs are hashed to, and how strongly weights are held to zero.
FEATURES = 1 << 16
REGULARISATION = 0.003

# Words that signal a complaint about an order or a delivery.
NEGATIVE_WORDS = [
    "bad", "broken", "cancel", "cancelled", "complain", "complaint", "damaged", "defect", "defective", "delay",
    "delayed", "disappointed", "error", "faulty", "late", "lost", "missing", "poor", "problem", "refund",
    "return", "returned", "slow", "terrible", "unhappy", "wrong", "worst",
]
# Words that signal satisfaction.
POSITIVE_WORDS = [
    "excellent", "fast", "good", "great", "happy", "perfect", "pleased", "prompt", "quick", "satisfied",
    "thanks", "thank", "quality", "recommend", "best", "smooth", "early", "love",
]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.length(w) > 0)


def _count_in(words: Column, vocabulary: list[str]) -> Column:
    vocab = F.array(*[F.lit(w) for w in vocabulary])
    return F.size(F.filter(words, lambda w: F.array_contains(vocab, w)))


def comment_tone(df: DataFrame, text: str) -> DataFrame:
    """Add ``positive_words``, ``negative_words`` and ``tone`` (complaint,
    compliment or neutral; NULL comment gives NULL counts and tone)."""
    words = _words(F.col(text))
    pos, neg = _count_in(words, POSITIVE_WORDS), _count_in(words, NEGATIVE_WORDS)
    tone = F.when(F.col(text).isNull(), F.lit(None)).when(neg > pos, "complaint").when(
        pos > neg, "compliment").otherwise("neutral")
    return df.select("*", F.when(F.col(text).isNotNull(), pos).alias("positive_words"),
                     F.when(F.col(text).isNotNull(), neg).alias("negative_words"), tone.alias("tone"))


def comment_sentiment(order: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Tone of every order and line-item comment."""
    orders = order.select(F.lit("dss_order").alias("source"), "orderkey",
                          F.lit(None).cast("long").alias("l_linenumber"), F.col("comment").alias("comment"))
    lines = lineitem.select(F.lit("dss_lineitem").alias("source"), "orderkey", "l_linenumber",
                            F.col("l_comment").alias("comment"))
    return comment_tone(orders.unionByName(lines), "comment")


def comment_sentiment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, ["dss_order", "dss_lineitem"])
    return comment_sentiment(t["dss_order"], t["dss_lineitem"])


def _features(remarks: DataFrame) -> DataFrame:
    """``remarks`` with the words and the pairs of successive words of ``remark`` as a vector."""
    words = F.filter(F.split(F.lower("remark"), r"[^\p{L}]+"), lambda w: w != "")
    pairs = F.zip_with("words", F.expr("slice(words, 2, size(words))"), lambda a, b: F.concat_ws(" ", a, b))
    terms = remarks.withColumn("words", F.coalesce(words, F.array().cast("array<string>"))).withColumn("terms", F.concat("words", pairs))
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True).transform(terms).drop("words", "terms")


def remark_tone(remarks: DataFrame, rated: DataFrame) -> DataFrame:
    """``remarks`` with ``tone`` (complaint, neutral or compliment) and ``complaint_probability``.

    The model learns from ``rated`` (``remarkkey, remark, rating``): 1 and 2 stars are
    complaints, 4 and 5 compliments; copies of a remark count once, and rows without text or
    stars are left out. A remark's own stars are not used to judge it. A NULL remark has no tone.
    """
    known = rated.where(F.col("remark").isNotNull() & F.col("rating").between(1, 5)).dropDuplicates(["remarkkey"])
    tone = F.when(F.col("rating") <= 2, 0.0).when(F.col("rating") == 3, 1.0).otherwise(2.0)
    model = LogisticRegression(labelCol="tone", regParam=REGULARISATION, family="multinomial", maxIter=60).fit(
        _features(known.select("remark", tone.alias("tone"))))
    judged = model.transform(_features(remarks))
    has_text = F.col("remark").isNotNull()
    names = F.array(*map(F.lit, TONES))
    return judged.select(
        *remarks.columns, F.when(has_text, F.get(names, F.col("prediction").cast("int"))).alias("tone"),
        F.when(has_text, vector_to_array("probability")[0]).alias("complaint_probability"))


def remark_sentiment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tone of every customer remark, learned from the rated ones."""
    remarks = read_table(spark, source_dir, "dss_remark")
    return remark_tone(remarks.select("remarkkey", "orderkey", "linenumber", "remark"), remarks)
