"""What goes together: product types in one order, and words in complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordernest.operators.joins import aggregate_by_key
from ordernest.plans.common import table_job


def product_types_bought_together(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """``type_a, type_b, baskets, lift`` for every two product types that occur in one order.

    ``lift`` compares the baskets with both types to the number expected by chance. Equal
    baskets are counted before their pairs are formed, so frequent ones cost one row.
    """
    types = aggregate_by_key(part, "partkey", F.min("product_type").alias("type")).where(F.col("type").isNotNull())
    lines = aggregate_by_key(lineitem.where(F.col("partkey").isNotNull()), ["orderkey", "partkey"])
    baskets = lines.join(types, "partkey").groupBy("orderkey").agg(F.sort_array(F.collect_set("type")).alias("types"))
    baskets = baskets.groupBy("types").agg(F.count(F.lit(1)).alias("n"))
    pairs = baskets.select("n", "types", F.posexplode("types").alias("at", "type_a")).select(
        "n", "type_a", F.explode(F.expr("slice(types, at + 2, size(types))")).alias("type_b"))
    pairs = pairs.groupBy("type_a", "type_b").agg(F.sum("n").alias("baskets"))
    single = baskets.select("n", F.explode("types").alias("type")).groupBy("type").agg(F.sum("n").alias("with_type"))
    total = baskets.agg(F.sum("n").alias("all_baskets"))
    for side in ("a", "b"):
        pairs = pairs.join(single.withColumnsRenamed({"type": f"type_{side}", "with_type": f"with_{side}"}), f"type_{side}")
    lift = F.col("baskets").cast("double") * F.col("all_baskets") / (F.col("with_a").cast("double") * F.col("with_b"))
    return pairs.join(F.broadcast(total), F.lit(True)).select("type_a", "type_b", "baskets", lift.alias("lift"))


PRODUCT_TYPES_BOUGHT_TOGETHER_SQL = """
WITH basket AS (SELECT DISTINCT orderkey, product_type AS type FROM dss_lineitem JOIN dss_part USING (partkey)),
single AS (SELECT type, count(*) AS n FROM basket GROUP BY type)
SELECT a.type AS type_a, b.type AS type_b, count(*) AS baskets,
       count(*) * (SELECT count(DISTINCT orderkey) FROM basket)::DOUBLE / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM basket a JOIN basket b ON a.orderkey = b.orderkey AND a.type < b.type
JOIN single x ON x.type = a.type JOIN single y ON y.type = b.type GROUP BY a.type, b.type
"""


def complaint_phrases(remark: DataFrame) -> DataFrame:
    """``phrase, complaints, praises, complaint_share`` for every two successive words in remarks.

    Remarks rated 1 or 2 are complaints, those rated 4 or 5 praise; others are left out. Words are
    letters a to z and digits, whatever their case; only white space may stand between the two. A
    remark counts once for a phrase, and copies of a remark count once.
    """
    rated = remark.where(F.col("remark").isNotNull() & F.col("rating").isin(1, 2, 4, 5)).dropDuplicates(["remarkkey"])
    text = F.translate("remark", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # words with nothing but white space between them
    runs = F.regexp_extract_all(text, F.lit(r"[a-z0-9]+(?:\s+[a-z0-9]+)+"), F.lit(0))
    pairs = F.expr(r"array_distinct(flatten(transform(runs, run -> transform(sequence(1, size(split(run, '\\s+')) - 1), "
                   r"i -> array_join(slice(split(run, '\\s+'), i, 2), ' ')))))")
    phrases = rated.select("rating", runs.alias("runs")).select("rating", F.explode(pairs).alias("phrase"))
    counts = phrases.groupBy("phrase").agg(F.count_if(F.col("rating") <= 2).alias("complaints"), F.count_if(F.col("rating") >= 4).alias("praises"))
    return counts.withColumn("complaint_share", F.col("complaints") / (F.col("complaints") + F.col("praises")))


COMPLAINT_PHRASES_SQL = r"""
WITH rated AS (
  SELECT remarkkey, any_value(rating) AS rating, any_value(lower(remark)) AS remark FROM dss_remark
  WHERE remark IS NOT NULL AND rating IN (1, 2, 4, 5) GROUP BY remarkkey),
runs AS (SELECT remarkkey, rating, unnest(regexp_extract_all(remark, '[a-z0-9]+(\s+[a-z0-9]+)*')) AS run FROM rated),
words AS (SELECT remarkkey, rating, regexp_split_to_array(run, '\s+') AS w FROM runs),
phrases AS (
  SELECT DISTINCT remarkkey, rating, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS phrase FROM words)
SELECT phrase, count(*) FILTER (rating <= 2) AS complaints, count(*) FILTER (rating >= 4) AS praises,
       count(*) FILTER (rating <= 2) / count(*) AS complaint_share
FROM phrases GROUP BY phrase
"""

product_types_bought_together_job = table_job(product_types_bought_together, ["dss_lineitem", "dss_part"])
complaint_phrases_job = table_job(complaint_phrases, ["dss_remark"])
