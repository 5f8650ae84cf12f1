"""Data-quality checks run before a load: keys, references, dates and totals.

Membership tests ("is this key known?") are joins against the *distinct* keys
of the other table, so a left row can never be multiplied, and anti joins
where only the misses are wanted. Quarantined rows are written to their own
table so they can be reviewed and replayed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.functions.columns import line_charge
from ordernest.functions.dates import is_valid_date_text, parse_date
from ordernest.operators.joins import aggregate_by_key
from ordernest.plans.common import table_job
from ordernest.plans.sqltext import ymd
from ordernest.schemas import DATE_COLUMNS
from ordernest.session import scratch_path
from ordernest.sources.tables import read_tables

_KNOWN = "__known"

# Key columns of each table for the repeated-key rule.
TABLE_KEYS = {
    "dss_customer": ["custkey"],
    "dss_supplier": ["suppkey"],
    "dss_part": ["partkey"],
    "dss_partsupp": ["partkey", "suppkey"],
    "dss_order": ["orderkey"],
    "dss_lineitem": ["orderkey", "l_linenumber"],
}

# (table, rule) pairs of the quality report, in report order.
QUALITY_RULES = [
    ("dss_customer", "repeated_key"), ("dss_customer", "unknown_nation"),
    ("dss_supplier", "repeated_key"), ("dss_supplier", "unknown_nation"),
    ("dss_part", "repeated_key"),
    ("dss_partsupp", "repeated_key"),
    ("dss_order", "repeated_key"), ("dss_order", "unknown_customer"), ("dss_order", "null_customer"),
    ("dss_order", "bad_date"),
    ("dss_lineitem", "repeated_key"), ("dss_lineitem", "orphan"), ("dss_lineitem", "unknown_part"),
    ("dss_lineitem", "unknown_supplier"), ("dss_lineitem", "unknown_partsupp"), ("dss_lineitem", "bad_date"),
]


def flag_known(df: DataFrame, keys_of: DataFrame, on: list[str], flag: str,
               left_on: list[str] | None = None) -> DataFrame:
    """Add boolean ``flag``: whether the row's key occurs in ``keys_of``.

    ``keys_of`` is reduced to its distinct keys first, so the left row count is
    unchanged; a NULL key is never known.
    """
    left_on = left_on or on
    keys = aggregate_by_key(keys_of.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(on)]),
                            [f"__k{i}" for i in range(len(on))])
    keys = keys.withColumn(_KNOWN + flag, F.lit(True))
    cond = reduce(lambda a, b: a & b, [df[lk] == keys[f"__k{i}"] for i, lk in enumerate(left_on)])
    joined = df.join(keys, cond, "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.coalesce(keys[_KNOWN + flag], F.lit(False)).alias(flag))


def _bad_dates(table: str) -> Column:
    bad = [~F.coalesce(is_valid_date_text(c), F.lit(False)) for c in DATE_COLUMNS[table]]
    return reduce(lambda a, b: a | b, bad)


def _total(bad_rows: Column) -> Column:
    return F.coalesce(F.sum(bad_rows.cast("long")), F.lit(0)).alias("bad_rows")


def source_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Offending rows per (table_name, rule); every rule is listed, 0 when clean.

    References are checked on counts: rows are counted per referring key, and only
    those counts meet the known keys. A key that many rows carry so reaches the join
    as one row, and line items never pass a chain of joins. Checks that count by the
    same key share its shuffle.
    """
    nation, customer, supplier = tables["dss_nation"], tables["dss_customer"], tables["dss_supplier"]
    part, partsupp, order, lineitem = tables["dss_part"], tables["dss_partsupp"], tables["dss_order"], tables["dss_lineitem"]

    def rule(table: str, name: str, total: DataFrame) -> DataFrame:
        return total.select(F.lit(table).alias("table_name"), F.lit(name).alias("rule"), "bad_rows")

    def repeated(table: str, df: DataFrame) -> DataFrame:
        per_key = df.groupBy(*TABLE_KEYS[table]).agg(F.count(F.lit(1)).alias("n"))
        return rule(table, "repeated_key", per_key.where("n > 1").agg(_total(F.col("n"))))

    def unknown(counts: DataFrame, known: DataFrame, *keys: str) -> DataFrame:
        per_key = counts.groupBy(*keys).agg(F.sum("n").alias("n"))
        return per_key.join(known.select(*keys), list(keys), "left_anti").agg(_total(F.col("n")))

    def bad_dates(table: str, df: DataFrame) -> DataFrame:
        return rule(table, "bad_date", df.agg(_total(_bad_dates(table))))

    one = F.lit(1).alias("n")
    per_offer = lineitem.groupBy("partkey", "suppkey").agg(F.count(F.lit(1)).alias("n"))
    # clustered by order key once, for the repeated line numbers and the orphans
    lines = lineitem.select("orderkey", "l_linenumber").repartition("orderkey")
    orphans = lines.join(order.select("orderkey"), "orderkey", "left_anti")
    return reduce(DataFrame.unionByName, [
        repeated("dss_customer", customer),
        rule("dss_customer", "unknown_nation", unknown(customer.select("nationkey", one), nation, "nationkey")),
        repeated("dss_supplier", supplier),
        rule("dss_supplier", "unknown_nation", unknown(supplier.select("nationkey", one), nation, "nationkey")),
        repeated("dss_part", part),
        repeated("dss_partsupp", partsupp),
        repeated("dss_order", order),
        rule("dss_order", "unknown_customer",
             unknown(order.where("custkey IS NOT NULL").select("custkey", one), customer, "custkey")),
        rule("dss_order", "null_customer", order.agg(_total(F.col("custkey").isNull()))),
        bad_dates("dss_order", order),
        repeated("dss_lineitem", lines),
        rule("dss_lineitem", "orphan", orphans.agg(F.count(F.lit(1)).alias("bad_rows"))),
        rule("dss_lineitem", "unknown_part", unknown(per_offer, part, "partkey")),
        rule("dss_lineitem", "unknown_supplier", unknown(per_offer, supplier, "suppkey")),
        rule("dss_lineitem", "unknown_partsupp", unknown(per_offer, partsupp, "partkey", "suppkey")),
        bad_dates("dss_lineitem", lineitem),
    ])


def orphan_lines(lineitem: DataFrame, order: DataFrame) -> DataFrame:
    """Line items whose order key matches no order row (all columns as stored)."""
    return lineitem.join(order.select("orderkey").distinct(), "orderkey", "left_anti")


def bad_date_rows(order: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One row per (source row, date column) whose date text is missing or invalid."""
    def unpivot(df: DataFrame, table: str, linenumber: Column) -> DataFrame:
        cols = DATE_COLUMNS[table]
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols])).alias("cell")
        return (
            df.where(_bad_dates(table))
            .select(F.lit(table).alias("table_name"), "orderkey", linenumber.alias("l_linenumber"), cells)
            .where(~F.coalesce(is_valid_date_text(F.col("cell.raw_value")), F.lit(False)))
            .select("table_name", "orderkey", "l_linenumber", "cell.column_name", "cell.raw_value")
        )
    return unpivot(order, "dss_order", F.lit(None).cast("long")).unionByName(
        unpivot(lineitem, "dss_lineitem", F.col("l_linenumber")))


def quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new quarantine table at ``path`` (which must not exist)
    and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def orders_without_lines(order: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Order rows whose key has no line item."""
    lonely = order.join(lineitem.select("orderkey").distinct(), "orderkey", "left_anti")
    return lonely.select("orderkey", "custkey", "orderstatus", parse_date("orderdate").alias("orderdate"))


def unmatched_line_references(lineitem: DataFrame, part: DataFrame, supplier: DataFrame,
                              partsupp: DataFrame) -> DataFrame:
    """Line items with an unknown (or NULL) part, supplier or part-supplier pair."""
    li = lineitem.select("orderkey", "l_linenumber", "partkey", "suppkey")
    li = flag_known(li, part, ["partkey"], "part_ok")
    li = flag_known(li, partsupp, ["partkey", "suppkey"], "offer_ok")
    li = flag_known(li, supplier, ["suppkey"], "supp_ok")
    out = li.select("orderkey", "l_linenumber", "partkey", "suppkey",
                    (~F.col("part_ok")).alias("part_missing"), (~F.col("supp_ok")).alias("supplier_missing"),
                    (~F.col("offer_ok")).alias("partsupp_missing"))
    return out.where(F.col("part_missing") | F.col("supplier_missing") | F.col("partsupp_missing"))


def repeated_line_numbers(lineitem: DataFrame) -> DataFrame:
    """(orderkey, l_linenumber) pairs carried by several rows: copies and distinct versions.

    Rows are clustered by the pair once; counting versions (all columns) and
    then pairs both run inside that partitioning, instead of a second shuffle
    of nearly every row.
    """
    clustered = lineitem.repartition("orderkey", "l_linenumber")
    versions = clustered.groupBy(*lineitem.columns).agg(F.count(F.lit(1)).alias("n"))
    per_pair = versions.groupBy("orderkey", "l_linenumber").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_pair.where(F.col("copies") > 1)


def dedupe_lines(lineitem: DataFrame) -> DataFrame:
    """Distinct line-item rows (NULL equal to NULL, text compared exactly)."""
    return lineitem.distinct()


def conflicting_dimension_keys(customer: DataFrame, supplier: DataFrame, part: DataFrame,
                               order: DataFrame) -> DataFrame:
    """Keys of customers, suppliers, parts and orders arriving in several differing versions."""
    def conflicts(df: DataFrame, table: str) -> DataFrame:
        key = df.columns[0]
        # clustered by key once: versions and keys are both counted within it
        versions = df.repartition(key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = versions.groupBy(key).agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
        return per_key.where(F.col("versions") > 1).select(
            F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "versions", "rows")
    parts = [conflicts(customer, "dss_customer"), conflicts(supplier, "dss_supplier"),
             conflicts(part, "dss_part"), conflicts(order, "dss_order")]
    return reduce(DataFrame.unionByName, parts)


# Allowed gap between a stated order total and the sum of its line charges.
TOTAL_TOLERANCE = 0.01


def order_total_mismatch(order: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Distinct order rows whose total differs from the sum of their distinct
    lines' charges by more than a cent (or whose sum is unknown).

    Orders and lines are each clustered by order key once; the distinct rows,
    the per-order sums and the join all run inside that partitioning.
    """
    lines = lineitem.repartition("orderkey").select("orderkey", "partkey", "suppkey", "l_linenumber", "l_quantity", "l_extendedprice",
                            "l_discount", "l_tax", "l_returnflag", "l_linestatus", "l_shipdate",
                            "l_commitdate", "l_receiptdate", "l_shipinstruct", "l_shipmode", "l_comment").distinct()
    charge = line_charge()
    sums = lines.groupBy("orderkey").agg(
        F.sum(charge).alias("s"),
        F.max((F.col("l_discount").isNull() | F.col("l_tax").isNull()).cast("int")).alias("unknown"))
    orders = order.repartition("orderkey").distinct().select("orderkey", "totalprice")
    j = orders.join(sums, "orderkey", "left")
    line_total = (F.when(F.col("unknown") == 1, F.lit(None).cast("double"))
                  .otherwise(F.round(F.coalesce(F.col("s"), F.lit(0.0)), 2)))
    out = j.select("orderkey", "totalprice", line_total.alias("line_total"))
    out = out.withColumn("difference", F.col("totalprice") - F.col("line_total"))
    return out.where(F.col("line_total").isNull() | (F.abs(F.col("difference")) > TOTAL_TOLERANCE + 1e-9))


def order_status_mismatch(order: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Distinct order rows whose status disagrees with their lines
    (F all shipped, O none or no lines, P otherwise)."""
    per_order = lineitem.groupBy("orderkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("l_linestatus") == "F").cast("long")).alias("f"),
        F.sum((F.col("l_linestatus") == "O").cast("long")).alias("o"))
    j = order.repartition("orderkey").distinct().select("orderkey", "orderstatus").join(per_order, "orderkey", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0))
    expected = (F.when(lines == 0, "O").when(F.col("f") == lines, "F").when(F.col("o") == lines, "O")
                .otherwise("P"))
    out = j.select("orderkey", "orderstatus", expected.alias("expected_status"), lines.alias("lines"))
    return out.where(~F.col("orderstatus").eqNullSafe(F.col("expected_status")))


def source_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["dss_nation", "dss_customer", "dss_supplier", "dss_part", "dss_partsupp", "dss_order", "dss_lineitem"]
    return source_quality_report(read_tables(spark, source_dir, names))


def quarantine_orphan_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write orphan line items to a quarantine table under the checkpoint folder."""
    t = read_tables(spark, source_dir, ["dss_lineitem", "dss_order"])
    return quarantine(orphan_lines(t["dss_lineitem"], t["dss_order"]), scratch_path(spark, "orphan_lines"))


def quarantine_bad_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write rows with invalid date text to a quarantine table under the checkpoint folder."""
    t = read_tables(spark, source_dir, ["dss_order", "dss_lineitem"])
    return quarantine(bad_date_rows(t["dss_order"], t["dss_lineitem"]), scratch_path(spark, "bad_dates"))


orders_without_lines_job = table_job(orders_without_lines, ["dss_order", "dss_lineitem"])
unmatched_line_references_job = table_job(unmatched_line_references,
                                     ["dss_lineitem", "dss_part", "dss_supplier", "dss_partsupp"])
repeated_line_numbers_job = table_job(repeated_line_numbers, ["dss_lineitem"])
dedupe_lines_job = table_job(dedupe_lines, ["dss_lineitem"])
conflicting_dimension_keys_job = table_job(conflicting_dimension_keys,
                                      ["dss_customer", "dss_supplier", "dss_part", "dss_order"])
order_total_mismatch_job = table_job(order_total_mismatch, ["dss_order", "dss_lineitem"])
order_status_mismatch_job = table_job(order_status_mismatch, ["dss_order", "dss_lineitem"])


_VALID = "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"


def _ok(c: str) -> str:
    return "coalesce(" + _VALID.format(c=c) + ", false)"


_LINE_BAD_DATE = f"NOT ({_ok('l_shipdate')} AND {_ok('l_commitdate')} AND {_ok('l_receiptdate')})"

SOURCE_QUALITY_REPORT_SQL = f"""
WITH rules(table_name, rule) AS (VALUES
  ('dss_customer', 'repeated_key'), ('dss_customer', 'unknown_nation'),
  ('dss_supplier', 'repeated_key'), ('dss_supplier', 'unknown_nation'),
  ('dss_part', 'repeated_key'), ('dss_partsupp', 'repeated_key'),
  ('dss_order', 'repeated_key'), ('dss_order', 'unknown_customer'), ('dss_order', 'null_customer'),
  ('dss_order', 'bad_date'),
  ('dss_lineitem', 'repeated_key'), ('dss_lineitem', 'orphan'), ('dss_lineitem', 'unknown_part'),
  ('dss_lineitem', 'unknown_supplier'), ('dss_lineitem', 'unknown_partsupp'), ('dss_lineitem', 'bad_date')),
counts AS (
  SELECT 'dss_customer' AS t, 'repeated_key' AS r, count(*) AS n FROM dss_customer
    WHERE custkey IN (SELECT custkey FROM dss_customer GROUP BY custkey HAVING count(*) > 1)
  UNION ALL SELECT 'dss_customer', 'unknown_nation', count(*) FROM dss_customer
    WHERE nationkey IS NULL OR nationkey NOT IN (SELECT nationkey FROM dss_nation WHERE nationkey IS NOT NULL)
  UNION ALL SELECT 'dss_supplier', 'repeated_key', count(*) FROM dss_supplier
    WHERE suppkey IN (SELECT suppkey FROM dss_supplier GROUP BY suppkey HAVING count(*) > 1)
  UNION ALL SELECT 'dss_supplier', 'unknown_nation', count(*) FROM dss_supplier
    WHERE nationkey IS NULL OR nationkey NOT IN (SELECT nationkey FROM dss_nation WHERE nationkey IS NOT NULL)
  UNION ALL SELECT 'dss_part', 'repeated_key', count(*) FROM dss_part
    WHERE partkey IN (SELECT partkey FROM dss_part GROUP BY partkey HAVING count(*) > 1)
  UNION ALL SELECT 'dss_partsupp', 'repeated_key', count(*) FROM dss_partsupp p
    WHERE EXISTS (SELECT 1 FROM dss_partsupp q WHERE q.partkey = p.partkey AND q.suppkey = p.suppkey
                  GROUP BY q.partkey, q.suppkey HAVING count(*) > 1)
  UNION ALL SELECT 'dss_order', 'repeated_key', count(*) FROM dss_order
    WHERE orderkey IN (SELECT orderkey FROM dss_order GROUP BY orderkey HAVING count(*) > 1)
  UNION ALL SELECT 'dss_order', 'unknown_customer', count(*) FROM dss_order
    WHERE custkey IS NOT NULL AND custkey NOT IN (SELECT custkey FROM dss_customer WHERE custkey IS NOT NULL)
  UNION ALL SELECT 'dss_order', 'null_customer', count(*) FROM dss_order WHERE custkey IS NULL
  UNION ALL SELECT 'dss_order', 'bad_date', count(*) FROM dss_order WHERE NOT {_ok('orderdate')}
  UNION ALL SELECT 'dss_lineitem', 'repeated_key', count(*) FROM dss_lineitem l
    WHERE EXISTS (SELECT 1 FROM dss_lineitem m WHERE m.orderkey = l.orderkey AND m.l_linenumber = l.l_linenumber
                  GROUP BY m.orderkey, m.l_linenumber HAVING count(*) > 1)
  UNION ALL SELECT 'dss_lineitem', 'orphan', count(*) FROM dss_lineitem
    WHERE orderkey NOT IN (SELECT orderkey FROM dss_order WHERE orderkey IS NOT NULL)
  UNION ALL SELECT 'dss_lineitem', 'unknown_part', count(*) FROM dss_lineitem
    WHERE partkey IS NULL OR partkey NOT IN (SELECT partkey FROM dss_part WHERE partkey IS NOT NULL)
  UNION ALL SELECT 'dss_lineitem', 'unknown_supplier', count(*) FROM dss_lineitem
    WHERE suppkey IS NULL OR suppkey NOT IN (SELECT suppkey FROM dss_supplier WHERE suppkey IS NOT NULL)
  UNION ALL SELECT 'dss_lineitem', 'unknown_partsupp', count(*) FROM dss_lineitem l
    WHERE NOT EXISTS (SELECT 1 FROM dss_partsupp p WHERE p.partkey = l.partkey AND p.suppkey = l.suppkey)
  UNION ALL SELECT 'dss_lineitem', 'bad_date', count(*) FROM dss_lineitem WHERE {_LINE_BAD_DATE})
SELECT rules.table_name, rules.rule, coalesce(counts.n, 0) AS bad_rows
FROM rules LEFT JOIN counts ON rules.table_name = counts.t AND rules.rule = counts.r
"""

QUARANTINE_ORPHAN_LINES_SQL = """
SELECT * FROM dss_lineitem WHERE orderkey NOT IN (SELECT orderkey FROM dss_order WHERE orderkey IS NOT NULL)
"""

QUARANTINE_BAD_DATES_SQL = f"""
SELECT 'dss_order' AS table_name, orderkey, CAST(NULL AS BIGINT) AS l_linenumber, 'orderdate' AS column_name,
       orderdate AS raw_value FROM dss_order WHERE NOT {_ok('orderdate')}
UNION ALL SELECT 'dss_lineitem', orderkey, l_linenumber, 'l_shipdate', l_shipdate FROM dss_lineitem
  WHERE NOT {_ok('l_shipdate')}
UNION ALL SELECT 'dss_lineitem', orderkey, l_linenumber, 'l_commitdate', l_commitdate FROM dss_lineitem
  WHERE NOT {_ok('l_commitdate')}
UNION ALL SELECT 'dss_lineitem', orderkey, l_linenumber, 'l_receiptdate', l_receiptdate FROM dss_lineitem
  WHERE NOT {_ok('l_receiptdate')}
"""

ORDERS_WITHOUT_LINES_SQL = f"""
SELECT orderkey, custkey, orderstatus, {ymd('orderdate')} AS orderdate FROM dss_order o
WHERE NOT EXISTS (SELECT 1 FROM dss_lineitem l WHERE l.orderkey = o.orderkey)
"""

UNMATCHED_LINE_REFERENCES_SQL = """
SELECT * FROM (
  SELECT orderkey, l_linenumber, partkey, suppkey,
         NOT EXISTS (SELECT 1 FROM dss_part p WHERE p.partkey = l.partkey) AS part_missing,
         NOT EXISTS (SELECT 1 FROM dss_supplier s WHERE s.suppkey = l.suppkey) AS supplier_missing,
         NOT EXISTS (SELECT 1 FROM dss_partsupp ps WHERE ps.partkey = l.partkey AND ps.suppkey = l.suppkey)
           AS partsupp_missing
  FROM dss_lineitem l)
WHERE part_missing OR supplier_missing OR partsupp_missing
"""

REPEATED_LINE_NUMBERS_SQL = """
SELECT orderkey, l_linenumber, count(*) AS copies,
       count(DISTINCT (partkey, suppkey, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag,
                       l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode,
                       l_comment)) AS versions
FROM dss_lineitem GROUP BY orderkey, l_linenumber HAVING count(*) > 1
"""

DEDUPE_LINES_SQL = "SELECT DISTINCT * FROM dss_lineitem"

CONFLICTING_DIMENSION_KEYS_SQL = """
SELECT 'dss_customer' AS table_name, custkey AS key_value, count(DISTINCT c) AS versions, count(*) AS rows
FROM (SELECT custkey, (customer_name, customer_addres, nationkey, phone, acctbal, mktsegment, comment) AS c
      FROM dss_customer) GROUP BY custkey HAVING count(DISTINCT c) > 1
UNION ALL
SELECT 'dss_supplier', suppkey, count(DISTINCT c), count(*)
FROM (SELECT suppkey, (supplier_name, supplier_address, nationkey, phone, acctbal, s_comment) AS c
      FROM dss_supplier) GROUP BY suppkey HAVING count(DISTINCT c) > 1
UNION ALL
SELECT 'dss_part', partkey, count(DISTINCT c), count(*)
FROM (SELECT partkey, (product_name, product_manufacture, product_brand, product_type, product_size,
                       product_container, retailprice, product_comment) AS c
      FROM dss_part) GROUP BY partkey HAVING count(DISTINCT c) > 1
UNION ALL
SELECT 'dss_order', orderkey, count(DISTINCT c), count(*)
FROM (SELECT orderkey, (custkey, orderstatus, totalprice, orderdate, orderpriority, clerk, shippriority,
                        comment) AS c
      FROM dss_order) GROUP BY orderkey HAVING count(DISTINCT c) > 1
"""

ORDER_TOTAL_MISMATCH_SQL = """
WITH o AS (SELECT DISTINCT * FROM dss_order),
l AS (SELECT DISTINCT * FROM dss_lineitem),
s AS (SELECT orderkey,
             CASE WHEN bool_or(l_discount IS NULL OR l_tax IS NULL) THEN NULL
                  ELSE round(sum(l_extendedprice * (1 + l_tax) * (1 - l_discount)), 2) END AS line_total
      FROM l GROUP BY orderkey),
x AS (SELECT o.orderkey, o.totalprice,
             CASE WHEN s.orderkey IS NULL THEN 0.0 ELSE s.line_total END AS line_total
      FROM o LEFT JOIN s ON o.orderkey = s.orderkey)
SELECT orderkey, totalprice, line_total, totalprice - line_total AS difference FROM x
WHERE line_total IS NULL OR abs(totalprice - line_total) > 0.01 + 1e-9
"""

ORDER_STATUS_MISMATCH_SQL = """
WITH o AS (SELECT DISTINCT * FROM dss_order),
s AS (SELECT orderkey, count(*) AS lines, bool_and(l_linestatus = 'F') AS all_f,
             bool_and(l_linestatus = 'O') AS all_o FROM dss_lineitem GROUP BY orderkey),
x AS (SELECT o.orderkey, o.orderstatus,
             CASE WHEN s.lines IS NULL THEN 'O' WHEN s.all_f THEN 'F' WHEN s.all_o THEN 'O' ELSE 'P' END
               AS expected_status,
             coalesce(s.lines, 0) AS lines
      FROM o LEFT JOIN s ON o.orderkey = s.orderkey)
SELECT * FROM x WHERE orderstatus IS DISTINCT FROM expected_status
"""
