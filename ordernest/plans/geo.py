"""Geography of customers and suppliers: nation and region names.

Nations and regions are small fixed tables, so they are looked up by
broadcast (after a size check) and never shuffle the table being enriched. A
key that cannot be resolved fails the job: a customer or supplier without a
nation or region would otherwise reach the output silently incomplete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.operators.joins import lookup_join
from ordernest.sources.tables import read_tables


def nation_geo(nation: DataFrame, region: DataFrame) -> DataFrame:
    """``nationkey, nation, region`` for every nation row; an unknown region fails."""
    with_region = lookup_join(
        nation.select("nationkey", "nation_name", "regionkey"),
        region, on="regionkey", dim_on="r_regionkey", value="r_name", name="region",
    )
    return with_region.select("nationkey", F.col("nation_name").alias("nation"), "region")


def _party_geo(df: DataFrame, nation: DataFrame, region: DataFrame, prefix: str, keep: list[str]) -> DataFrame:
    geo = nation_geo(nation, region)
    enriched = lookup_join(
        df.select(*keep, "nationkey"), geo, on="nationkey",
        value=["nation", "region"], name=[f"{prefix}_nation", f"{prefix}_region"],
    )
    return enriched.select(*keep, f"{prefix}_nation", f"{prefix}_region")


def customer_geo(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """One row per customer row with the columns the order table needs plus
    ``customer_nation`` and ``customer_region``; an unresolvable nation fails."""
    return _party_geo(customer, nation, region, "customer",
                      ["custkey", "customer_name", "customer_addres", "mktsegment"])


def supplier_geo(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """One row per supplier row with name, address, ``supplier_nation`` and
    ``supplier_region``; an unresolvable nation fails."""
    return _party_geo(supplier, nation, region, "supplier", ["suppkey", "supplier_name", "supplier_address"])


def nation_geo_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, ["dss_nation", "dss_region"])
    return nation_geo(t["dss_nation"], t["dss_region"])


def customer_geo_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, ["dss_customer", "dss_nation", "dss_region"])
    return customer_geo(t["dss_customer"], t["dss_nation"], t["dss_region"])


def supplier_geo_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, ["dss_supplier", "dss_nation", "dss_region"])
    return supplier_geo(t["dss_supplier"], t["dss_nation"], t["dss_region"])


NATION_GEO_SQL = """
SELECT n.nationkey, n.nation_name AS nation, r.r_name AS region
FROM dss_nation n JOIN dss_region r ON n.regionkey = r.r_regionkey
"""

CUSTOMER_GEO_SQL = """
SELECT c.custkey, c.customer_name, c.customer_addres, c.mktsegment,
       n.nation_name AS customer_nation, r.r_name AS customer_region
FROM dss_customer c
JOIN dss_nation n ON c.nationkey = n.nationkey
JOIN dss_region r ON n.regionkey = r.r_regionkey
"""

SUPPLIER_GEO_SQL = """
SELECT s.suppkey, s.supplier_name, s.supplier_address,
       n.nation_name AS supplier_nation, r.r_name AS supplier_region
FROM dss_supplier s
JOIN dss_nation n ON s.nationkey = n.nationkey
JOIN dss_region r ON n.regionkey = r.r_regionkey
"""
