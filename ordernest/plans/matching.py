"""Customer records that probably describe the same buyer.

Two customer rows are linked when they share a key, a normalised phone number
or a normalised address. Rather than pairing every two rows of a shared
phone or address (quadratic in the group), each row is linked to the smallest
key holding the same value - a star with the same connected component. The
components of these links are the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.functions.columns import normal_address, normal_phone
from ordernest.operators.components import connected_components
from ordernest.operators.joins import aggregate_by_key
from ordernest.sources.tables import read_table


def _star_edges(attrs: DataFrame, value: str) -> DataFrame:
    """``src, dst`` linking each key to the smallest key with the same value."""
    holders = attrs.where(F.col(value).isNotNull()).select("custkey", value)
    smallest = aggregate_by_key(holders, value, F.min("custkey").alias("dst"))
    return holders.join(smallest, value).where(F.col("custkey") != F.col("dst")).select(
        F.col("custkey").alias("src"), "dst")


def link_edges(customer: DataFrame) -> DataFrame:
    """``src, dst`` links between distinct customer keys, each at least once."""
    attrs = customer.where(F.col("custkey").isNotNull()).select(
        "custkey", normal_phone("phone").alias("phone_n"), normal_address("customer_addres").alias("addr_n"))
    return _star_edges(attrs, "phone_n").unionByName(_star_edges(attrs, "addr_n"))


def customer_duplicate_groups(customer: DataFrame) -> DataFrame:
    """Per distinct customer key: ``group_key`` (the smallest key of its
    component) and ``group_size`` (distinct keys in the component)."""
    keys = aggregate_by_key(customer.where(F.col("custkey").isNotNull()), "custkey")
    linked = connected_components(link_edges(customer))
    labels = keys.join(linked, F.col("custkey") == F.col("node"), "left").select(
        F.col("custkey").alias("node"), F.coalesce("label", "custkey").alias("label"))
    sizes = aggregate_by_key(labels, "label", F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("custkey"), F.col("label").alias("group_key"), "group_size")


def customer_duplicate_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_duplicate_groups(read_table(spark, source_dir, "dss_customer"))
