"""The enrichment pipeline and the nested order table against the SQL statement of its result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, data_dir
from ordernest.plans import enrich, geo, nested

SOURCES = ["sf0.01", "odd"]


@pytest.mark.parametrize("source", SOURCES)
def test_nation_geo(spark, source):
    d = data_dir(source)
    assert_matches_sql(geo.nation_geo_job(spark, d), d, geo.NATION_GEO_SQL)


@pytest.mark.parametrize("source", SOURCES)
def test_customer_geo(spark, source):
    d = data_dir(source)
    assert_matches_sql(geo.customer_geo_job(spark, d), d, geo.CUSTOMER_GEO_SQL)


@pytest.mark.parametrize("source", SOURCES)
def test_supplier_geo(spark, source):
    d = data_dir(source)
    assert_matches_sql(geo.supplier_geo_job(spark, d), d, geo.SUPPLIER_GEO_SQL)


@pytest.mark.parametrize("source", SOURCES)
def test_orders_enriched(spark, source):
    d = data_dir(source)
    assert_matches_sql(enrich.orders_enriched_job(spark, d), d, enrich.ORDERS_ENRICHED_SQL)


@pytest.mark.parametrize("source", SOURCES)
def test_items_enriched(spark, source):
    d = data_dir(source)
    assert_matches_sql(enrich.items_enriched_job(spark, d), d, enrich.ITEMS_ENRICHED_SQL)


@pytest.mark.parametrize("source", SOURCES)
def test_flatten_nested_orders(spark, source):
    d = data_dir(source)
    assert_matches_sql(nested.flatten_nested_orders_job(spark, d), d, nested.FLATTEN_NESTED_ORDERS_SQL)


def test_nested_orders_shape(spark):
    d = data_dir("odd")
    out = nested.nested_orders_job(spark, d)
    orders = spark.read.parquet(f"{d}/dss_order.parquet")
    lines = spark.read.parquet(f"{d}/dss_lineitem.parquet")
    assert out.count() == orders.count()
    assert out.where(F.col("items").isNull()).count() == 0
    # every line whose order exists is nested under each of its order rows
    nested_lines = out.select(F.sum(F.size("items"))).first()[0]
    expected = lines.join(orders.select("orderkey"), "orderkey").count()
    assert nested_lines == expected
    childless = orders.join(lines.select("orderkey").distinct(), "orderkey", "left_anti").count()
    assert out.where(F.size("items") == 0).count() == childless
    assert out.schema["orderkey"].metadata["comment"]
    # items are sorted, so the result does not depend on partitioning
    first = out.select("orderkey", "items").orderBy("orderkey").collect()
    again = nested.nested_orders_job(spark, d).repartition(3).select("orderkey", "items").orderBy("orderkey").collect()
    assert [r.items for r in first] == [r.items for r in again]


def test_geo_fails_on_unknown_nation(spark):
    # made-up rows: customer 2 names a nation that does not exist
    region = spark.createDataFrame([(0, "AFRICA", "c")], "r_regionkey long, r_name string, r_comment string")
    nation = spark.createDataFrame([(0, "ALGERIA", 0, "c")], "nationkey long, nation_name string, regionkey long, n_comment string")
    customer = spark.createDataFrame(
        [(1, "a", "x", 0, None, None, "B", None), (2, "b", "y", 9, None, None, "B", None)],
        "custkey long, customer_name string, customer_addres string, nationkey long, phone string,"
        " acctbal double, mktsegment string, comment string")
    with pytest.raises(Exception, match="no entry for key 9"):
        geo.customer_geo(customer, nation, region).collect()


def test_orders_enriched_fails_on_bad_date(spark):
    # made-up rows: one order dated on a day that does not exist
    region = spark.createDataFrame([(0, "AFRICA", "c")], "r_regionkey long, r_name string, r_comment string")
    nation = spark.createDataFrame([(0, "ALGERIA", 0, "c")], "nationkey long, nation_name string, regionkey long, n_comment string")
    customer = spark.createDataFrame([(1, "a", "x", 0, None, None, "B", None)],
                                     "custkey long, customer_name string, customer_addres string, nationkey long,"
                                     " phone string, acctbal double, mktsegment string, comment string")
    order = spark.createDataFrame([(1, 1, "O", 1.0, "1996-02-30", "1", "c", 0, None)],
                                  "orderkey long, custkey long, orderstatus string, totalprice double,"
                                  " orderdate string, orderpriority string, clerk string, shippriority long,"
                                  " comment string")
    with pytest.raises(Exception, match="unparseable date"):
        enrich.orders_enriched(order, customer, nation, region).collect()
