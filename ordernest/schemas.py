"""Declared schemas: the eight source tables and the nested order table.

Source tables keep the column names of the delivered files; those names are
chosen so that join keys agree across tables (``nationkey``, ``custkey``,
``partkey``, ``suppkey``, ``orderkey``). Dates arrive as ``year-month-day``
text and stay text until a job parses them.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REGION = _struct(("r_regionkey", L), ("r_name", S), ("r_comment", S))

NATION = _struct(("nationkey", L), ("nation_name", S), ("regionkey", L), ("n_comment", S))

CUSTOMER = _struct(
    ("custkey", L), ("customer_name", S), ("customer_addres", S), ("nationkey", L),
    ("phone", S), ("acctbal", D), ("mktsegment", S), ("comment", S),
)

ORDER = _struct(
    ("orderkey", L), ("custkey", L), ("orderstatus", S), ("totalprice", D), ("orderdate", S),
    ("orderpriority", S), ("clerk", S), ("shippriority", L), ("comment", S),
)

SUPPLIER = _struct(
    ("suppkey", L), ("supplier_name", S), ("supplier_address", S), ("nationkey", L),
    ("phone", S), ("acctbal", D), ("s_comment", S),
)

PART = _struct(
    ("partkey", L), ("product_name", S), ("product_manufacture", S), ("product_brand", S),
    ("product_type", S), ("product_size", L), ("product_container", S), ("retailprice", D),
    ("product_comment", S),
)

PARTSUPP = _struct(
    ("partkey", L), ("suppkey", L), ("availqty", D), ("supplycost", D), ("ps_comment", S),
)

LINEITEM = _struct(
    ("orderkey", L), ("partkey", L), ("suppkey", L), ("l_linenumber", L), ("l_quantity", D),
    ("l_extendedprice", D), ("l_discount", D), ("l_tax", D), ("l_returnflag", S),
    ("l_linestatus", S), ("l_shipdate", S), ("l_commitdate", S), ("l_receiptdate", S),
    ("l_shipinstruct", S), ("l_shipmode", S), ("l_comment", S),
)

# Table name (as delivered, without extension) -> schema, in load order.
SOURCE_TABLES: dict[str, T.StructType] = {
    "dss_region": REGION,
    "dss_nation": NATION,
    "dss_customer": CUSTOMER,
    "dss_order": ORDER,
    "dss_supplier": SUPPLIER,
    "dss_part": PART,
    "dss_partsupp": PARTSUPP,
    "dss_lineitem": LINEITEM,
}

# Date-text columns of each source table.
DATE_COLUMNS: dict[str, list[str]] = {
    "dss_order": ["orderdate"],
    "dss_lineitem": ["l_shipdate", "l_commitdate", "l_receiptdate"],
}


def typed_source_schema(name: str) -> T.StructType:
    """The schema of a source table after its date text is parsed to dates."""
    dates = set(DATE_COLUMNS.get(name, []))
    return T.StructType(
        [
            T.StructField(f.name, T.DateType() if f.name in dates else f.dataType, True)
            for f in SOURCE_TABLES[name].fields
        ]
    )


def _described(name: str, dtype: T.DataType, comment: str, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable, metadata={"comment": comment})


ITEM = T.StructType(
    [
        _described("linenumber", L, "Line number within the order"),
        _described("quantity", D, "Quantity ordered"),
        _described("extendedprice", D, "Extended price of the line"),
        _described("discount", D, "Discount rate"),
        _described("tax", D, "Tax rate"),
        _described("returnflag", S, "Return flag: R returned, A accepted, N not yet received"),
        _described("linestatus", S, "Line status: O open, F shipped"),
        _described("shipdate", T.DateType(), "Ship date"),
        _described("commitdate", T.DateType(), "Date the delivery was committed for"),
        _described("receiptdate", T.DateType(), "Date the delivery was received"),
        _described("delay", L, "Commit date minus receipt date in days; negative means late"),
        _described("shipinstruct", S, "Shipping instruction"),
        _described("shipmode", S, "Shipping mode"),
        _described("product_name", S, "Product name"),
        _described("product_manufacture", S, "Product manufacturer"),
        _described("product_brand", S, "Product brand"),
        _described("product_type", S, "Product type"),
        _described("product_size", L, "Product size"),
        _described("product_container", S, "Product container"),
        _described("retailprice", D, "Product retail price"),
        _described("supplier_name", S, "Supplier name"),
        _described("supplier_address", S, "Supplier address"),
        _described("supplier_nation", S, "Supplier nation name"),
        _described("supplier_region", S, "Supplier region name"),
        _described("availqty", D, "Quantity the supplier has available of the part"),
        _described("supplycost", D, "Supplier's cost for the part"),
    ]
)

NESTED_ORDER = T.StructType(
    [
        _described("orderkey", L, "Order key", nullable=False),
        _described("orderstatus", S, "Order status: F finished, O open, P partial"),
        _described("totalprice", D, "Order total as stated by the source"),
        _described("orderdate", T.DateType(), "Order date"),
        _described("orderpriority", S, "Order priority"),
        _described("shippriority", L, "Shipping priority"),
        _described("customer_name", S, "Customer name"),
        _described("customer_addres", S, "Customer address"),
        _described("mktsegment", S, "Customer market segment"),
        _described("customer_nation", S, "Customer nation name"),
        _described("customer_region", S, "Customer region name"),
        _described("items", T.ArrayType(ITEM, containsNull=False), "Line items of the order", nullable=False),
    ]
)

# The order fields as the warehouse table declares them; the loader casts the
# floating-point ones (orderkey and totalprice) from text before loading.
WAREHOUSE_ORDER = _struct(
    ("orderkey", D), ("custkey", L), ("orderstatus", S), ("totalprice", D), ("orderdate", T.DateType()),
    ("orderpriority", S), ("clerk", S), ("shippriority", L), ("comment", S),
)
