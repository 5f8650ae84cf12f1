"""Supply planning, affinity and profile jobs against the SQL statement of their results."""

from __future__ import annotations

import pytest

from ordernest.plans import affinity, planning, profiling
from ordernest.sources.tables import load_star_schema
from table_checks import assert_matches_sql, data_dir

CASES = {
    "allocate_stock_to_open_lines": (planning.allocate_stock_to_open_lines_job, planning.ALLOCATE_STOCK_TO_OPEN_LINES_SQL),
    "supplier_outage_cost": (planning.supplier_outage_cost_job, planning.SUPPLIER_OUTAGE_COST_SQL),
    "supplier_record_at_shipment": (planning.supplier_record_at_shipment_job, planning.SUPPLIER_RECORD_AT_SHIPMENT_SQL),
    "joint_consignments": (planning.joint_consignments_job, planning.JOINT_CONSIGNMENTS_SQL),
    "profile_source_columns": (profiling.profile_source_columns_job, profiling.PROFILE_SOURCE_COLUMNS_SQL),
    "product_types_bought_together": (affinity.product_types_bought_together_job, affinity.PRODUCT_TYPES_BOUGHT_TOGETHER_SQL),
    "complaint_phrases": (affinity.complaint_phrases_job, affinity.COMPLAINT_PHRASES_SQL),
}


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, source):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, data_dir(source)), data_dir(source), sql)


def test_tied_commit_dates_share_their_demand(spark):
    lines = spark.createDataFrame(
        [(1, 1, 5, 7, 4.0, "2024-1-2", "O"), (1, 2, 5, 7, 4.0, "2024-01-02", "O"), (2, 1, 5, 7, 1.0, "2024-01-03", "O"),
         (3, 1, 5, None, 1.0, "2024-01-01", "O"), (4, 1, 5, 7, 99.0, "2024-01-01", "F"), (5, 1, 6, 7, 1.0, "2024-01-01", "O")],
        "orderkey long, l_linenumber long, partkey long, suppkey long, l_quantity double, l_commitdate string, l_linestatus string")
    offers = spark.createDataFrame([(5, 7, 8.0), (5, 7, 9.0), (5, 7, None)], "partkey long, suppkey long, availqty double")
    found = {(r["orderkey"], r["l_linenumber"]): (r["stock"], r["demand"], r["covered"])
             for r in planning.allocate_stock_to_open_lines(lines, offers).collect()}
    assert found == {(1, 1): (8.0, 8.0, True), (1, 2): (8.0, 8.0, True), (2, 1): (8.0, 9.0, False),
                     (3, 1): (None, None, None), (5, 1): (None, 1.0, None)}


def test_profile_of_unusual_values(spark):
    rows = [(0.0, ""), (-0.0, None), (float("nan"), "a"), (float("nan"), "A"), (None, "a ")]
    found = {r["column_name"]: tuple(r)[1:] for r in profiling.profile_columns(spark.createDataFrame(rows, "x double, t string")).collect()}
    assert found == {"x": (5, 1, 2, 2), "t": (5, 1, 4, 1)}
    empty = profiling.profile_columns(spark.createDataFrame([], "x double, t string")).collect()
    assert sorted(tuple(r) for r in empty) == [("t", 0, 0, 0, 0), ("x", 0, 0, 0, 0)]


def test_changes_between_drops(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "x"), (4, "y"), (None, "z")], "k long, v string")
    after = spark.createDataFrame([(1, "a"), (2, None), (3, "X"), (5, "y"), (None, "z")], "k long, v string")
    expected = {(1, "changed", 2, 1), (3, "changed", 1, 1), (4, "removed", 1, 0), (5, "added", 0, 1)}
    assert {tuple(r) for r in profiling.changed_keys(before, after, "k").collect()} == expected
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in profiling.changed_keys(after, before, "k").collect()} == {(k, swapped[c], a, b) for k, c, b, a in expected}
    tables = load_star_schema(spark, data_dir("odd"))
    assert profiling.changes_between_drops(tables, tables).count() == 0
