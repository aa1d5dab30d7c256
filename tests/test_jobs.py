"""The named jobs against their SQL forms, on the small and the odd data folders.

Each job with an exact SQL form is run on Spark and its SQL on DuckDB over
the same Parquet files; the two bags of rows must be equal (order ignored,
keys included).  Replays and streams, which run one load per monthly
extract, are covered by the hand-made tests of ``test_replay`` and
``test_streaming``.
"""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb
import pytest

from validtime.jobs import browse, calendar, columns, facts, history, periods

PAIRS = {
    "search_rows": (browse.search_rows, browse.STAFF_SEARCH_SQL),
    "sort_rows": (browse.sort_rows, browse.PRODUCT_SORT_SQL),
    "page_rows": (browse.page_rows, browse.STAFF_PAGE_SQL),
    "select_columns": (columns.select_columns, columns.SHIPMENT_STATUS_COLUMNS_SQL),
    "rename_columns": (columns.rename_columns, columns.RENAMED_DEPOTS_SQL),
    "cast_columns": (columns.cast_columns, columns.STAFF_CAST_SQL),
    "resize_columns": (columns.resize_columns, columns.PRICE_RESIZE_SQL),
    "scan_table": (columns.scan_table, columns.SHIPMENTS_SQL),
    "append_rows": (columns.append_rows, columns.STAFF_COPY_SQL),
    "column_details": (columns.column_details, columns.SOURCE_COLUMN_DETAILS_SQL),
    "apply_column_mapping": (columns.apply_column_mapping, columns.PRODUCT_PRICE_ROWS_SQL),
    "mapping_violations": (columns.mapping_violations, columns.SHIPMENT_NOTE_VIOLATIONS_SQL),
    "valid_time_periods": (periods.valid_time_periods, periods.EMPLOYEE_GRADE_PERIODS_SQL),
    "distinct_dates": (calendar.distinct_dates, calendar.SHIPMENT_DAYS_SQL),
    "new_dates": (calendar.new_dates, calendar.NEW_SHIPMENT_DAYS_SQL),
    "date_attributes": (calendar.date_attributes, calendar.SHIPMENT_DATE_ATTRIBUTES_SQL),
    "day_of_month": (calendar.day_of_month, calendar.DELIVERY_DAY_OF_MONTH_SQL),
    "truncate_to_day": (calendar.truncate_to_day, calendar.SIGHTING_DAY_SQL),
    "assign_surrogate_keys": (facts.assign_surrogate_keys, facts.PRICE_CHECK_KEYS_SQL),
    "new_fact_rows": (facts.new_fact_rows, facts.NEW_SHIPMENT_ROWS_SQL),
    "new_dimension_members": (periods.new_dimension_members, periods.NEW_DEPOT_MEMBERS_SQL),
    "new_dimension_versions": (periods.new_dimension_versions, periods.NEW_DEPOT_VERSIONS_SQL),
    "changed_dimension_periods": (periods.changed_dimension_periods, periods.CHANGED_DEPOT_PERIODS_SQL),
    "dimension_latest_versions": (periods.dimension_latest_versions, periods.STAFF_DEPOT_LATEST_VERSIONS_SQL),
    "dimension_as_of": (periods.dimension_as_of, periods.STAFF_DEPOT_VERSIONS_MID_2020_SQL),
    "browse_dimension_page": (browse.browse_dimension_page, browse.STAFF_DEPOT_PAGE_SQL),
    "second_fact_shared_dates": (facts.second_fact_shared_dates, calendar.SHIPMENT_AND_DEPOT_DATE_DIMENSION_SQL),
    "fact_first_load": (facts.fact_first_load, facts.SHIPMENT_FACT_FIRST_LOAD_SQL),
    "fact_reload": (facts.fact_reload, facts.SHIPMENT_FACT_RELOAD_SQL),
    "fact_reload_plain_equality": (facts.fact_reload_plain_equality, facts.SHIPMENT_FACT_RELOAD_PLAIN_EQUALITY_SQL),
    "date_dimension_first_load": (calendar.date_dimension_first_load, calendar.SHIPMENT_DATE_DIMENSION_SQL),
    "date_dimension_reload": (calendar.date_dimension_reload, calendar.SHIPMENT_DATE_DIMENSION_RELOAD_SQL),
    "dimension_first_load": (periods.dimension_first_load, periods.STAFF_DEPOT_PERIODS_SQL),
    "dimension_reload": (periods.dimension_reload, periods.STAFF_DEPOT_RELOAD_SQL),
    "dimension_reload_plain_equality": (periods.dimension_reload_plain_equality,
                                         periods.STAFF_DEPOT_RELOAD_PLAIN_EQUALITY_SQL),
    "resume_fact_load_after_stop": (facts.resume_fact_load_after_stop, facts.SHIPMENT_FACT_FIRST_LOAD_SQL),
    "lineitem_fact_indexed_reload": (facts.lineitem_fact_indexed_reload, facts.INDEXED_LINEITEM_FACT_SQL),
    "orders_dimension_reload": (periods.orders_dimension_reload, periods.ORDERS_DIMENSION_RELOAD_SQL),
    "orders_date_dimension_reload": (calendar.orders_date_dimension_reload, calendar.ORDERS_DATE_DIMENSION_RELOAD_SQL),
    "export_date_dimension_csv": (calendar.export_date_dimension_csv, calendar.SHIPMENT_DATE_DIMENSION_CSV_SQL),
    "lineitem_fact_first_load": (facts.lineitem_fact_first_load, facts.LINEITEM_FACT_SQL),
    "lineitem_fact_no_change_reload": (facts.lineitem_fact_no_change_reload, facts.LINEITEM_FACT_SQL),
    "staff_grade_dimension": (periods.staff_grade_dimension, periods.STAFF_GRADE_PERIODS_SQL),
    "product_price_dimension": (periods.product_price_dimension, periods.PRODUCT_PRICE_PERIODS_SQL),
    "depot_fact_load": (facts.depot_fact_load, facts.DEPOT_FACT_SQL),
    "orders_customer_priority_periods": (periods.orders_customer_priority_periods,
                                         periods.ORDERS_CUSTOMER_PRIORITY_PERIODS_SQL),
    "events_user_type_periods": (periods.events_user_type_periods, periods.EVENTS_USER_TYPE_PERIODS_SQL),
    "lineitem_date_dimension": (calendar.lineitem_date_dimension, calendar.LINEITEM_DATE_DIMENSION_SQL),
    "orders_fact_early_then_all": (facts.orders_fact_early_then_all, facts.ORDERS_FACT_EARLY_THEN_ALL_SQL),
    "middle_page": (browse.middle_page, browse.MIDDLE_PAGE_SQL),
    "search_all_columns": (browse.search_all_columns, browse.SHIPMENT_SEARCH_SQL),
    "catalog_warehouse_load": (history.catalog_warehouse_load, history.SHIPMENTS_WITH_DAY_KEYS_SQL),
    "fact_with_dimension_keys": (history.fact_with_dimension_keys, history.FACT_WITH_PRICE_KEYS_SQL),
    "staff_depot_stays": (history.staff_depot_stays, history.STAFF_DEPOT_STAYS_SQL),
    "depot_headcount_by_month": (history.depot_headcount_by_month, history.DEPOT_HEADCOUNT_SQL),
    "staff_depot_grade_periods": (history.staff_depot_grade_periods, history.STAFF_DEPOT_GRADE_PERIODS_SQL),
    "monthly_sales_by_region": (history.monthly_sales_by_region, history.MONTHLY_SALES_SQL),
    "shipments_per_day": (calendar.shipments_per_day, calendar.SHIPMENTS_PER_DAY_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda t: tuple((x is not None, str(x)) for x in t))


def _duck(folder: str):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_its_sql(spark, folder, name):
    job, sql = PAIRS[name]
    df = job(spark, folder)
    expected = _duck(folder).sql(sql)
    assert df.columns == expected.columns
    assert _bag(df.collect()) == _bag(expected.fetchall())


def test_entry_point_counts(spark, small_dir):
    got = {r["table_name"]: r["row_count"] for r in facts.load_table_entry(spark, small_dir).collect()}
    con = _duck(small_dir)

    def one(q):
        return con.sql(q).fetchall()[0][0]

    assert got == {
        "DIM_STAFF_DEPOT": one("SELECT count(*) FROM (SELECT DISTINCT emp_id, depot_code FROM staff_observations)"),
        "FACT_SHIPMENT": one("SELECT count(*) FROM shipments"),
        "FACT_DEPOT": one("SELECT count(*) FROM depots"),
        "DATE_DIMENSION": one("""SELECT count(*) FROM (SELECT CAST(shipped_at AS DATE) d FROM shipments
            UNION SELECT CAST(delivered_at AS DATE) FROM shipments UNION SELECT CAST(closed_on AS DATE) FROM depots)
            WHERE d IS NOT NULL"""),
    }


def test_nightly_run(spark, small_dir):
    got = {r["map_name"]: (r["status"], r["target_rows"]) for r in facts.run_all_maps(spark, small_dir).collect()}
    assert got["shipment_notes"] == ("failed", None)
    expected = {"depot_fact": "SELECT * FROM depots", "shipment_fact": "SELECT * FROM shipments",
                "staff_depot": periods.STAFF_DEPOT_PERIODS_SQL, "staff_grade": periods.STAFF_GRADE_PERIODS_SQL,
                "product_price": periods.PRODUCT_PRICE_PERIODS_SQL}
    con = _duck(small_dir)
    assert {k: v[1] for k, v in got.items() if v[0] == "loaded"} == {
        k: len(con.sql(sql).fetchall()) for k, sql in expected.items()}


def test_rejected_load_leaves_only_the_date_dimension(spark, small_dir):
    got = [tuple(r) for r in facts.rejected_load_leaves_nothing(spark, small_dir).collect()]
    assert [t for t, _ in got] == ["DATE_DIMENSION"]


def test_schema_drift(spark, small_dir):
    got = sorted(tuple(r) for r in columns.schema_drift_check(spark, small_dir).collect())
    assert got == [("CUSTOMER", None, "string"), ("QTY", "decimal(10,0)", None), ("STATUS", "string(12)", "string(20)")]


def test_no_fact_day_is_missing_from_the_date_dimension(spark, small_dir):
    got = {r["fact_column"]: r["missing_days"] for r in facts.atomic_fact_load(spark, small_dir).collect()}
    assert got == {"SHIPPED": 0, "DELIVERED": 0}


def test_profiles(spark, small_dir):
    prof = {r["column_name"]: r for r in columns.profile_columns(spark, small_dir).collect()}
    con = _duck(small_dir)
    longest = con.sql("SELECT max(length(job_title)) FROM staff_observations").fetchall()[0][0]
    assert prof["job_title"]["data_length"] == longest
    assert prof["job_title"]["type_length"] == f"string({longest})"
    assert prof["seen_at"]["type_length"] == "timestamp_ntz"
    approx = {r["column_name"]: r for r in columns.approx_profile_columns(spark, small_dir).collect()}
    exact = con.sql("SELECT count(DISTINCT waybill), count(*) - count(note), count(*) FROM shipments").fetchall()[0]
    assert abs(approx["waybill"]["approx_distinct"] - exact[0]) <= 0.1 * exact[0]
    assert approx["note"]["null_count"] == exact[1]
    assert approx["note"]["row_count"] == exact[2]


def test_csv_export_parses_back(spark, small_dir):
    back = columns.export_table_csv(spark, small_dir)
    con = _duck(small_dir)
    expected = con.sql("""SELECT CAST(ship_id AS VARCHAR), waybill, NULLIF(note, '') FROM shipments""").fetchall()
    assert _bag(back.select("ship_id", "waybill", "note").collect()) == _bag(expected)
