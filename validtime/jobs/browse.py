"""Browse jobs: search, sort and page source and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from validtime.jobs.common import column_map, map_source, new_store, read_table
from validtime.jobs.periods import STAFF_DEPOT_PERIODS_SQL
from validtime.operators import browse
from validtime.operators.pages import sorted_table
from validtime.plans.loads import load_dimension


def search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff sightings matching the phrase "cross-dock" and the word SENIOR, ignoring case."""
    return browse.search_rows(read_table(spark, data_dir, "staff_observations"), '"cross-dock" SENIOR')


def _contains(term: str) -> str:
    cols = ["full_name", "depot_code", "job_title", "grade"]
    return "(" + " OR ".join(f"coalesce(contains(lower({c}), '{term}'), false)" for c in cols) + ")"


STAFF_SEARCH_SQL = f"SELECT * FROM staff_observations WHERE {_contains('cross-dock')} AND {_contains('senior')}"


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sorted by category descending then net weight, numbered 1..n."""
    products = read_table(spark, data_dir, "products")
    return browse.sort_rows(products, [("category", False), ("net_weight_kg", True)])


PRODUCT_SORT_SQL = """
SELECT row_number() OVER (ORDER BY category DESC NULLS LAST, net_weight_kg NULLS FIRST, product_code NULLS FIRST,
                                   product_name NULLS FIRST, unit NULLS FIRST) AS sort_position, *
FROM products
"""


def page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 (ten rows) of staff sightings matching 'agency', newest sighting first."""
    staff = read_table(spark, data_dir, "staff_observations")
    return browse.page_rows(staff, page=3, size=10, by=[("seen_at", False)], search="agency")


STAFF_PAGE_SQL = f"""
WITH m AS (SELECT * FROM staff_observations WHERE {_contains('agency')}),
s AS (SELECT row_number() OVER (ORDER BY seen_at DESC NULLS LAST, obs_id NULLS FIRST, emp_id NULLS FIRST,
        full_name NULLS FIRST, depot_code NULLS FIRST, job_title NULLS FIRST, grade NULLS FIRST,
        monthly_pay NULLS FIRST, extracted_at NULLS FIRST) AS pos, * FROM m)
SELECT CAST(pos - 30 AS INTEGER) AS row_in_page, obs_id, emp_id, full_name, depot_code, job_title, grade,
       monthly_pay, seen_at, extracted_at, (SELECT count(*) FROM m) AS matching_rows
FROM s WHERE pos BETWEEN 31 AND 40
"""


def browse_dimension_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of the staff depot dimension's rows for depot 'dp-0008', earliest period first."""
    cmap = column_map(spark, data_dir, "staff_depot")
    store = new_store(spark, "browse-dim")
    load_dimension(map_source(spark, data_dir, cmap), store, cmap.target_table, cmap.specs)
    dim = store.read(cmap.target_table)
    return browse.page_rows(dim, page=0, size=10, by=[("START_DATE", True), ("SRG_KEY", True)],
                            search="dp-0008")


STAFF_DEPOT_PAGE_SQL = f"""
WITH dim AS ({STAFF_DEPOT_PERIODS_SQL}), found AS (SELECT * FROM dim WHERE contains(lower(DEPOT), 'dp-0008'))
SELECT row_number() OVER (ORDER BY START_DATE NULLS FIRST, SRG_KEY) AS row_in_page, *,
       (SELECT count(*) FROM found) AS matching_rows
FROM found QUALIFY row_in_page <= 10
"""


def search_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments that show the texts "2021-", "7.5" and "10000" in any of their columns."""
    return browse.search_all_columns(read_table(spark, data_dir, "shipments"), "2021- 7.5 10000")


_SHOWN_SHIPMENT = ", ".join(
    ["ship_id::VARCHAR", "waybill", "depot_code", "customer_ref", "product_code", "qty::VARCHAR", "status", "note"]
    + [f"regexp_replace({c}::VARCHAR, '\\.0$', '')" for c in ("unit_price", "weight_kg")]
    + [f"replace(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
       for c in ("shipped_at", "delivered_at", "extracted_at")])
SHIPMENT_SEARCH_SQL = f"""
SELECT * FROM shipments WHERE len(list_filter(['2021-', '7.5', '10000'], lambda term:
  len(list_filter([{_SHOWN_SHIPMENT}], lambda shown: contains(lower(shown), term))) > 0)) = 3
"""


def middle_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page in the middle of all shipments, newest first: as quick to show as the first page."""
    table = sorted_table(read_table(spark, data_dir, "shipments"), [("shipped_at", False), ("ship_id", True)])
    return table.page(table.row_count // 20, 10)


MIDDLE_PAGE_SQL = """
WITH s AS (SELECT row_number() OVER (ORDER BY shipped_at DESC NULLS LAST, ship_id NULLS FIRST, waybill NULLS FIRST,
             depot_code NULLS FIRST, customer_ref NULLS FIRST, product_code NULLS FIRST, qty NULLS FIRST, unit_price NULLS FIRST,
             weight_kg NULLS FIRST, delivered_at NULLS FIRST, status NULLS FIRST, note NULLS FIRST, extracted_at NULLS FIRST) - 1 AS pos, *
           FROM shipments),
first AS (SELECT count(*) // 20 * 10 AS pos FROM shipments)
SELECT CAST(s.pos - first.pos + 1 AS INTEGER) AS row_in_page, s.* EXCLUDE (pos) FROM s, first
WHERE s.pos >= first.pos AND s.pos < first.pos + 10
"""
