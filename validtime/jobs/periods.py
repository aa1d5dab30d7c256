"""Valid-time dimension jobs: periods of staff depots, grades, prices, orders and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from validtime.jobs.common import (
    EARLIER_EXTRACTS_BEFORE, EARLY_ORDERS_BEFORE, before, column_map, map_source, new_store, read_table,
)
from validtime.operators.mapping import ColumnSpec
from validtime.operators.periods import latest_versions, versions_at
from validtime.plans.loads import load_dimension

ORDERS_PRIORITY_SPECS = (ColumnSpec("o_custkey", "CUSTOMER_ID"), ColumnSpec("o_orderpriority", "PRIORITY"),
                         ColumnSpec("o_orderdate", "ORDER_DATE", "DATE"))
EVENTS_TYPE_SPECS = (ColumnSpec("user_id"), ColumnSpec("event_type"), ColumnSpec("ts", None, "DATE"))


def orders_customer_priority_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over what period each customer placed orders at each priority (first load of a dimension)."""
    store = new_store(spark, "orders-priority")
    load_dimension(read_table(spark, data_dir, "orders"), store, "DIM_CUSTOMER_PRIORITY",
                   ORDERS_PRIORITY_SPECS)
    return store.read("DIM_CUSTOMER_PRIORITY")


ORDERS_CUSTOMER_PRIORITY_PERIODS_SQL = """
SELECT row_number() OVER (ORDER BY o_custkey NULLS FIRST, o_orderpriority NULLS FIRST) AS SRG_KEY,
       o_custkey AS CUSTOMER_ID, o_orderpriority AS PRIORITY,
       min(o_orderdate) AS START_DATE, max(o_orderdate) AS END_DATE
FROM orders GROUP BY o_custkey, o_orderpriority
"""


def events_user_type_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which event types each user produced, from when to when."""
    store = new_store(spark, "events-periods")
    load_dimension(read_table(spark, data_dir, "events"), store, "DIM_USER_EVENT_TYPE", EVENTS_TYPE_SPECS)
    return store.read("DIM_USER_EVENT_TYPE")


EVENTS_USER_TYPE_PERIODS_SQL = """
SELECT row_number() OVER (ORDER BY user_id NULLS FIRST, event_type NULLS FIRST) AS SRG_KEY,
       user_id, event_type, min(ts) AS START_DATE, max(ts) AS END_DATE
FROM events GROUP BY user_id, event_type
"""


def orders_dimension_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-priority dimension loaded from early orders, then reloaded twice from all orders."""
    orders = read_table(spark, data_dir, "orders")
    store = new_store(spark, "orders-dim-reload")
    load_dimension(before(orders, "o_orderdate", EARLY_ORDERS_BEFORE), store, "DIM_CUSTOMER_PRIORITY",
                   ORDERS_PRIORITY_SPECS)
    load_dimension(orders, store, "DIM_CUSTOMER_PRIORITY", ORDERS_PRIORITY_SPECS)
    load_dimension(orders, store, "DIM_CUSTOMER_PRIORITY", ORDERS_PRIORITY_SPECS)
    return store.read("DIM_CUSTOMER_PRIORITY")


ORDERS_DIMENSION_RELOAD_SQL = f"""
WITH early AS (
  SELECT o_custkey AS CUSTOMER_ID, o_orderpriority AS PRIORITY,
         min(o_orderdate) AS START_DATE, max(o_orderdate) AS END_DATE
  FROM orders WHERE o_orderdate < TIMESTAMP '{EARLY_ORDERS_BEFORE}' GROUP BY 1, 2),
first_load AS (
  SELECT row_number() OVER (ORDER BY CUSTOMER_ID NULLS FIRST, PRIORITY NULLS FIRST) AS SRG_KEY, *
  FROM early),
full_periods AS (
  SELECT o_custkey AS CUSTOMER_ID, o_orderpriority AS PRIORITY,
         min(o_orderdate) AS START_DATE, max(o_orderdate) AS END_DATE
  FROM orders GROUP BY 1, 2),
added AS (
  SELECT p.* FROM full_periods p WHERE NOT EXISTS (
    SELECT 1 FROM first_load s
    WHERE s.CUSTOMER_ID IS NOT DISTINCT FROM p.CUSTOMER_ID AND s.PRIORITY IS NOT DISTINCT FROM p.PRIORITY
      AND s.START_DATE IS NOT DISTINCT FROM p.START_DATE AND s.END_DATE IS NOT DISTINCT FROM p.END_DATE))
SELECT * FROM first_load
UNION ALL
SELECT (SELECT count(*) FROM first_load) + row_number() OVER (
         ORDER BY CUSTOMER_ID NULLS FIRST, PRIORITY NULLS FIRST, START_DATE NULLS FIRST, END_DATE NULLS FIRST),
       * FROM added
"""


def _staff(spark: SparkSession, data_dir: str):
    cmap = column_map(spark, data_dir, "staff_depot")
    return cmap, map_source(spark, data_dir, cmap)


def dimension_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the staff depot dimension: one period per employee and depot."""
    cmap, staff = _staff(spark, data_dir)
    store = new_store(spark, "staff-depot")
    load_dimension(staff, store, cmap.target_table, cmap.specs)
    return store.read(cmap.target_table)


STAFF_DEPOT_PERIODS_SQL = """
SELECT row_number() OVER (ORDER BY CAST(emp_id AS DECIMAL(12,0)) NULLS FIRST, depot_code NULLS FIRST) AS SRG_KEY,
       CAST(emp_id AS DECIMAL(12,0)) AS EMPLOYEE_ID, depot_code AS DEPOT,
       min(seen_at) AS START_DATE, max(seen_at) AS END_DATE
FROM staff_observations GROUP BY emp_id, depot_code
"""


def _staff_reload_sql(null_safe: bool) -> str:
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    return f"""
WITH early AS (
  SELECT CAST(emp_id AS DECIMAL(12,0)) AS EMPLOYEE_ID, depot_code AS DEPOT,
         min(seen_at) AS START_DATE, max(seen_at) AS END_DATE
  FROM staff_observations WHERE extracted_at < TIMESTAMP '{EARLIER_EXTRACTS_BEFORE}' GROUP BY 1, 2),
first_load AS (
  SELECT row_number() OVER (ORDER BY EMPLOYEE_ID NULLS FIRST, DEPOT NULLS FIRST) AS SRG_KEY, * FROM early),
full_periods AS (
  SELECT CAST(emp_id AS DECIMAL(12,0)) AS EMPLOYEE_ID, depot_code AS DEPOT,
         min(seen_at) AS START_DATE, max(seen_at) AS END_DATE
  FROM staff_observations GROUP BY 1, 2),
added AS (
  SELECT p.* FROM full_periods p WHERE NOT EXISTS (
    SELECT 1 FROM first_load s
    WHERE s.EMPLOYEE_ID {eq} p.EMPLOYEE_ID AND s.DEPOT {eq} p.DEPOT
      AND s.START_DATE {eq} p.START_DATE AND s.END_DATE {eq} p.END_DATE))
SELECT * FROM first_load
UNION ALL
SELECT (SELECT count(*) FROM first_load) + row_number() OVER (
         ORDER BY EMPLOYEE_ID NULLS FIRST, DEPOT NULLS FIRST, START_DATE NULLS FIRST, END_DATE NULLS FIRST),
       * FROM added
"""


def _staff_reloaded(spark: SparkSession, data_dir: str, null_safe: bool, purpose: str):
    cmap, staff = _staff(spark, data_dir)
    store = new_store(spark, purpose)
    load_dimension(before(staff, "extracted_at", EARLIER_EXTRACTS_BEFORE), store, cmap.target_table, cmap.specs)
    load_dimension(staff, store, cmap.target_table, cmap.specs, null_safe=null_safe)
    return cmap, store


def dimension_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the staff depot dimension over the whole source, appending new or grown periods."""
    cmap, store = _staff_reloaded(spark, data_dir, True, "staff-depot-reload")
    return store.read(cmap.target_table)


STAFF_DEPOT_RELOAD_SQL = _staff_reload_sql(True)


def dimension_reload_plain_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same reload with plain equality: periods holding a NULL are appended again."""
    cmap, store = _staff_reloaded(spark, data_dir, False, "staff-depot-reload-eq")
    return store.read(cmap.target_table)


STAFF_DEPOT_RELOAD_PLAIN_EQUALITY_SQL = _staff_reload_sql(False)


def dimension_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of each member of the reloaded staff depot dimension."""
    cmap, store = _staff_reloaded(spark, data_dir, True, "staff-depot-latest")
    return latest_versions(store.read(cmap.target_table), ["EMPLOYEE_ID", "DEPOT"])


STAFF_DEPOT_LATEST_VERSIONS_SQL = f"""
WITH dim AS ({STAFF_DEPOT_RELOAD_SQL})
SELECT SRG_KEY, EMPLOYEE_ID, DEPOT, START_DATE, END_DATE FROM (
  SELECT *, row_number() OVER (PARTITION BY EMPLOYEE_ID, DEPOT ORDER BY SRG_KEY DESC) AS rn FROM dim)
WHERE rn = 1
"""


REVIEW_TIME = "2020-07-01 00:00:00"


def dimension_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which depots each employee belonged to in the middle of 2020, by the reloaded staff depot dimension."""
    cmap, store = _staff_reloaded(spark, data_dir, True, "staff-depot-as-of")
    return versions_at(store.read(cmap.target_table), ["EMPLOYEE_ID", "DEPOT"], REVIEW_TIME)


STAFF_DEPOT_VERSIONS_MID_2020_SQL = f"""
WITH dim AS ({STAFF_DEPOT_RELOAD_SQL})
SELECT SRG_KEY, EMPLOYEE_ID, DEPOT, START_DATE, END_DATE FROM dim
WHERE TIMESTAMP '{REVIEW_TIME}' BETWEEN START_DATE AND END_DATE
QUALIFY row_number() OVER (PARTITION BY EMPLOYEE_ID, DEPOT ORDER BY SRG_KEY DESC) = 1
"""


def staff_grade_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's grade and title periods, from a map that lists the date first."""
    cmap = column_map(spark, data_dir, "staff_grade")
    store = new_store(spark, "staff-grade")
    load_dimension(map_source(spark, data_dir, cmap), store, cmap.target_table, cmap.specs)
    return store.read(cmap.target_table)


STAFF_GRADE_PERIODS_SQL = """
SELECT row_number() OVER (ORDER BY emp_id NULLS FIRST, grade NULLS FIRST, job_title NULLS FIRST) AS SRG_KEY,
       emp_id AS EMPLOYEE_ID, grade AS GRADE, job_title AS TITLE,
       min(seen_at) AS START_DATE, max(seen_at) AS END_DATE
FROM staff_observations GROUP BY emp_id, grade, job_title
"""


def product_price_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of each product's list price, grouped after rounding to cents."""
    cmap = column_map(spark, data_dir, "product_price")
    store = new_store(spark, "product-price")
    load_dimension(map_source(spark, data_dir, cmap), store, cmap.target_table, cmap.specs)
    return store.read(cmap.target_table)


def valid_time_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods per employee and grade from the staff sightings, without keys."""
    from validtime.operators.periods import valid_time_periods as periods
    staff = read_table(spark, data_dir, "staff_observations")
    return periods(staff, ["emp_id", "grade"], "seen_at", "start_date", "end_date")


EMPLOYEE_GRADE_PERIODS_SQL = """
SELECT emp_id, grade, min(seen_at) AS start_date, max(seen_at) AS end_date
FROM staff_observations GROUP BY emp_id, grade
"""


def _depot_periods(df: DataFrame) -> DataFrame:
    from validtime.operators.periods import valid_time_periods as periods
    return periods(df, ["emp_id", "depot_code"], "seen_at", "start_date", "end_date")


def _early_and_all_depot_periods(spark: SparkSession, data_dir: str):
    staff = read_table(spark, data_dir, "staff_observations")
    return _depot_periods(before(staff, "extracted_at", EARLIER_EXTRACTS_BEFORE)), _depot_periods(staff)


def new_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-depot periods over all rows whose pair the earlier dimension lacks."""
    from validtime.operators.merge import new_dimension_members as members
    old, new = _early_and_all_depot_periods(spark, data_dir)
    return members(new, old, ["emp_id", "depot_code"])


def new_dimension_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-depot periods over all rows that equal no earlier period on pair and both dates."""
    from validtime.operators.merge import new_dimension_versions as versions
    old, new = _early_and_all_depot_periods(spark, data_dir)
    return versions(new, old, ["emp_id", "depot_code"], "start_date", "end_date")


def changed_dimension_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs in both loads whose period changed, with old and new bounds."""
    from validtime.operators.merge import changed_periods
    old, new = _early_and_all_depot_periods(spark, data_dir)
    return changed_periods(old, new, ["emp_id", "depot_code"], "start_date", "end_date")


_DEPOT_PERIODS_CTE = f"""
WITH old AS (
  SELECT emp_id, depot_code, min(seen_at) AS start_date, max(seen_at) AS end_date
  FROM staff_observations WHERE extracted_at < TIMESTAMP '{EARLIER_EXTRACTS_BEFORE}' GROUP BY 1, 2),
new AS (
  SELECT emp_id, depot_code, min(seen_at) AS start_date, max(seen_at) AS end_date
  FROM staff_observations GROUP BY 1, 2)
"""

NEW_DEPOT_MEMBERS_SQL = _DEPOT_PERIODS_CTE + """
SELECT n.* FROM new n WHERE NOT EXISTS (
  SELECT 1 FROM old o WHERE o.emp_id IS NOT DISTINCT FROM n.emp_id
                        AND o.depot_code IS NOT DISTINCT FROM n.depot_code)
"""

NEW_DEPOT_VERSIONS_SQL = _DEPOT_PERIODS_CTE + """
SELECT n.* FROM new n WHERE NOT EXISTS (
  SELECT 1 FROM old o WHERE o.emp_id IS NOT DISTINCT FROM n.emp_id
                        AND o.depot_code IS NOT DISTINCT FROM n.depot_code
                        AND o.start_date IS NOT DISTINCT FROM n.start_date
                        AND o.end_date IS NOT DISTINCT FROM n.end_date)
"""

CHANGED_DEPOT_PERIODS_SQL = _DEPOT_PERIODS_CTE + """
SELECT n.emp_id, n.depot_code, o.start_date AS old_start, o.end_date AS old_end,
       n.start_date AS new_start, n.end_date AS new_end
FROM new n JOIN old o ON o.emp_id IS NOT DISTINCT FROM n.emp_id AND o.depot_code IS NOT DISTINCT FROM n.depot_code
WHERE NOT (o.start_date IS NOT DISTINCT FROM n.start_date AND o.end_date IS NOT DISTINCT FROM n.end_date)
"""


PRODUCT_PRICE_PERIODS_SQL = """
SELECT row_number() OVER (ORDER BY PRODUCT NULLS FIRST, PRICE NULLS FIRST) AS SRG_KEY, PRODUCT, PRICE,
       min(checked_at) AS START_DATE, max(checked_at) AS END_DATE
FROM (SELECT product_code AS PRODUCT, CAST(CAST(list_price AS VARCHAR) AS DECIMAL(10,2)) AS PRICE, checked_at
      FROM price_checks)
GROUP BY PRODUCT, PRICE
"""
