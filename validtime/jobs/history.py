"""Jobs that relate loaded tables over time: versions at a fact's time, stays, headcounts, monthly sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from validtime.jobs.calendar import SHIPMENT_DATE_DIMENSION_RELOAD_SQL
from validtime.jobs.common import (
    EARLIER_EXTRACTS_BEFORE, before, column_map, map_source, new_catalog_store, new_store, read_table,
)
from validtime.jobs.facts import SHIPMENT_FACT_FIRST_LOAD_SQL, SHIPMENT_FACT_RELOAD_SQL, fact_first_load, fact_reload
from validtime.jobs.periods import (
    STAFF_DEPOT_PERIODS_SQL, STAFF_DEPOT_RELOAD_SQL, STAFF_GRADE_PERIODS_SQL, dimension_first_load, dimension_reload,
    staff_grade_dimension,
)
from validtime.operators.headcount import members_by_month
from validtime.operators.lookup import overlapping_versions, with_date_keys, with_version_key
from validtime.operators.periods import latest_versions
from validtime.operators.stays import uninterrupted_stays
from validtime.plans.loads import DATE_DIMENSION, load_dimension, load_table


def fact_with_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which product price version was valid when each shipment left?  Every fact row with that version's key."""
    cmap = column_map(spark, data_dir, "product_price")
    checks = map_source(spark, data_dir, cmap)
    store = new_store(spark, "price-versions")
    for source in (before(checks, "checked_at", EARLIER_EXTRACTS_BEFORE), checks):
        load_dimension(source, store, cmap.target_table, cmap.specs)
    return with_version_key(fact_first_load(spark, data_dir), store.read(cmap.target_table),
                            {"PRODUCT": "PRODUCT"}, "SHIPPED", "PRICE_KEY")


_PRICE_CHECKS = """
SELECT product_code AS PRODUCT, CAST(CAST(list_price AS VARCHAR) AS DECIMAL(10,2)) AS PRICE, checked_at FROM price_checks"""
FACT_WITH_PRICE_KEYS_SQL = f"""
WITH fact AS ({SHIPMENT_FACT_FIRST_LOAD_SQL}), checks AS ({_PRICE_CHECKS}),
first_load AS (
  SELECT row_number() OVER (ORDER BY PRODUCT NULLS FIRST, PRICE NULLS FIRST) AS SRG_KEY, PRODUCT, PRICE,
         min(checked_at) AS START_DATE, max(checked_at) AS END_DATE
  FROM checks WHERE checked_at < TIMESTAMP '{EARLIER_EXTRACTS_BEFORE}' GROUP BY PRODUCT, PRICE),
added AS (
  SELECT PRODUCT, PRICE, min(checked_at) AS START_DATE, max(checked_at) AS END_DATE FROM checks GROUP BY PRODUCT, PRICE
  EXCEPT SELECT PRODUCT, PRICE, START_DATE, END_DATE FROM first_load),
prices AS (
  SELECT * FROM first_load UNION ALL
  SELECT (SELECT count(*) FROM first_load) + row_number() OVER (ORDER BY PRODUCT NULLS FIRST, PRICE NULLS FIRST), * FROM added),
valid AS (
  SELECT f.SRG_KEY, max(p.SRG_KEY) AS PRICE_KEY FROM fact f
  JOIN prices p ON p.PRODUCT = f.PRODUCT AND f.SHIPPED BETWEEN p.START_DATE AND p.END_DATE GROUP BY f.SRG_KEY)
SELECT fact.*, valid.PRICE_KEY FROM fact LEFT JOIN valid USING (SRG_KEY)
"""


def staff_depot_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which depots did each employee stay without interruption, and in which order?"""
    staff = read_table(spark, data_dir, "staff_observations").filter("seen_at IS NOT NULL AND depot_code IS NOT NULL")
    # A row that was sent again repeats its id; codes differ in case and outer spaces.
    sightings = staff.select("obs_id", "emp_id", "seen_at", F.upper(F.trim("depot_code")).alias("depot_code")).distinct()
    return uninterrupted_stays(sightings, "emp_id", "depot_code", "seen_at", "obs_id")


STAFF_DEPOT_STAYS_SQL = """
WITH sightings AS (
  SELECT DISTINCT obs_id, emp_id, seen_at, upper(trim(depot_code, ' ')) AS depot_code FROM staff_observations
  WHERE seen_at IS NOT NULL AND depot_code IS NOT NULL),
marked AS (
  SELECT *, lag(depot_code) OVER (PARTITION BY emp_id ORDER BY seen_at, obs_id) IS DISTINCT FROM depot_code AS begins
  FROM sightings),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY emp_id ORDER BY seen_at, obs_id) AS stay_no FROM marked)
SELECT emp_id, CAST(stay_no AS BIGINT) AS stay_no, depot_code, min(seen_at) AS start_date, max(seen_at) AS end_date,
       count(*) AS sightings
FROM numbered GROUP BY emp_id, stay_no, depot_code
"""


def depot_headcount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many employees did each depot have in each month, by the reloaded staff depot dimension?"""
    return members_by_month(dimension_reload(spark, data_dir), "EMPLOYEE_ID", "DEPOT", "EMPLOYEES")


DEPOT_HEADCOUNT_SQL = f"""
WITH dim AS ({STAFF_DEPOT_RELOAD_SQL}),
months AS (
  SELECT EMPLOYEE_ID, DEPOT, unnest(range(date_trunc('month', START_DATE)::TIMESTAMP,
                                          END_DATE + INTERVAL 1 MICROSECOND, INTERVAL 1 MONTH)) AS month
  FROM dim WHERE START_DATE IS NOT NULL)
SELECT strftime(month, '%Y') AS YEAR, strftime(month, '%m') AS MONTH_NUM, DEPOT, count(DISTINCT EMPLOYEE_ID) AS EMPLOYEES
FROM months GROUP BY ALL
"""


def staff_depot_grade_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which depot and in which grade was each employee during the same period?"""
    return overlapping_versions(
        dimension_first_load(spark, data_dir), staff_grade_dimension(spark, data_dir), "EMPLOYEE_ID",
        {"SRG_KEY": "DEPOT_KEY", "EMPLOYEE_ID": "EMPLOYEE_ID", "DEPOT": "DEPOT"},
        {"SRG_KEY": "GRADE_KEY", "GRADE": "GRADE", "TITLE": "TITLE"}).select(
            "DEPOT_KEY", "GRADE_KEY", "EMPLOYEE_ID", "DEPOT", "GRADE", "TITLE", "START_DATE", "END_DATE")


STAFF_DEPOT_GRADE_PERIODS_SQL = f"""
SELECT d.SRG_KEY AS DEPOT_KEY, g.SRG_KEY AS GRADE_KEY, d.EMPLOYEE_ID, d.DEPOT, g.GRADE, g.TITLE,
       greatest(d.START_DATE, g.START_DATE) AS START_DATE, least(d.END_DATE, g.END_DATE) AS END_DATE
FROM ({STAFF_DEPOT_PERIODS_SQL}) d JOIN ({STAFF_GRADE_PERIODS_SQL}) g
  ON d.EMPLOYEE_ID = g.EMPLOYEE_ID AND d.START_DATE <= g.END_DATE AND g.START_DATE <= d.END_DATE
"""


def monthly_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was shipped each month from each region in each product category, every shipment counted once?

    An edited shipment has several fact rows; the one with the greatest key is
    its latest state.
    """
    latest = latest_versions(fact_reload(spark, data_dir), ["SHIP_ID"])
    depots = read_table(spark, data_dir, "depots").select(F.col("depot_code").alias("__depot"), F.col("region_code").alias("REGION"))
    products = read_table(spark, data_dir, "products").select(F.col("product_code").alias("PRODUCT"), F.col("category").alias("CATEGORY"))
    sales = latest.filter(F.coalesce(F.upper("STATUS") != "CANCELLED", F.lit(True)))
    sums = sales.groupBy(F.trunc("SHIPPED", "month").alias("month"), F.upper(F.trim("DEPOT")).alias("__depot"), "PRODUCT").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("QTY") * F.col("UNIT_PRICE")).cast("decimal(31,2)")).alias("revenue"))
    return (sums.join(depots, "__depot", "left").join(products, "PRODUCT", "left")
                .groupBy(F.date_format("month", "yyyy").alias("YEAR"), F.date_format("month", "MM").alias("MONTH_NUM"), "REGION", "CATEGORY")
                .agg(F.sum("n").cast("bigint").alias("SHIPMENTS"), F.sum("revenue").cast("decimal(31,2)").alias("REVENUE")))


MONTHLY_SALES_SQL = f"""
WITH latest AS (
  SELECT * FROM ({SHIPMENT_FACT_RELOAD_SQL}) QUALIFY row_number() OVER (PARTITION BY SHIP_ID ORDER BY SRG_KEY DESC) = 1)
SELECT strftime(SHIPPED, '%Y') AS YEAR, strftime(SHIPPED, '%m') AS MONTH_NUM, d.region_code AS REGION, p.category AS CATEGORY,
       count(*) AS SHIPMENTS, CAST(sum(QTY * UNIT_PRICE) AS DECIMAL(31,2)) AS REVENUE
FROM latest f LEFT JOIN depots d ON d.depot_code = upper(trim(f.DEPOT, ' ')) LEFT JOIN products p ON p.product_code = f.PRODUCT
WHERE upper(STATUS) IS DISTINCT FROM 'CANCELLED' GROUP BY ALL
"""


def catalog_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """On which days of the date dimension was each shipment sent and delivered?  Both tables are found by name.

    The fact is loaded and reloaded into a new catalog database.
    """
    store = new_catalog_store(spark)
    cmap = column_map(spark, data_dir, "shipment_fact")
    shipments = map_source(spark, data_dir, cmap)
    for source in (before(shipments, "extracted_at", EARLIER_EXTRACTS_BEFORE), shipments):
        load_table(source, store, cmap)
    fact = spark.table(f"{store.database}.{cmap.target_table}").select("SRG_KEY", "SHIP_ID", "SHIPPED", "DELIVERED", "STATUS")
    return with_date_keys(fact, spark.table(f"{store.database}.{DATE_DIMENSION}"),
                          {"SHIPPED": "SHIPPED_KEY", "DELIVERED": "DELIVERED_KEY"})


SHIPMENTS_WITH_DAY_KEYS_SQL = f"""
WITH fact AS ({SHIPMENT_FACT_RELOAD_SQL}), dates AS ({SHIPMENT_DATE_DIMENSION_RELOAD_SQL})
SELECT f.SRG_KEY, f.SHIP_ID, f.SHIPPED, f.DELIVERED, f.STATUS, s.SRG_KEY AS SHIPPED_KEY, d.SRG_KEY AS DELIVERED_KEY
FROM fact f LEFT JOIN dates s ON s.FULL_DATE_ARABIC = strftime(f.SHIPPED, '%d/%m/%Y')
            LEFT JOIN dates d ON d.FULL_DATE_ARABIC = strftime(f.DELIVERED, '%d/%m/%Y')
"""
