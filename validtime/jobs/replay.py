"""Backfill jobs: replay every monthly extract in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from validtime.jobs.common import column_map, map_source, new_store, read_table
from validtime.plans.loads import DATE_DIMENSION
from validtime.plans.replay import replay_date_dimension, replay_dimension_extracts, replay_fact_extracts


def replay_monthly_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the shipment fact: a first load, then one reload per monthly extract."""
    cmap = column_map(spark, data_dir, "shipment_fact")
    store = new_store(spark, "replay-fact")
    replay_fact_extracts(map_source(spark, data_dir, cmap), store, cmap.target_table, cmap.specs, "extracted_at")
    return store.read(cmap.target_table)


def dimension_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staff depot dimension's version history, one reload per extract."""
    cmap = column_map(spark, data_dir, "staff_depot")
    store = new_store(spark, "replay-dim")
    replay_dimension_extracts(map_source(spark, data_dir, cmap), store, cmap.target_table, cmap.specs,
                              "extracted_at")
    return store.read(cmap.target_table)


def date_dimension_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipment date dimension by replaying each monthly extract."""
    store = new_store(spark, "replay-dates")
    replay_date_dimension(read_table(spark, data_dir, "shipments"), store, ["shipped_at", "delivered_at"],
                          "extracted_at")
    return store.read(DATE_DIMENSION)


# DuckDB forms: each distinct mapped row (or period, or day) is keyed by the
# first extract that holds it, then by its columns.
_FACT_COLS = ["SHIP_ID", "DEPOT", "PRODUCT", "QTY", "UNIT_PRICE", "SHIPPED", "DELIVERED", "STATUS"]
_FACT_ORDER = ", ".join(f"{c} NULLS FIRST" for c in _FACT_COLS)
_FACT_PART = ", ".join(_FACT_COLS)

SHIPMENT_FACT_REPLAY_SQL = f"""
WITH m AS (
  SELECT CAST(ship_id AS DECIMAL(18,0)) AS SHIP_ID, depot_code AS DEPOT, product_code AS PRODUCT,
         CAST(qty AS DECIMAL(10,0)) AS QTY, CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS UNIT_PRICE,
         shipped_at AS SHIPPED, delivered_at AS DELIVERED, status AS STATUS, extracted_at
  FROM shipments),
f AS (SELECT *, min(extracted_at) OVER (PARTITION BY {_FACT_PART}) AS first_extract FROM m)
SELECT row_number() OVER (ORDER BY first_extract, {_FACT_ORDER}) AS SRG_KEY, {_FACT_PART}
FROM f WHERE extracted_at = first_extract
"""

STAFF_DEPOT_HISTORY_REPLAY_SQL = """
WITH x AS (SELECT DISTINCT extracted_at AS e FROM staff_observations),
p AS (
  SELECT x.e, CAST(s.emp_id AS DECIMAL(12,0)) AS EMPLOYEE_ID, s.depot_code AS DEPOT,
         min(s.seen_at) AS START_DATE, max(s.seen_at) AS END_DATE
  FROM x JOIN staff_observations s ON s.extracted_at <= x.e GROUP BY 1, 2, 3),
v AS (SELECT EMPLOYEE_ID, DEPOT, START_DATE, END_DATE, min(e) AS first_extract FROM p GROUP BY 1, 2, 3, 4)
SELECT row_number() OVER (ORDER BY first_extract, EMPLOYEE_ID NULLS FIRST, DEPOT NULLS FIRST,
                                   START_DATE NULLS FIRST, END_DATE NULLS FIRST) AS SRG_KEY,
       EMPLOYEE_ID, DEPOT, START_DATE, END_DATE
FROM v
"""

SHIPMENT_DATE_DIMENSION_REPLAY_SQL = """
WITH d AS (
  SELECT CAST(shipped_at AS DATE) AS d, extracted_at FROM shipments
  UNION ALL SELECT CAST(delivered_at AS DATE), extracted_at FROM shipments),
f AS (SELECT d, min(extracted_at) AS first_extract FROM d WHERE d IS NOT NULL GROUP BY d)
SELECT row_number() OVER (ORDER BY first_extract, d) AS SRG_KEY,
  strftime(d, '%d/%m/%Y') AS FULL_DATE_ARABIC, upper(strftime(d, '%a')) AS DAY_SHORT,
  strftime(d, '%m') AS MONTH_NUM, rpad(upper(strftime(d, '%B')), 9, ' ') AS MONTH_NAME,
  upper(strftime(d, '%b')) AS MONTH_SHORT, strftime(d, '%Y') AS YEAR,
  CAST(dayofweek(d) + 1 AS VARCHAR) AS DAY_OF_WEEK
FROM f
"""
