"""Date dimension jobs: calendar days and attributes of shipment, order and line item dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from validtime.functions.dates import date_attributes as attributes
from validtime.functions.dates import day_of_month as dom
from validtime.functions.dates import full_date_arabic
from validtime.functions.dates import truncate_to_day as to_day
from validtime.jobs.common import (
    EARLIER_EXTRACTS_BEFORE, EARLY_ORDERS_BEFORE, before, new_store, read_table,
)
from validtime.operators.calendar import distinct_dates as days_of
from validtime.operators.merge import new_dates as unseen_days
from validtime.plans.loads import DATE_DIMENSION, load_date_dimension
from validtime.sources.csv import export_csv, read_csv_export
from validtime.session import scratch_path

SHIPMENT_DATES = ["shipped_at", "delivered_at"]

# DuckDB forms of the date dimension's attributes of a day ``d``.
_DUCK_ATTRIBUTES = """
  strftime(d, '%d/%m/%Y') AS FULL_DATE_ARABIC, upper(strftime(d, '%a')) AS DAY_SHORT,
  strftime(d, '%m') AS MONTH_NUM, rpad(upper(strftime(d, '%B')), 9, ' ') AS MONTH_NAME,
  upper(strftime(d, '%b')) AS MONTH_SHORT, strftime(d, '%Y') AS YEAR,
  CAST(dayofweek(d) + 1 AS VARCHAR) AS DAY_OF_WEEK"""


def _duck_dimension(days_sql: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY d) AS SRG_KEY, {_DUCK_ATTRIBUTES}
FROM ({days_sql}) WHERE d IS NOT NULL"""


_SHIPMENT_DAYS_SQL = """
SELECT DISTINCT CAST(shipped_at AS DATE) AS d FROM shipments
UNION SELECT DISTINCT CAST(delivered_at AS DATE) FROM shipments"""


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calendar days of shipments' shipped and delivered times."""
    return days_of(read_table(spark, data_dir, "shipments"), SHIPMENT_DATES)


SHIPMENT_DAYS_SQL = """
SELECT d AS day FROM (""" + _SHIPMENT_DAYS_SQL + """) WHERE d IS NOT NULL"""


def new_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment days whose text an earlier date dimension (ship days of earlier extracts) lacks."""
    shipments = read_table(spark, data_dir, "shipments")
    early_days = days_of(before(shipments, "extracted_at", EARLIER_EXTRACTS_BEFORE), ["shipped_at"])
    dimension = early_days.select(full_date_arabic("day").alias("FULL_DATE_ARABIC"))
    return unseen_days(days_of(shipments, SHIPMENT_DATES), dimension)


NEW_SHIPMENT_DAYS_SQL = f"""
SELECT day FROM ({SHIPMENT_DAYS_SQL}) s
WHERE strftime(day, '%d/%m/%Y') NOT IN (
  SELECT strftime(CAST(shipped_at AS DATE), '%d/%m/%Y') FROM shipments
  WHERE extracted_at < TIMESTAMP '{EARLIER_EXTRACTS_BEFORE}' AND shipped_at IS NOT NULL)
"""


def date_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every shipment's ship time."""
    return attributes(read_table(spark, data_dir, "shipments"), "shipped_at", ["ship_id"])


SHIPMENT_DATE_ATTRIBUTES_SQL = """
SELECT ship_id, """ + _DUCK_ATTRIBUTES + """
FROM (SELECT ship_id, shipped_at AS d FROM shipments)
"""


def day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-digit day of the month of each shipment's delivery."""
    shipments = read_table(spark, data_dir, "shipments")
    return shipments.select("ship_id", dom("delivered_at").alias("day_of_month"))


DELIVERY_DAY_OF_MONTH_SQL = "SELECT ship_id, strftime(delivered_at, '%d') AS day_of_month FROM shipments"


def truncate_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar day of each staff sighting."""
    staff = read_table(spark, data_dir, "staff_observations")
    return staff.select("obs_id", to_day("seen_at").alias("seen_day"))


SIGHTING_DAY_SQL = "SELECT obs_id, CAST(seen_at AS DATE) AS seen_day FROM staff_observations"


def _shipment_date_dimension(spark: SparkSession, data_dir: str, purpose: str):
    store = new_store(spark, purpose)
    load_date_dimension(read_table(spark, data_dir, "shipments"), store, SHIPMENT_DATES)
    return store


def date_dimension_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared date dimension created from the days of shipments' date columns."""
    return _shipment_date_dimension(spark, data_dir, "date-dim").read(DATE_DIMENSION)


SHIPMENT_DATE_DIMENSION_SQL = _duck_dimension(_SHIPMENT_DAYS_SQL)


def date_dimension_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension of earlier extracts, extended with the days of all shipments."""
    shipments = read_table(spark, data_dir, "shipments")
    store = new_store(spark, "date-dim-reload")
    load_date_dimension(before(shipments, "extracted_at", EARLIER_EXTRACTS_BEFORE), store, SHIPMENT_DATES)
    load_date_dimension(shipments, store, SHIPMENT_DATES)
    return store.read(DATE_DIMENSION)


def _two_step_dimension(first_days: str, all_days: str) -> str:
    return f"""
WITH f AS (SELECT DISTINCT d FROM ({first_days}) WHERE d IS NOT NULL),
a AS (SELECT DISTINCT d FROM ({all_days}) WHERE d IS NOT NULL),
k AS (SELECT d, row_number() OVER (ORDER BY d) AS SRG_KEY FROM f
      UNION ALL
      SELECT d, (SELECT count(*) FROM f) + row_number() OVER (ORDER BY d) FROM a WHERE d NOT IN (SELECT d FROM f))
SELECT SRG_KEY, {_DUCK_ATTRIBUTES} FROM k"""


SHIPMENT_DATE_DIMENSION_RELOAD_SQL = _two_step_dimension(
    f"""SELECT CAST(shipped_at AS DATE) AS d FROM shipments WHERE extracted_at < TIMESTAMP '{EARLIER_EXTRACTS_BEFORE}'
        UNION SELECT CAST(delivered_at AS DATE) FROM shipments
        WHERE extracted_at < TIMESTAMP '{EARLIER_EXTRACTS_BEFORE}'""",
    _SHIPMENT_DAYS_SQL)


def lineitem_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of the line items' ship days."""
    store = new_store(spark, "lineitem-dates")
    load_date_dimension(read_table(spark, data_dir, "lineitem"), store, ["l_shipdate"])
    return store.read(DATE_DIMENSION)


LINEITEM_DATE_DIMENSION_SQL = _duck_dimension("SELECT DISTINCT CAST(l_shipdate AS DATE) AS d FROM lineitem")


def orders_date_dimension_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of order days, first from early orders, then extended from all."""
    orders = read_table(spark, data_dir, "orders")
    store = new_store(spark, "orders-dates")
    load_date_dimension(before(orders, "o_orderdate", EARLY_ORDERS_BEFORE), store, ["o_orderdate"])
    load_date_dimension(orders, store, ["o_orderdate"])
    return store.read(DATE_DIMENSION)


ORDERS_DATE_DIMENSION_RELOAD_SQL = _two_step_dimension(
    f"SELECT CAST(o_orderdate AS DATE) AS d FROM orders WHERE o_orderdate < TIMESTAMP '{EARLY_ORDERS_BEFORE}'",
    "SELECT CAST(o_orderdate AS DATE) AS d FROM orders")


DATE_DIMENSION_COLUMNS = ["SRG_KEY", "FULL_DATE_ARABIC", "DAY_SHORT", "MONTH_NUM", "MONTH_NAME",
                          "MONTH_SHORT", "YEAR", "DAY_OF_WEEK"]


def export_date_dimension_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the shipment date dimension as CSV and read the files back as text."""
    store = _shipment_date_dimension(spark, data_dir, "date-dim-csv")
    path = scratch_path(spark, "export-date-dimension")
    export_csv(store.read(DATE_DIMENSION), path)
    return read_csv_export(spark, path, DATE_DIMENSION_COLUMNS)


SHIPMENT_DATE_DIMENSION_CSV_SQL = f"""
SELECT CAST(SRG_KEY AS VARCHAR) AS SRG_KEY, FULL_DATE_ARABIC, DAY_SHORT, MONTH_NUM, MONTH_NAME,
       MONTH_SHORT, YEAR, DAY_OF_WEEK
FROM ({SHIPMENT_DATE_DIMENSION_SQL})
"""


def shipments_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped and delivered row counts for every day of the shipment date dimension.

    The fact and the dimension relate only by value: the day's
    ``dd/MM/yyyy`` text.  Both date columns are counted in one pass by
    stacking them; the per-day counts are a partial aggregation.
    """
    shipments = read_table(spark, data_dir, "shipments")
    store = _shipment_date_dimension(spark, data_dir, "shipments-per-day")
    stacked = shipments.select(F.explode(F.array(
        F.struct(F.lit(1).alias("shipped"), F.lit(0).alias("delivered"), F.to_date("shipped_at").alias("day")),
        F.struct(F.lit(0).alias("shipped"), F.lit(1).alias("delivered"), F.to_date("delivered_at").alias("day")),
    )).alias("s")).select("s.*").where(F.col("day").isNotNull())
    per_day = (stacked.groupBy("day").agg(F.sum("shipped").alias("shipped_rows"),
                                          F.sum("delivered").alias("delivered_rows"))
               .select(full_date_arabic("day").alias("FULL_DATE_ARABIC"), "shipped_rows", "delivered_rows"))
    dim = store.read(DATE_DIMENSION).select("SRG_KEY", "FULL_DATE_ARABIC")
    return (dim.join(per_day, "FULL_DATE_ARABIC", "left")
               .select("SRG_KEY", "FULL_DATE_ARABIC",
                       F.coalesce("shipped_rows", F.lit(0)).cast("bigint").alias("shipped_rows"),
                       F.coalesce("delivered_rows", F.lit(0)).cast("bigint").alias("delivered_rows")))


SHIPMENTS_PER_DAY_SQL = f"""
WITH dim AS ({SHIPMENT_DATE_DIMENSION_SQL})
SELECT SRG_KEY, FULL_DATE_ARABIC,
  (SELECT count(*) FROM shipments s WHERE strftime(s.shipped_at, '%d/%m/%Y') = dim.FULL_DATE_ARABIC) AS shipped_rows,
  (SELECT count(*) FROM shipments s WHERE strftime(s.delivered_at, '%d/%m/%Y') = dim.FULL_DATE_ARABIC) AS delivered_rows
FROM dim
"""


SHIPMENT_AND_DEPOT_DATE_DIMENSION_SQL = _two_step_dimension(
    _SHIPMENT_DAYS_SQL,
    f"{_SHIPMENT_DAYS_SQL} UNION SELECT CAST(closed_on AS DATE) AS day FROM depots WHERE closed_on IS NOT NULL")
