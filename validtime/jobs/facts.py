"""Fact load jobs: shipments, depots, orders and line items, with the shared date dimension."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from validtime.jobs.common import (
    EARLIER_EXTRACTS_BEFORE, EARLY_ORDERS_BEFORE, EARLY_SHIPMENTS_BEFORE, before, column_map, map_source,
    new_catalog_store, new_store, read_table,
)
from validtime.operators.keys import assign_surrogate_keys as add_keys
from validtime.operators.mapping import list_column_maps, read_column_map
from validtime.operators.merge import new_fact_rows as unseen_rows
from validtime.plans.loads import DATE_DIMENSION, load_date_dimension, load_fact, load_table

SHIPMENT_FACT_COLUMNS = ["SHIP_ID", "DEPOT", "PRODUCT", "QTY", "UNIT_PRICE", "SHIPPED", "DELIVERED", "STATUS"]

# DuckDB form of the shipment_fact map.  Rounding goes through the decimal
# text of the double, as Spark's cast does (2.675 rounds to 2.68).
_SHIPMENT_FACT_ROWS = """
SELECT CAST(ship_id AS DECIMAL(18,0)) AS SHIP_ID, depot_code AS DEPOT, product_code AS PRODUCT,
       CAST(qty AS DECIMAL(10,0)) AS QTY,
       CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS UNIT_PRICE,
       shipped_at AS SHIPPED, delivered_at AS DELIVERED, status AS STATUS, extracted_at
FROM shipments"""
_FACT_ORDER = ", ".join(f"{c} NULLS FIRST" for c in SHIPMENT_FACT_COLUMNS)


def _shipment_fact(spark: SparkSession, data_dir: str):
    cmap = column_map(spark, data_dir, "shipment_fact")
    return cmap, map_source(spark, data_dir, cmap)


def fact_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the shipment fact (and its date dimension days) into an empty store."""
    cmap, shipments = _shipment_fact(spark, data_dir)
    store = new_store(spark, "shipment-fact")
    load_table(shipments, store, cmap)
    return store.read(cmap.target_table)


SHIPMENT_FACT_FIRST_LOAD_SQL = f"""
SELECT row_number() OVER (ORDER BY {_FACT_ORDER}) AS SRG_KEY, {", ".join(SHIPMENT_FACT_COLUMNS)}
FROM ({_SHIPMENT_FACT_ROWS})
"""


def _shipment_reload_sql(null_safe: bool) -> str:
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    match = " AND ".join(f"s.{c} {eq} r.{c}" for c in SHIPMENT_FACT_COLUMNS)
    cols = ", ".join(SHIPMENT_FACT_COLUMNS)
    return f"""
WITH m AS ({_SHIPMENT_FACT_ROWS}),
first_load AS (
  SELECT row_number() OVER (ORDER BY {_FACT_ORDER}) AS SRG_KEY, {cols}
  FROM m WHERE extracted_at < TIMESTAMP '{EARLIER_EXTRACTS_BEFORE}'),
added AS (SELECT {cols} FROM m r WHERE NOT EXISTS (SELECT 1 FROM first_load s WHERE {match}))
SELECT * FROM first_load
UNION ALL
SELECT (SELECT count(*) FROM first_load) + row_number() OVER (ORDER BY {_FACT_ORDER}), * FROM added
"""


def _shipments_reloaded(spark: SparkSession, data_dir: str, null_safe: bool, purpose: str):
    cmap, shipments = _shipment_fact(spark, data_dir)
    store = new_store(spark, purpose)
    load_table(before(shipments, "extracted_at", EARLIER_EXTRACTS_BEFORE), store, cmap)
    load_table(shipments, store, cmap, null_safe=null_safe)
    return cmap, store


def fact_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the shipment fact from the whole source after a first load of earlier extracts."""
    cmap, store = _shipments_reloaded(spark, data_dir, True, "shipment-reload")
    return store.read(cmap.target_table)


SHIPMENT_FACT_RELOAD_SQL = _shipment_reload_sql(True)


def fact_reload_plain_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same reload with plain equality: rows holding a NULL are inserted again."""
    cmap, store = _shipments_reloaded(spark, data_dir, False, "shipment-reload-eq")
    return store.read(cmap.target_table)


SHIPMENT_FACT_RELOAD_PLAIN_EQUALITY_SQL = _shipment_reload_sql(False)


def new_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment rows (id, status, delivery) equal to no row of the earlier extracts, all copies kept."""
    shipments = read_table(spark, data_dir, "shipments")
    cols = ["ship_id", "status", "delivered_at"]
    stored = before(shipments, "extracted_at", EARLIER_EXTRACTS_BEFORE).select(*cols)
    return unseen_rows(shipments.select(*cols), stored)


NEW_SHIPMENT_ROWS_SQL = f"""
SELECT ship_id, status, delivered_at FROM shipments r WHERE NOT EXISTS (
  SELECT 1 FROM shipments s WHERE s.extracted_at < TIMESTAMP '{EARLIER_EXTRACTS_BEFORE}'
    AND s.ship_id IS NOT DISTINCT FROM r.ship_id AND s.status IS NOT DISTINCT FROM r.status
    AND s.delivered_at IS NOT DISTINCT FROM r.delivered_at)
"""


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys 1..n over all price checks in ascending order of every column."""
    return add_keys(read_table(spark, data_dir, "price_checks"))


PRICE_CHECK_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY check_id NULLS FIRST, product_code NULLS FIRST, list_price NULLS FIRST,
                                   currency NULLS FIRST, source_system NULLS FIRST, checked_at NULLS FIRST) AS SRG_KEY,
       * FROM price_checks
"""

LINEITEM_COLUMNS = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice",
                    "l_discount", "l_tax", "l_returnflag", "l_linestatus", "l_shipdate"]


def lineitem_fact_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the line item fact, every column kept, with its ship-day date dimension."""
    store = new_store(spark, "lineitem-fact")
    load_fact(read_table(spark, data_dir, "lineitem"), store, "FACT_LINEITEM")
    return store.read("FACT_LINEITEM")


LINEITEM_FACT_SQL = f"""
SELECT row_number() OVER (ORDER BY {", ".join(c + " NULLS FIRST" for c in LINEITEM_COLUMNS)}) AS SRG_KEY, *
FROM lineitem
"""


def lineitem_fact_no_change_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the line item fact from the unchanged source: nothing is added."""
    lineitem = read_table(spark, data_dir, "lineitem")
    store = new_store(spark, "lineitem-reload")
    load_fact(lineitem, store, "FACT_LINEITEM")
    load_fact(lineitem, store, "FACT_LINEITEM")
    return store.read("FACT_LINEITEM")


def lineitem_fact_indexed_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the line items shipped early, then all of them twice, comparing with the fact's row index.

    The first reload makes the index, the second one only extends it.
    """
    lineitem = read_table(spark, data_dir, "lineitem")
    store = new_catalog_store(spark)
    for source in (before(lineitem, "l_shipdate", EARLY_SHIPMENTS_BEFORE), lineitem, lineitem):
        load_fact(source, store, "FACT_LINEITEM")
    return store.read("FACT_LINEITEM")


INDEXED_LINEITEM_FACT_SQL = f"""
SELECT row_number() OVER (ORDER BY coalesce(l_shipdate < '{EARLY_SHIPMENTS_BEFORE}', false) DESC,
                                   {", ".join(c + " NULLS FIRST" for c in LINEITEM_COLUMNS)}) AS SRG_KEY, *
FROM lineitem
"""


ORDERS_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"]


def orders_fact_early_then_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders fact loaded from early orders, then reloaded from all orders."""
    orders = read_table(spark, data_dir, "orders")
    store = new_store(spark, "orders-fact")
    load_fact(before(orders, "o_orderdate", EARLY_ORDERS_BEFORE), store, "FACT_ORDERS")
    load_fact(orders, store, "FACT_ORDERS")
    return store.read("FACT_ORDERS")


_ORDERS_ORDER = ", ".join(c + " NULLS FIRST" for c in ORDERS_COLUMNS)
ORDERS_FACT_EARLY_THEN_ALL_SQL = f"""
WITH first_load AS (
  SELECT row_number() OVER (ORDER BY {_ORDERS_ORDER}) AS SRG_KEY, * FROM orders
  WHERE o_orderdate < TIMESTAMP '{EARLY_ORDERS_BEFORE}'),
added AS (SELECT * FROM orders r WHERE NOT EXISTS (SELECT 1 FROM first_load s WHERE
  {" AND ".join(f"s.{c} IS NOT DISTINCT FROM r.{c}" for c in ORDERS_COLUMNS)}))
SELECT * FROM first_load
UNION ALL
SELECT (SELECT count(*) FROM first_load) + row_number() OVER (ORDER BY {_ORDERS_ORDER}), * FROM added
"""


def depot_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the depots lookup table as a fact (its only date is mostly NULL)."""
    cmap = column_map(spark, data_dir, "depot_fact")
    store = new_store(spark, "depot-fact")
    load_table(map_source(spark, data_dir, cmap), store, cmap)
    return store.read(cmap.target_table)


DEPOT_FACT_SQL = """
SELECT row_number() OVER (ORDER BY depot_code NULLS FIRST, city NULLS FIRST, region_code NULLS FIRST,
                                   closed_on NULLS FIRST) AS SRG_KEY,
       depot_code AS DEPOT, city AS CITY, region_code AS REGION, closed_on AS CLOSED
FROM depots
"""


def second_fact_shared_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shipment fact, then the depot fact; return the one date dimension they share."""
    maps = read_table(spark, data_dir, "column_maps")
    store = new_store(spark, "two-facts")
    for name in ("shipment_fact", "depot_fact"):
        cmap = read_column_map(maps, name)
        load_table(map_source(spark, data_dir, cmap), store, cmap)
    return store.read(DATE_DIMENSION)


def resume_fact_load_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun a first shipment fact load that stopped after its date dimension was written."""
    cmap, shipments = _shipment_fact(spark, data_dir)
    store = new_store(spark, "resume-fact")
    load_date_dimension(shipments, store, ["shipped_at", "delivered_at"])
    before_rerun = store.read(DATE_DIMENSION).count()
    load_table(shipments, store, cmap)
    if store.read(DATE_DIMENSION).count() != before_rerun:
        raise RuntimeError("rerunning the fact load changed the date dimension")
    return store.read(cmap.target_table)


def rejected_load_leaves_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fact load whose notes do not fit fails as a whole; report the store's tables afterwards."""
    cmap = column_map(spark, data_dir, "shipment_notes")
    shipments = map_source(spark, data_dir, cmap)
    store = new_store(spark, "rejected")
    load_date_dimension(shipments, store, ["shipped_at", "delivered_at"])
    try:
        load_table(shipments, store, cmap)
    except Exception as err:
        message = str(err)
        if not any(s.target in message for s in cmap.specs):
            raise
    else:
        raise RuntimeError(f"the load of {cmap.name} was expected to be rejected")
    return store.row_counts()


def load_table_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the entry point for several maps, twice for some, and report the store's tables."""
    maps = read_table(spark, data_dir, "column_maps")
    store = new_store(spark, "entry")
    for name in ("staff_depot", "shipment_fact", "depot_fact", "staff_depot", "shipment_fact"):
        cmap = read_column_map(maps, name)
        load_table(map_source(spark, data_dir, cmap), store, cmap)
    return store.row_counts()


#: Spark's error condition for the checks that conversions make with raise_error.
VALUE_DOES_NOT_FIT = "USER_RAISED_EXCEPTION"


def run_all_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly run: load every map into one store independently; report loaded and failed maps."""
    maps = read_table(spark, data_dir, "column_maps")
    store = new_store(spark, "nightly")
    parts = []
    for name in list_column_maps(maps):
        cmap = read_column_map(maps, name)
        try:
            load_table(map_source(spark, data_dir, cmap), store, cmap)
        except PySparkException as err:
            if VALUE_DOES_NOT_FIT not in str(err):
                raise
            if store.exists(cmap.target_table):
                raise RuntimeError(f"failed map {name} left table {cmap.target_table} behind") from err
            parts.append(spark.range(1).select(
                F.lit(name).alias("map_name"), F.lit(cmap.target_table).alias("target_table"),
                F.lit("failed").alias("status"), F.lit(None).cast("bigint").alias("target_rows")))
            continue
        parts.append(store.read(cmap.target_table).agg(F.count(F.lit(1)).alias("target_rows")).select(
            F.lit(name).alias("map_name"), F.lit(cmap.target_table).alias("target_table"),
            F.lit("loaded").alias("status"), F.col("target_rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def atomic_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shipment fact and report, per fact date column, days missing from the dimension.

    The days are appended before the fact rows, so a reader that sees a
    fact row always finds its day; every count here is zero.
    """
    cmap, shipments = _shipment_fact(spark, data_dir)
    store = new_store(spark, "atomic")
    load_table(before(shipments, "extracted_at", EARLIER_EXTRACTS_BEFORE), store, cmap)
    load_table(shipments, store, cmap)
    fact = store.read(cmap.target_table)
    dim = store.read(DATE_DIMENSION).select("FULL_DATE_ARABIC")
    parts = []
    for c in ("SHIPPED", "DELIVERED"):
        days = fact.select(F.date_format(c, "dd/MM/yyyy").alias("FULL_DATE_ARABIC")).where(
            F.col("FULL_DATE_ARABIC").isNotNull()).distinct()
        missing = days.join(dim, "FULL_DATE_ARABIC", "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("missing_days")).select(
            F.lit(c).alias("fact_column"), F.col("missing_days").cast("bigint"),
            F.lit(cmap.target_table).alias("fact_table")))
    return parts[0].unionByName(parts[1])
