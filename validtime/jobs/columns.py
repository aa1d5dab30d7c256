"""Column jobs: scan, choose, rename, convert and profile source columns; export and append tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from validtime.jobs.common import EARLIER_EXTRACTS_BEFORE, column_map, map_source, new_store, read_table
from validtime.operators import mapping, profile
from validtime.operators.fitting import needed_sizes
from validtime.operators.growing_profile import profiles_by_extract, record_extracts
from validtime.operators.mapping import ColumnSpec
from validtime.plans.loads import drift, load_table
from validtime.sources.csv import export_csv, read_csv_export
from validtime.sources.store import TableStore, scan_table as scan
from validtime.session import scratch_path


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the shipments source, in declared order."""
    return scan(spark, f"{data_dir.rstrip('/')}/shipments.parquet")


SHIPMENTS_SQL = "SELECT * FROM shipments"


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment status, id and ship time, kept in source order."""
    return mapping.select_columns(read_table(spark, data_dir, "shipments"), ["status", "ship_id", "shipped_at"])


SHIPMENT_STATUS_COLUMNS_SQL = "SELECT ship_id, shipped_at, status FROM shipments"


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depots with the code and closing date renamed."""
    return mapping.rename_columns(read_table(spark, data_dir, "depots"), {"DEPOT_CODE": "DEPOT", "closed_on": "CLOSED"})


RENAMED_DEPOTS_SQL = """
SELECT depot_code AS DEPOT, depot_name, city, region_code, opened_on, closed_on AS CLOSED FROM depots
"""


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff sighting id as text and monthly pay as a whole NUMBER(22)."""
    specs = [ColumnSpec("obs_id", None, "VARCHAR2", "22"), ColumnSpec("emp_id"),
             ColumnSpec("monthly_pay", None, "NUMBER", "22")]
    return mapping.cast_columns(read_table(spark, data_dir, "staff_observations"), specs)


STAFF_CAST_SQL = """
SELECT CAST(obs_id AS VARCHAR) AS obs_id, emp_id,
       CAST(CAST(monthly_pay AS VARCHAR) AS DECIMAL(22,0)) AS monthly_pay
FROM staff_observations
"""


def resize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price checks with the price as NUMBER(8,2) and the currency as VARCHAR2(4)."""
    specs = [ColumnSpec("product_code"), ColumnSpec("list_price", None, "NUMBER", "8,2"),
             ColumnSpec("currency", None, "VARCHAR2", "4")]
    return mapping.resize_columns(read_table(spark, data_dir, "price_checks"), specs)


PRICE_RESIZE_SQL = """
SELECT product_code, CAST(CAST(list_price AS VARCHAR) AS DECIMAL(8,2)) AS list_price, currency
FROM price_checks
"""


def apply_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the product_price map would store from price checks."""
    cmap = column_map(spark, data_dir, "product_price")
    return mapping.apply_column_mapping(map_source(spark, data_dir, cmap), cmap.specs)


PRODUCT_PRICE_ROWS_SQL = """
SELECT product_code AS PRODUCT, CAST(CAST(list_price AS VARCHAR) AS DECIMAL(10,2)) AS PRICE,
       checked_at AS CHECKED
FROM price_checks
"""


def mapping_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipments value that would not fit the shipment_notes map, by waybill."""
    cmap = column_map(spark, data_dir, "shipment_notes")
    return mapping.mapping_violations(map_source(spark, data_dir, cmap), cmap.specs, ["waybill"])


SHIPMENT_NOTE_VIOLATIONS_SQL = """
SELECT waybill, 'waybill' AS source_column, 'too_long' AS reason FROM shipments WHERE length(waybill) > 16
UNION ALL
SELECT waybill, 'note', 'too_long' FROM shipments WHERE length(note) > 60
UNION ALL
SELECT waybill, 'weight_kg', 'too_large' FROM shipments
WHERE abs(CAST(CAST(weight_kg AS VARCHAR) AS DECIMAL(38,0))) >= 10000
"""


def schema_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the stored shipment fact and a changed shipment_fact map.

    The requested map resizes STATUS to 20, drops QTY and adds customer_ref
    as CUSTOMER; each differing column is reported with both type labels.
    """
    cmap = column_map(spark, data_dir, "shipment_fact")
    shipments = map_source(spark, data_dir, cmap)
    store = new_store(spark, "drift")
    load_table(shipments, store, cmap)
    requested = []
    for s in cmap.specs:
        if s.target.upper() == "QTY":
            continue
        requested.append(ColumnSpec(s.source, s.name, s.type, "20") if s.target.upper() == "STATUS" else s)
    requested.append(ColumnSpec("customer_ref", "CUSTOMER"))
    diff = drift(store.read(cmap.target_table).schema, mapping.mapped_schema(shipments, requested))
    return spark.createDataFrame(diff, "column string, stored_type string, requested_type string")


def column_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared type and size of every source column from the data dictionary."""
    return profile.column_details(read_table(spark, data_dir, "src_columns"))


SOURCE_COLUMN_DETAILS_SQL = """
SELECT table_name, column_id, column_name AS COLUMN_NAME, data_type AS DATA_TYPE, data_length AS DATA_LENGTH,
       CASE WHEN data_type = 'DATE' THEN data_type ELSE data_type || '(' || data_length || ')' END AS TYPE_LENGTH
FROM src_columns
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and longest measured value of each staff sighting column."""
    return profile.profile_columns(read_table(spark, data_dir, "staff_observations"))


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts and approximate distinct counts of each shipments column."""
    return profile.approx_profile_columns(read_table(spark, data_dir, "shipments"))


SHIPMENTS_COLUMNS = ["ship_id", "waybill", "depot_code", "customer_ref", "product_code", "qty", "unit_price",
                     "weight_kg", "shipped_at", "delivered_at", "status", "note", "extracted_at"]


def export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all shipments as CSV and read the files back, every field as text."""
    path = scratch_path(spark, "export-shipments")
    export_csv(read_table(spark, data_dir, "shipments"), path)
    return read_csv_export(spark, path, SHIPMENTS_COLUMNS)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy staff sightings into a new table in two appends, split at an extract time."""
    staff = read_table(spark, data_dir, "staff_observations")
    store: TableStore = new_store(spark, "append")
    store.append(staff.filter(F.col("extracted_at") < EARLIER_EXTRACTS_BEFORE), "STAFF_COPY")
    store.append(staff.filter(F.col("extracted_at") >= EARLIER_EXTRACTS_BEFORE), "STAFF_COPY")
    return store.read("STAFF_COPY")


STAFF_COPY_SQL = "SELECT * FROM staff_observations WHERE extracted_at IS NOT NULL"


def column_profile_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """How did the profile of the shipments' columns grow from extract to extract?

    The profile is brought up to date twice, as two deliveries arrive; the
    second reads only the new extracts and the stored summaries.
    """
    shipments = read_table(spark, data_dir, "shipments")
    store = new_store(spark, "column-profile")
    later = F.col("extracted_at") >= EARLIER_EXTRACTS_BEFORE
    for delivery in (shipments.filter(~later), shipments.filter(later)):
        record_extracts(delivery, "extracted_at", store, "SHIPMENT_PROFILE")
    return profiles_by_extract(store.read("SHIPMENT_PROFILE")).withColumnRenamed("extract", "extracted_at")


#: The exact profile; the job's distinct counts are estimates of these.
_EXACT_PROFILES = " UNION ALL ".join(
    f"""SELECT e.extracted_at, {i} AS position, '{c}' AS column_name, count(*) AS row_count, count(*) - count(s.{c}) AS null_count,
               {f'max(length(s.{c}))' if text else 'NULL'} AS max_length, count(DISTINCT s.{c}) AS exact_distinct
        FROM extracts e JOIN shipments s ON s.extracted_at <= e.extracted_at GROUP BY e.extracted_at"""
    for i, (c, text) in enumerate([
        ("ship_id", False), ("waybill", True), ("depot_code", True), ("customer_ref", True), ("product_code", True), ("qty", False),
        ("unit_price", False), ("weight_kg", False), ("shipped_at", False), ("delivered_at", False), ("status", True), ("note", True),
        ("extracted_at", False)], 1))
SHIPMENT_PROFILES_SQL = f"WITH extracts AS (SELECT DISTINCT extracted_at FROM shipments) {_EXACT_PROFILES}"


def fit_column_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sizes would let every map load its whole source, and which of the stated ones fail?"""
    maps = read_table(spark, data_dir, "column_maps")
    specs: dict[str, dict[tuple[str, int], ColumnSpec]] = {}
    for row in maps.distinct().orderBy("map_name", "position").collect():  # one row per chosen column
        specs.setdefault(row["source_table"], {})[row["map_name"], row["position"]] = ColumnSpec(
            row["source_column"], row["target_name"], row["target_type"], row["target_size"])
    return reduce(DataFrame.unionByName, [needed_sizes(read_table(spark, data_dir, table), of_table)
                                          for table, of_table in specs.items()])
