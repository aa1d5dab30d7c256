"""validtime: load a time-aware warehouse from point-in-time source tables, on Spark.

Sources are read as DataFrames; column maps choose, rename, retype and
resize columns; observations collapse into valid-time periods; fact tables,
valid-time dimensions and a shared date dimension are loaded with dense
surrogate keys, and reloads only ever append.
"""

from validtime.functions.dates import date_attributes
from validtime.operators.calendar import distinct_dates
from validtime.operators.keys import assign_surrogate_keys
from validtime.operators.mapping import ColumnMap, ColumnSpec, apply_column_mapping, read_column_map
from validtime.operators.periods import valid_time_periods
from validtime.plans.loads import load_dimension, load_fact, load_table
from validtime.sources.store import TableStore

__all__ = [
    "ColumnMap", "ColumnSpec", "TableStore", "apply_column_mapping", "assign_surrogate_keys",
    "date_attributes", "distinct_dates", "load_dimension", "load_fact", "load_table",
    "read_column_map", "valid_time_periods",
]
