"""Physical plans: built-in expressions only, equi joins, pruned scans, partial aggregation."""

from __future__ import annotations

from validtime.jobs.common import EARLIER_EXTRACTS_BEFORE, before, column_map, map_source, read_table
from validtime.operators.calendar import distinct_dates
from validtime.operators.mapping import apply_column_mapping
from validtime.operators.merge import anti_join
from validtime.operators.periods import valid_time_periods
from warehouse_rows import plan_text

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def test_reload_anti_join_is_an_equi_join_on_mapped_columns(spark, small_dir):
    cmap = column_map(spark, small_dir, "shipment_fact")
    source = apply_column_mapping(map_source(spark, small_dir, cmap), cmap.specs)
    stored = apply_column_mapping(before(map_source(spark, small_dir, cmap), "extracted_at",
                                         EARLIER_EXTRACTS_BEFORE), cmap.specs)
    plan = plan_text(anti_join(source, stored, [s.target for s in cmap.specs]))
    assert "LeftAnti" in plan
    assert not any(word in plan for word in FORBIDDEN)
    assert "note" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_periods_aggregate_partially_before_the_shuffle(spark, small_dir):
    staff = read_table(spark, small_dir, "staff_observations")
    plan = plan_text(valid_time_periods(staff, ["emp_id", "depot_code"], "seen_at"))
    assert "partial_min" in plan and "partial_max" in plan
    assert "ReadSchema: struct<emp_id:bigint,depot_code:string,seen_at:timestamp_ntz>" in plan


def test_days_are_found_with_a_pruned_scan(spark, small_dir):
    shipments = read_table(spark, small_dir, "shipments")
    plan = plan_text(distinct_dates(shipments, ["shipped_at", "delivered_at"]))
    assert "ReadSchema: struct<shipped_at:timestamp_ntz,delivered_at:timestamp_ntz>" in plan
    assert not any(word in plan for word in FORBIDDEN)
