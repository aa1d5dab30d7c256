"""Pages of a table kept in sorted order."""

from __future__ import annotations

from pyspark.sql import functions as F

from validtime.operators.pages import SortedTable, sorted_table
from validtime.session import session_option
from warehouse_rows import plan_text


def test_every_page_holds_its_rows(spark):
    rows = spark.range(1_003).select(F.floor(F.col("id") * 7 % 1_003 / 2).alias("n"), F.lit("x").alias("text"))
    with session_option(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        table = sorted_table(rows.repartition(6), [("n", False)])
    assert table.row_count == 1_003 and len(table.ranges) > 1
    expected = sorted((r["n"] for r in rows.collect()), reverse=True)
    found = []
    for page in range(6):
        part = table.page(page, 200).orderBy("row_in_page").collect()
        assert [r["row_in_page"] for r in part] == list(range(1, len(part) + 1))
        found += [r["n"] for r in part]
    assert found == expected
    assert table.page(6, 200).count() == 0
    assert sorted_table(rows.limit(0)).page().count() == 0


def test_a_deep_page_reads_only_its_own_rows(spark):
    table = SortedTable(spark.range(0), ((0, 50), (2, 30), (3, 100)))
    begin = [number << 33 for number in range(4)]
    assert table.spans(45, 10) == [(begin[0] + 45, begin[0] + 50), (begin[2], begin[2] + 5)]
    assert table.spans(90, 10) == [(begin[3] + 10, begin[3] + 20)]
    assert table.spans(180, 10) == []
    plan = plan_text(sorted_table(spark.range(100)).page(3, 10))
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(__vt_rid" in plan
