"""Search, sort and page a table as a browse grid does."""

from __future__ import annotations

from validtime.operators.browse import page_rows, search_rows, search_terms, sort_rows

SCHEMA = "id int, name string, depot string"
ROWS = [(1, "Ana Cross-Dock Senior", "DP-0008"), (2, "bob", " dp-0008 "), (3, None, "DP-0001"),
        (4, "Senior agent", None), (5, "cross-docking SENIOR lead", "DP-0002"), (5, "cross-docking SENIOR lead", "DP-0002")]


def test_terms():
    assert search_terms('"cross-dock" SENIOR') == ["cross-dock", "senior"]
    assert search_terms("  ") == []
    assert search_terms('"unclosed phrase') == ['"unclosed', "phrase"]


def test_every_term_in_some_string_column(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(r["id"] for r in search_rows(df, '"cross-dock" SENIOR').collect())
    assert got == [1, 5, 5]
    assert sorted(r["id"] for r in search_rows(df, "dp-0008").collect()) == [1, 2]
    assert search_rows(df, "").count() == 6
    assert search_rows(df, "3").count() == 0


def test_sort_numbers_every_row(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = [tuple(r) for r in sort_rows(df, [("name", False)]).orderBy("sort_position").collect()]
    assert [r[1] for r in got] == [5, 5, 2, 4, 1, 3]
    assert [r[0] for r in got] == [1, 2, 3, 4, 5, 6]


def test_page_and_count(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    page = page_rows(df, page=1, size=2, by=[("id", False)])
    got = [tuple(r) for r in page.orderBy("row_in_page").collect()]
    assert [(r[0], r[1], r[-1]) for r in got] == [(1, 4, 6), (2, 3, 6)]
    last = page_rows(df, page=2, size=4, search="senior")
    assert last.count() == 0
