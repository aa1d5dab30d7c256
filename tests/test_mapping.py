"""Column maps: choosing, renaming, converting and sizing columns."""

from __future__ import annotations

from decimal import Decimal

import pytest

from validtime.operators.mapping import (
    ColumnSpec, apply_column_mapping, cast_columns, column_label, mapping_violations, parse_size,
    rename_columns, select_columns,
)


def test_parse_size():
    assert parse_size("12") == (12, 0)
    assert parse_size(" 10, 2 ") == (10, 2)
    assert parse_size(None) is None
    assert parse_size("") is None


def test_number_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (None,)], "x double")
    out = cast_columns(df, [ColumnSpec("x", "X", "NUMBER", "22")])
    assert out.schema["X"].dataType.simpleString() == "decimal(22,0)"
    assert [r[0] for r in out.collect()] == [Decimal(3), Decimal(-3), None]


def test_no_type_and_no_size_keeps_the_value(spark):
    df = spark.createDataFrame([(2.5,)], "x double")
    out = apply_column_mapping(df, [ColumnSpec("x")])
    assert out.schema["x"].dataType.simpleString() == "double"
    assert out.first()[0] == 2.5


def test_text_to_number(spark):
    df = spark.createDataFrame([("42",)], "s string")
    assert cast_columns(df, [ColumnSpec("s", None, "NUMBER", "5")]).first()[0] == Decimal(42)


@pytest.mark.parametrize("value, size", [("x", "5"), ("1000", "3")])
def test_number_that_does_not_fit_fails(spark, value, size):
    df = spark.createDataFrame([(value,)], "s string")
    with pytest.raises(Exception, match="target column S"):
        cast_columns(df, [ColumnSpec("s", "S", "NUMBER", size)]).collect()


def test_number_to_text_and_sizes(spark):
    df = spark.createDataFrame([(42, "abcdef", "")], "n int, s string, e string")
    assert cast_columns(df, [ColumnSpec("n", None, "VARCHAR2", "2")]).first()[0] == "42"
    assert cast_columns(df, [ColumnSpec("e", None, "VARCHAR2", "3")]).first()[0] == ""
    with pytest.raises(Exception, match="text too long"):
        cast_columns(df, [ColumnSpec("s", None, "VARCHAR2", "3")]).collect()


def test_null_converts_to_null(spark):
    df = spark.createDataFrame([(None, None)], "a double, b string")
    out = cast_columns(df, [ColumnSpec("a", None, "NUMBER", "4"), ColumnSpec("b", None, "VARCHAR2", "1")])
    assert tuple(out.first()) == (None, None)


def test_sizes_are_kept_as_metadata(spark):
    df = spark.createDataFrame([("ab", 1.5)], "s string, x double")
    out = apply_column_mapping(df, [ColumnSpec("s", "S", "VARCHAR2", "12"), ColumnSpec("x", "X", "NUMBER", "10,2")])
    assert [column_label(f) for f in out.schema.fields] == ["string(12)", "decimal(10,2)"]


def test_select_keeps_source_order_and_repeats(spark):
    df = spark.createDataFrame([(1, "a", 2), (1, "a", 3)], "a int, b string, c int")
    out = select_columns(df, ["b", "A"])
    assert out.columns == ["a", "b"]
    assert out.count() == 2


def test_rename_ignores_case(spark):
    df = spark.createDataFrame([(1, 2)], "depot_code int, city int")
    assert rename_columns(df, {"DEPOT_CODE": "DEPOT"}).columns == ["DEPOT", "city"]


def test_violations_list_every_failing_value(spark):
    # Made-up shipment notes for the test.
    df = spark.createDataFrame(
        [("w1", "short", 12.0), ("w2", "x" * 61, 99999.6), ("w3", None, None), ("w2", "x" * 61, 1.0)],
        "waybill string, note string, weight double")
    specs = [ColumnSpec("note", "NOTE", "VARCHAR2", "60"), ColumnSpec("weight", "W", "NUMBER", "4")]
    got = sorted(tuple(r) for r in mapping_violations(df, specs, ["waybill"]).collect())
    assert got == [("w2", "note", "too_long"), ("w2", "note", "too_long"), ("w2", "weight", "too_large")]


def test_text_that_is_not_a_number_is_reported(spark):
    df = spark.createDataFrame([("r1", "12"), ("r2", "x1")], "id string, v string")
    got = [tuple(r) for r in mapping_violations(df, [ColumnSpec("v", None, "NUMBER", "3")], ["id"]).collect()]
    assert got == [("r2", "v", "not_a_number")]
