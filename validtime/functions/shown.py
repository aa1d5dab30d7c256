"""Values as the text that a browse grid shows, so that they can be searched."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _parts(scientific: Column) -> Column:
    """Digits without outer zeros, and where the decimal point stands before them: 0.digits * 10^point."""
    mantissa, exponent = F.split_part(scientific, F.lit("E"), F.lit(1)), F.split_part(scientific, F.lit("E"), F.lit(2))
    whole = F.split_part(mantissa, F.lit("."), F.lit(1))
    digits = F.regexp_replace(F.translate(mantissa, ".", ""), "^0+", "")
    zeros = F.length(mantissa) - F.when(mantissa.contains("."), 1).otherwise(0) - F.length(digits)
    point = F.length(whole) + F.coalesce(exponent.try_cast("int"), F.lit(0)) - zeros
    return F.struct(F.regexp_replace(digits, "0+$", "").alias("digits"), point.alias("point"))


def _shortest(parts: Column, value: Column) -> Column:
    """The parts with one digit less where that still reads back as ``value``."""
    digits, point = parts["digits"], parts["point"]
    rounded = F.round(digits.cast("decimal(20,0)"), -1).cast("decimal(20,0)").cast("string")
    shorter = F.struct(F.regexp_replace(rounded, "0+$", "").alias("digits"),
                       (point + F.length(rounded) - F.length(digits)).alias("point"))
    same = F.concat(F.lit("0."), shorter["digits"], F.lit("E"), shorter["point"].cast("string")).cast("double") == value
    return F.when((F.length(digits) > 1) & same, shorter).otherwise(parts)


def _plain(parts: Column) -> Column:
    digits, point = parts["digits"], parts["point"]
    return (F.when(digits == "", "0")
             .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= F.length(digits), F.rpad(digits, point, F.lit("0")))
             .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))))


def plain_double(value: Column) -> Column:
    """The shortest plain decimal that reads back as the same double: 0.00001, 7.5, 12000000.

    Never with an exponent.  NaN and infinite values keep their names.
    """
    text = value.cast("string")
    # Most numbers are short and have no exponent: only ".0" must go.
    usual = (F.length(text) < 17) & ~text.contains("E")
    size = F.abs(value)
    # The text of a double can have up to two digits too many.
    full = _let(_parts(size.cast("string")), lambda parts: _let(
        _shortest(parts, size), lambda fewer: _let(_shortest(fewer, size), _plain)))
    return (F.when(F.isnan(value) | (size == float("inf")), text).when(value == 0, "0")
             .when(usual, F.regexp_replace(text, r"\.0$", ""))
             .otherwise(F.concat(F.when(value < 0, "-").otherwise(""), full)))


def shown_text(column: Column, dtype: T.DataType) -> Column:
    """The text under which a value of any type is shown; NULL stays NULL.

    Times have the form ``yyyy-MM-dd HH:mm:ss``, with six more digits only
    when the fraction of the second is not zero.
    """
    if isinstance(dtype, T.DoubleType):
        return plain_double(column)
    if isinstance(dtype, T.FloatType):
        return plain_double(column.cast("string").cast("double"))
    text = column.cast("string")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        # The text of a time drops trailing zeros of its fraction.
        fraction = F.rpad(F.substring_index(text, ".", -1), 6, "0")
        return F.when(text.contains("."), F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)).otherwise(text)
    return text
