"""Calendar attributes of a date, as the date dimension stores them.

All functions map a date or timestamp column to a string column and run as
built-in expressions.  Names are English and weekdays count from Sunday = 1,
whatever the session's locale.  The time of day never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_DIMENSION_COLUMNS = ["FULL_DATE_ARABIC", "DAY_SHORT", "MONTH_NUM", "MONTH_NAME",
                          "MONTH_SHORT", "YEAR", "DAY_OF_WEEK"]

# The month name is right-padded with spaces to the width of the longest
# English month name, SEPTEMBER.
MONTH_NAME_WIDTH = 9


def _c(d) -> Column:
    return F.col(d) if isinstance(d, str) else d


def full_date_arabic(d) -> Column:
    """``05/05/2024``: day, month and four-digit year; the dimension's natural key."""
    return F.date_format(_c(d), "dd/MM/yyyy")


def day_short(d) -> Column:
    """``SUN``: upper-case three-letter weekday."""
    return F.upper(F.date_format(_c(d), "EEE"))


def month_num(d) -> Column:
    """``05``: two-digit month."""
    return F.date_format(_c(d), "MM")


def month_name(d) -> Column:
    """``MAY      ``: upper-case month name padded with spaces to nine characters."""
    return F.rpad(F.upper(F.date_format(_c(d), "MMMM")), MONTH_NAME_WIDTH, " ")


def month_short(d) -> Column:
    """``MAY``: upper-case three-letter month."""
    return F.upper(F.date_format(_c(d), "MMM"))


def year(d) -> Column:
    """``2024``: four-digit year, as text."""
    return F.date_format(_c(d), "yyyy")


def day_of_week(d) -> Column:
    """``1``..``7`` with Sunday = 1."""
    return F.dayofweek(_c(d)).cast("string")


def day_of_month(d) -> Column:
    """``05``: two-digit day of the month."""
    return F.date_format(_c(d), "dd")


def truncate_to_day(d) -> Column:
    """The calendar day of a date or timestamp, as a ``date``."""
    return F.to_date(_c(d))


def date_attribute_columns(d) -> list[Column]:
    """The seven date-dimension attributes of one date column, in table order."""
    return [full_date_arabic(d).alias("FULL_DATE_ARABIC"), day_short(d).alias("DAY_SHORT"),
            month_num(d).alias("MONTH_NUM"), month_name(d).alias("MONTH_NAME"),
            month_short(d).alias("MONTH_SHORT"), year(d).alias("YEAR"),
            day_of_week(d).alias("DAY_OF_WEEK")]


def date_attributes(df: DataFrame, date_column: str, keep: list[str] | None = None) -> DataFrame:
    """Calendar attributes of ``date_column``, one output row per input row."""
    return df.select(*(keep or []), *date_attribute_columns(date_column))
