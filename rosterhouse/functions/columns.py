"""Column expressions shared by the layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterhouse.config import DAYS_PER_YEAR, HIRE_DATE_FORMAT


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: str = HIRE_DATE_FORMAT) -> Column:
    """Text to date; NULL when the text does not parse."""
    return F.try_to_date(col_or(c), fmt)


def parse_date_strict(c: str | Column, fmt: str = HIRE_DATE_FORMAT) -> Column:
    """Text to date that fails the job on any non-NULL text that does not parse."""
    text = col_or(c)
    parsed = parse_date(text, fmt)
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("hire date does not parse: "), text))
                  ).otherwise(parsed)


def tenure_years(date_col: str | Column, as_of: dt.date) -> Column:
    """Whole days from the date to ``as_of`` over 365.25, rounded to one decimal."""
    days = F.datediff(F.lit(as_of), col_or(date_col)).cast("decimal(10,0)")
    return F.round(days / F.lit(DAYS_PER_YEAR), 1).cast("decimal(5,1)")


def pct(part: str | Column, whole: str | Column) -> Column:
    """part * 100 / whole as a double, NULL when whole is 0 or NULL."""
    return col_or(part).cast("double") * F.lit(100.0) / F.nullif(col_or(whole).cast("double"), F.lit(0.0))


def count_where(pred: Column) -> Column:
    """Rows where the predicate is true; a NULL predicate does not count."""
    return F.count_if(F.coalesce(pred, F.lit(False)))


def date_key(d: str | Column) -> Column:
    """Day as the integer yyyyMMdd."""
    return F.date_format(col_or(d), "yyyyMMdd").cast("int")


def month_name(d: str | Column, pad: bool = True) -> Column:
    """Full English month name, right-padded with spaces to nine characters."""
    name = F.date_format(col_or(d), "MMMM")
    return F.rpad(name, 9, " ") if pad else name


def plain_text(c: str | Column) -> Column:
    """A value as plain text: decimals keep their scale, dates print yyyy-MM-dd."""
    return col_or(c).cast("string")


def mean(c: str | Column) -> Column:
    """Mean as a double; decimals are summed exactly before dividing."""
    x = col_or(c)
    return (F.sum(x).cast("double") / F.count(x).cast("double")).alias("mean")
