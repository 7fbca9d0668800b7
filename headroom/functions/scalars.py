"""Numeric, string and date column helpers shared by the plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinities with null, since Spark would otherwise order them above or below all numbers."""
    return F.expr(f"IF(abs(`{column}`) < double('infinity'), `{column}`, NULL)")


def is_blank(column: str) -> Column:
    """Check for null, empty or whitespace-only strings. Blank strings sort before "!", so most values skip the regex."""
    return F.expr(
        rf"`{column}` IS NULL OR `{column}` < '!' AND NOT `{column}` RLIKE r'\S'"
    )


def strip(column: str) -> Column:
    """Strip leading and trailing whitespace; ``trim`` alone would leave tabs and line breaks."""
    return F.btrim(column, F.lit(" \t\n\x0b\f\r"))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``; a plain ``$`` would also accept a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date_prefix(column: str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any time or time zone after it. Return null if there is none."""
    return F.regexp_extract(column, r"^\d{4}-\d{2}-\d{2}", 0).try_cast("date")


def count_weekend_days(year: str, month: str) -> Column:
    """Count the Saturdays and Sundays in a month. Return 0 for an invalid year or month.

    The first four weeks always contain eight, so only days 29 to 31 are checked.
    """
    first_day = f"make_date(`{year}`, `{month}`, 1)"
    weekend_flags = [
        f"int({day} <= day(last_day({first_day})) AND (weekday({first_day}) + {day - 1}) % 7 >= 5)"
        for day in (29, 30, 31)
    ]
    return F.expr(
        f"IF(`{year}` BETWEEN 1 AND 9999 AND `{month}` BETWEEN 1 AND 12, 8 + {' + '.join(weekend_flags)}, 0)"
    )


def coefficient_of_variation(stddev: Column, mean: Column) -> Column:
    """Return the coefficient of variation with the sign of the mean, or 0 where it is undefined."""
    return F.coalesce(F.try_divide(stddev, mean), F.lit(0.0))


def last_non_null(column: str, order_by: Sequence[str]) -> Column:
    """Aggregate a column to its last non-null value by ``order_by``, keeping the column name."""
    return F.expr(
        f"max_by({column}, IF({column} IS NULL, NULL, struct({', '.join(order_by)}))) AS {column}"
    )
