"""Column expressions for calendar attributes and the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space-separated weekday names (Monday first) and month names for each supported language.
DAY_NAMES = {
    "es": "Lunes Martes Miércoles Jueves Viernes Sábado Domingo",
    "en": "Monday Tuesday Wednesday Thursday Friday Saturday Sunday",
}
MONTH_NAMES = {
    "es": "Enero Febrero Marzo Abril Mayo Junio "
    "Julio Agosto Septiembre Octubre Noviembre Diciembre",
    "en": "January February March April May June July August September October November December",
}


def date_key(date_col: Column) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def week_start(date_col: Column) -> Column:
    """Return the Monday of the date's ISO week."""
    return F.date_sub(date_col, F.weekday(date_col))


def is_weekday(date_col: Column) -> Column:
    return F.weekday(date_col) < 5


def to_yn_flag(condition: Column) -> Column:
    """Convert a boolean condition to the warehouse's ``Y``/``N`` flag."""
    return F.when(condition, "Y").otherwise("N")


def _nth_word(words: str, position: Column) -> Column:
    return F.element_at(F.split(F.lit(words), " "), position)


def calendar_columns(date_col: Column, language: str = "es") -> dict[str, Column]:
    """Return the date dimension's column expressions, keyed by column name.

    Weekday and week follow ISO 8601 while the year is the calendar year, so 2021-01-03 is day 7
    of week 53 with year 2021.
    """
    weekday = F.weekday(date_col) + 1
    month = F.month(date_col)
    day_of_month = F.dayofmonth(date_col)
    return {
        "date_key": date_key(date_col),
        "full_date": date_col,
        "day_of_month": day_of_month,
        "day_name": _nth_word(DAY_NAMES[language], weekday),
        "day_of_week": weekday,
        "week_of_year": F.weekofyear(date_col),
        "month_num": month,
        "month_name": _nth_word(MONTH_NAMES[language], month),
        "quarter_num": F.quarter(date_col),
        "year_num": F.year(date_col),
        "is_month_end": to_yn_flag(date_col == F.last_day(date_col)),
        "is_year_end": to_yn_flag((month == 12) & (day_of_month == 31)),
    }
