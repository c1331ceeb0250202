"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.functions.columns import ColumnOrName, as_column


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp or ISO string to a date; null if the string is not a valid date."""
    return as_column(timestamp).try_cast("date")


def report_day() -> Column:
    """Return an observation's ``report_date`` as a date column named ``report_day``."""
    return to_calendar_date("report_date").alias("report_day")


def date_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` (of month) columns, keyed by name."""
    return {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def week_end(day: ColumnOrName) -> Column:
    """Return the Sunday on or after ``day``."""
    return F.date_add(week_start(day), 6)


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """Format the month as ``01`` to ``12``, without the year."""
    return F.lpad(F.month(day).cast("string"), 2, "0")


def year_month(day: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.date_format(month_start(day), "yyyy-MM")
