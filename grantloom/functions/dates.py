"""Error-tolerant date and year parsing, and date bucketing."""

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, lit, try_to_date, weekday, when

from grantloom.functions.text import as_column

# Date range of a nanosecond timestamp. Downstream tools reject exported dates outside it.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"


def valid_date(text: Column | str, date_format: str | None = None) -> Column:
    """Parse a date, returning null if it is malformed, invalid or out of range.

    Without a ``date_format``, the text must match ``yyyy-M-d``: a four-digit year followed by a
    one- or two-digit month and day.
    """
    text = as_column(text)
    if date_format:
        parsed = try_to_date(text, date_format)
    else:
        parsed = when(
            text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), text.try_cast("date")
        )
    bounds = (lit(bound).cast("date") for bound in (EARLIEST_DATE, LATEST_DATE))
    return when(parsed.between(*bounds), parsed)


def year_number(text: Column | str) -> Column:
    """Parse a year such as ``2018`` or ``2018.0``, returning null for non-numeric text."""
    return as_column(text).try_cast("decimal(18,6)").try_cast("int")


def decade(year: Column | str) -> Column:
    """Truncate a year to the start of its decade."""
    year = as_column(year)
    return year - year % 10


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week, regardless of the session time zone."""
    return date_sub(day, weekday(day))
