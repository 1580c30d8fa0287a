"""Yearly patent counts and statistics derived from that time series.

``yearly`` is the result of :func:`yearly_counts`. It has one row per year, so unpartitioned
windows are cheap. Years without patents have no row and are not filled in.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from grantloom.functions.dates import decade
from grantloom.functions.numbers import growth_percent, integer_divide, round_half_even
from grantloom.model import REPORT_YEARS, Years
from grantloom.operators.links import patent_years


def yearly_counts(patents: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Return the ``patent_count`` per ``year`` within the given range."""
    return (
        patent_years(patents, years)
        .groupBy("year")
        .agg(count("*").alias("patent_count"))
    )


def _peak_sort_key() -> Column:
    """Return a sort key that orders years by count, ranking the earlier year higher on a tie."""
    return struct("patent_count", -col("year"))


def rolling_average(yearly: DataFrame, width: int = 5) -> DataFrame:
    """Add ``rolling<width>``, the centred mean of ``width`` rows; null for incomplete windows."""
    window = Window.orderBy("year").rowsBetween(-(width // 2), (width - 1) // 2)
    mean = when(count("*").over(window) == width, avg("patent_count").over(window))
    return yearly.withColumn(f"rolling{width}", mean)


def mark_peak(yearly: DataFrame) -> DataFrame:
    """Add ``is_peak``, true for the year that :func:`peak_year` returns."""
    peak = max_by("year", _peak_sort_key()).over(Window.partitionBy())
    return yearly.withColumn("is_peak", col("year") == peak)


def peak_year(yearly: DataFrame) -> DataFrame:
    """Return the row with the most patents, breaking ties by the earliest year."""
    return yearly.orderBy(_peak_sort_key().desc()).limit(1)


def recent_peak(yearly: DataFrame, since: int = 2015) -> DataFrame:
    """Return the peak and latest years from ``since`` onward, or no rows if there are none."""
    return (
        yearly.filter(col("year") >= since)
        .agg(
            max_by("year", _peak_sort_key()).alias("peak_year"),
            F.max("patent_count").alias("peak_count"),
            F.max("year").alias("latest_year"),
        )
        .filter(col("latest_year").isNotNull())
    )


def period_stats(yearly: DataFrame) -> DataFrame:
    """Return the peak, mean, total and first-to-last-year growth, or no rows for empty input."""
    stats = yearly.agg(
        max_by("year", _peak_sort_key()).alias("peak_year"),
        F.max("patent_count").alias("peak_count"),
        F.sum("patent_count").alias("period_total"),
        count("*").alias("entries"),
        min_by("patent_count", "year").alias("first"),
        max_by("patent_count", "year").alias("last"),
    )
    return stats.filter(col("entries") > 0).select(
        "peak_year",
        "peak_count",
        integer_divide(col("period_total"), col("entries")).alias("annual_average"),
        "period_total",
        round_half_even(growth_percent("first", "last"), 1).alias("growth_pct"),
        when(col("last") > col("first"), "up").otherwise("down").alias("direction"),
    )


def decade_average(yearly: DataFrame) -> DataFrame:
    """Return the mean yearly patent count per decade, labelled like ``1990s``."""
    label = concat(decade("year").cast("string"), lit("s"))
    return yearly.groupBy(label.alias("decade")).agg(
        avg("patent_count").alias("avg_patents")
    )
