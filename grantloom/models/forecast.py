"""Linear trend forecasts of patent grants per technology subclass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, sequence

from grantloom.model import Years
from grantloom.operators.categories import patent_subclasses
from grantloom.operators.links import patent_years

FIT_YEARS: Years = (2010, 2024)


def forecast_subclass_counts(
    patents: DataFrame,
    categories: DataFrame,
    years: Years = FIT_YEARS,
    horizon: int = 3,
) -> DataFrame:
    """Return the least-squares ``slope`` and ``forecast`` for each subclass and future ``year``.

    Every subclass is fitted on the same years, and years without patents contribute nothing to
    either sum in the closed-form solution. A single aggregation therefore fits all subclasses
    without zero-filling missing years.
    """
    start_year, end_year = years
    if end_year <= start_year:
        raise ValueError("A trend needs at least two years.")
    mean_year = (start_year + end_year) / 2
    sum_of_squares = sum(
        (year - mean_year) ** 2 for year in range(start_year, end_year + 1)
    )
    centered_year = col("year") - mean_year
    prediction = col("mean") + col("slope") * centered_year
    return (
        patent_subclasses(categories)
        .join(patent_years(patents, years), "patent_id")
        .groupBy("cpc_subclass")
        .agg(
            (count("*") / (end_year - start_year + 1)).alias("mean"),
            (F.sum(centered_year) / sum_of_squares).alias("slope"),
        )
        .withColumn(
            "year", explode(sequence(lit(end_year + 1), lit(end_year + horizon)))
        )
        .select(
            "cpc_subclass",
            "year",
            F.round("slope", 4).alias("slope"),
            F.round(greatest(prediction, lit(0.0)), 4).alias("forecast"),
        )
    )
