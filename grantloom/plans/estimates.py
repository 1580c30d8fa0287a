"""Fast approximate aggregations for interactive views."""

from pyspark.sql import DataFrame, SparkSession

from grantloom.operators import estimates
from grantloom.plans.technology import load_primary_categories
from grantloom.sources.warehouse import Warehouse


def approx_output_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate percentiles of patents per inventor by country, as productivity band thresholds."""
    warehouse = Warehouse(spark, location)
    return estimates.output_quantiles(
        warehouse["inventors"], warehouse["relationships"]
    )


def approx_country_patents(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct patent counts per inventor country and technology category."""
    warehouse = Warehouse(spark, location)
    return estimates.country_category_estimates(
        warehouse["inventors"],
        warehouse["relationships"],
        load_primary_categories(warehouse),
    )
