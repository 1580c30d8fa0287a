"""Export the static chart datasets as small CSV files for any plotting tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from grantloom.model import WAREHOUSE_TABLES
from grantloom.operators import leaders, series, shares, trends
from grantloom.operators.joins import union_all
from grantloom.plans import fragments as sql
from grantloom.plans.trends import COUNTRY_DECADE_COUNTS_SQL, country_decade_counts
from grantloom.session import run_concurrently
from grantloom.sources.exports import export_csv
from grantloom.sources.scratch import materialize, output_folder
from grantloom.sources.warehouse import Warehouse


def country_decade_pivot(
    spark: SparkSession, location: str, output: str | None = None, n: int = 12
) -> DataFrame:
    """Build and export the country-by-decade matrix for the top ``n`` countries.

    The returned DataFrame uses array columns to keep its schema fixed.
    ``country_decade_pivot.csv`` is written in wide format, with one column per decade.
    """
    matrix = materialize(
        trends.country_decade_matrix(country_decade_counts(spark, location), n)
    )
    path = f"{output_folder(spark, output)}/country_decade_pivot.csv"
    export_csv(trends.pivot_matrix(matrix), path, ["country"])
    return matrix


COUNTRY_DECADE_PIVOT_SQL = f"""
WITH cells AS ({COUNTRY_DECADE_COUNTS_SQL}),
largest AS (
    SELECT country, sum(patents)::BIGINT AS total FROM cells
    GROUP BY country ORDER BY total DESC, country LIMIT 12),
grid AS (
    SELECT *,
           unnest((SELECT list(DISTINCT decade) FROM cells JOIN largest USING (country))) AS decade
    FROM largest)
SELECT country, total, list(decade ORDER BY decade) AS decades,
       list(coalesce(patents, 0) ORDER BY decade) AS patents
FROM grid LEFT JOIN cells USING (country, decade) GROUP BY country, total
"""


def chart_datasets(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Overwrite one CSV file for each of the six charts, and return all their data points."""
    output_dir = output_folder(spark, output)
    patents, inventors, companies, links = Warehouse(spark, location).tables(
        *WAREHOUSE_TABLES
    )
    yearly = series.yearly_counts(patents)
    countries = shares.country_shares(leaders.country_counts(inventors, links, 20))
    matrix = trends.country_decade_matrix(
        trends.country_decade_counts(patents, inventors, links)
    )
    datasets = {
        "per_year": (series.mark_peak(yearly), ["year"]),
        "rolling": (series.rolling_average(yearly), ["year"]),
        "inventors": (leaders.top_inventors(inventors, links, 15), ["rank"]),
        "companies": (leaders.top_companies(companies, links, 15), ["rank"]),
        "countries": (countries.drop("cumshare"), ["rank"]),
        "heatmap": (trends.explode_matrix(matrix), ["country", "decade"]),
    }

    def export_chart(chart: str) -> DataFrame:
        df, sort_columns = datasets[chart]
        return export_csv(df, f"{output_dir}/{chart}.csv", sort_columns)

    exported = run_concurrently(spark, export_chart, datasets)
    projections = [
        ("per_year", "year", lit("patents"), "patent_count"),
        ("rolling", "year", lit("mean"), "rolling5"),
        ("inventors", "inventor_id", lit("patents"), "patent_count"),
        ("companies", "company_id", lit("patents"), "patent_count"),
        ("countries", "country", lit("patents"), "patents"),
        ("countries", "country", lit("share"), "share"),
        ("heatmap", "country", col("decade"), "patents"),
    ]
    return union_all(
        exported[chart].select(
            lit(chart).alias("chart"),
            col(label_column).cast("string").alias("label"),
            series_expr.cast("string").alias("series"),
            col(value_column).cast("double").alias("value"),
        )
        for chart, label_column, series_expr, value_column in projections
    )


CHART_DATASETS_SQL = f"""
SELECT 'per_year' AS chart, year::TEXT AS label, 'patents' AS series, patent_count::DOUBLE AS value
FROM {sql.yearly(1976, 2025)}
UNION ALL
SELECT 'rolling', year::TEXT, 'mean',
       CASE WHEN count(*) OVER around = 5 THEN avg(patent_count) OVER around END
FROM {sql.yearly(1976, 2025)}
WINDOW around AS (ORDER BY year ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
UNION ALL SELECT 'inventors', inventor_id, 'patents', patent_count FROM {sql.leading_inventors(15)}
UNION ALL SELECT 'companies', company_id, 'patents', patent_count FROM {sql.leading_companies(15)}
UNION ALL SELECT 'countries', country, 'patents', patents FROM {sql.leading_countries(20)}
UNION ALL
SELECT 'countries', country, 'share', {sql.round_half_even("patents / sum(patents) OVER () * 100", 2)}
FROM {sql.leading_countries(20)}
UNION ALL
SELECT 'heatmap', country, unnest(decades)::TEXT, unnest(patents) FROM ({COUNTRY_DECADE_PIVOT_SQL})
"""
