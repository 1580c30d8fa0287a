"""Ad hoc SQL queries against the warehouse."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from grantloom.sources.warehouse import Warehouse

# Top companies by number of patents with an inventor in the given country.
OWNERS_BY_INVENTOR_COUNTRY = """
SELECT c.company_id, c.name, owned.patent_count, owned.inventor_count
FROM (
    SELECT r.company_id,
           count(DISTINCT r.patent_id) AS patent_count,
           count(DISTINCT r.inventor_id) AS inventor_count
    FROM relationships r
    JOIN inventors i ON i.inventor_id = r.inventor_id
    JOIN patents p ON p.patent_id = r.patent_id
    WHERE r.inventor_id <> '' AND r.company_id <> ''
      AND i.country = :country AND p.year BETWEEN :first_year AND :last_year
    GROUP BY r.company_id
) owned
JOIN companies c ON c.company_id = owned.company_id
ORDER BY owned.patent_count DESC, c.company_id
LIMIT :limit
"""
OWNERS_PARAMETERS = {
    "country": "JP",
    "first_year": 1995,
    "last_year": 2024,
    "limit": 15,
}


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run Spark SQL on the four tables. ``:name`` parameters are bound, never interpolated."""
    warehouse.register_views()
    return warehouse.spark.sql(statement, args=dict(parameters or {}))


def warehouse_sql(
    spark: SparkSession,
    location: str,
    statement: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a parameterized query, defaulting to the top patent owners for an inventor country."""
    if statement is None:
        statement = OWNERS_BY_INVENTOR_COUNTRY
        parameters = {**OWNERS_PARAMETERS, **(parameters or {})}
    return run_sql(Warehouse(spark, location), statement, parameters)


WAREHOUSE_SQL_SQL = """
SELECT company_id, c.name,
       count(DISTINCT patent_id) AS patent_count, count(DISTINCT inventor_id) AS inventor_count
FROM relationships
JOIN patents USING (patent_id)
JOIN inventors USING (inventor_id)
JOIN companies c USING (company_id)
WHERE inventor_id <> '' AND company_id <> '' AND country = 'JP' AND year BETWEEN 1995 AND 2024
GROUP BY company_id, c.name ORDER BY patent_count DESC, company_id LIMIT 15
"""
