"""Patent portfolio analysis for companies and countries."""

from pyspark.sql import DataFrame, SparkSession

from grantloom.model import Years
from grantloom.operators import cooccurrence, portfolios
from grantloom.operators.categories import GROWTH_YEARS, GROWTH_SPLIT_YEAR
from grantloom.plans import fragments as sql
from grantloom.plans.technology import load_primary_categories
from grantloom.sources.scratch import keeps_only_result
from grantloom.sources.warehouse import Warehouse


def company_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each company's patents, inventors, year range, co-ownership and top category."""
    warehouse = Warehouse(spark, location)
    return portfolios.company_profiles(
        *warehouse.tables("patents", "companies", "relationships"),
        load_primary_categories(warehouse),
    )


COMPANY_PROFILES_SQL = f"""
WITH joint AS (
    SELECT patent_id, patent_id AS joint_id FROM relationships WHERE company_id <> ''
    GROUP BY patent_id HAVING count(DISTINCT company_id) > 1),
main AS (
    SELECT company_id, category
    FROM {sql.COMPANY_PATENTS} JOIN {sql.PRIMARY_CLASSES} USING (patent_id)
    GROUP BY company_id, category
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, category) = 1)
SELECT company_id, name, count(DISTINCT patent_id) AS patents,
       count(DISTINCT nullif(inventor_id, '')) AS inventors,
       count(DISTINCT joint_id) AS joint_patents,
       min(year) AS first_year, max(year) AS last_year, category AS top_category
FROM companies
LEFT JOIN relationships USING (company_id)
LEFT JOIN patents USING (patent_id)
LEFT JOIN joint USING (patent_id)
LEFT JOIN main USING (company_id)
WHERE company_id <> '' GROUP BY ALL
"""


def country_collaboration(spark: SparkSession, location: str) -> DataFrame:
    """Compute joint patent counts and Jaccard similarity for pairs of inventor countries."""
    warehouse = Warehouse(spark, location)
    return cooccurrence.country_collaboration(
        warehouse["inventors"], warehouse["relationships"]
    )


COUNTRY_COLLABORATION_SQL = f"""
WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY country) AS own
    FROM (SELECT DISTINCT patent_id, country FROM {sql.LOCATED_PATENTS} WHERE country <> 'UNKNOWN'))
SELECT a.country AS country_a, b.country AS country_b, count(*) AS joint_patents,
       count(*) / (any_value(a.own + b.own) - count(*)) AS overlap
FROM tagged a JOIN tagged b ON a.patent_id = b.patent_id AND a.country < b.country
GROUP BY country_a, country_b
"""


def country_specialization(spark: SparkSession, location: str) -> DataFrame:
    """Compute each category's share of a country's patents relative to its global share."""
    warehouse = Warehouse(spark, location)
    return portfolios.country_specialization(
        warehouse["inventors"],
        warehouse["relationships"],
        load_primary_categories(warehouse),
    )


COUNTRY_SPECIALIZATION_SQL = f"""
SELECT *, (patents / sum(patents) OVER (PARTITION BY country))
          / (sum(patents) OVER (PARTITION BY category) / sum(patents) OVER ()) AS specialization
FROM (SELECT country, category, count(DISTINCT patent_id) AS patents
      FROM {sql.LOCATED_PATENTS} JOIN {sql.PRIMARY_CLASSES} USING (patent_id) GROUP BY ALL)
"""


def category_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Compute ownership concentration (HHI and top-four share) per category and decade."""
    warehouse = Warehouse(spark, location)
    return portfolios.category_concentration(
        *warehouse.tables("patents", "companies", "relationships"),
        load_primary_categories(warehouse),
    )


CATEGORY_CONCENTRATION_SQL = f"""
WITH owners AS (
    SELECT category, {sql.decade_of("year")} AS decade, company_id, count(*) AS held
    FROM {sql.COMPANY_PATENTS}
    JOIN {sql.PRIMARY_CLASSES} USING (patent_id) JOIN {sql.REPORTED_PATENTS} USING (patent_id)
    GROUP BY ALL),
shares AS (
    SELECT *, held / sum(held) OVER (PARTITION BY category, decade) AS share,
           row_number() OVER (PARTITION BY category, decade ORDER BY held DESC) AS place
    FROM owners)
SELECT category, decade, count(*) AS companies, sum(held)::BIGINT AS holdings,
       sum(share * share) AS hhi, sum(share) FILTER (place <= 4) * 100 AS top4_pct
FROM shares GROUP BY ALL
"""


@keeps_only_result
def nearest_competitors(
    spark: SparkSession, location: str, largest: int = 100, n: int = 5
) -> DataFrame:
    """Find the nearest competitors of the largest patent holders by portfolio cosine similarity."""
    warehouse = Warehouse(spark, location)
    return portfolios.nearest_competitors(
        warehouse["companies"],
        warehouse["relationships"],
        load_primary_categories(warehouse),
        largest,
        n,
    )


NEAREST_COMPETITORS_SQL = f"""
WITH vectors AS (
    SELECT company_id, cpc_subclass, count(*) AS held,
           sum(count(*)) OVER company AS size, sqrt(sum(count(*) ^ 2) OVER company) AS length
    FROM {sql.COMPANY_PATENTS} JOIN {sql.PRIMARY_CLASSES} USING (patent_id)
    WHERE cpc_subclass IS NOT NULL GROUP BY company_id, cpc_subclass
    WINDOW company AS (PARTITION BY company_id) QUALIFY size >= 5),
largest AS (SELECT DISTINCT company_id, size FROM vectors ORDER BY size DESC, company_id LIMIT 100),
compared AS (
    SELECT a.company_id, b.company_id AS competitor_id,
           sum(a.held * b.held) / any_value(a.length * b.length) AS similarity
    FROM vectors a JOIN largest USING (company_id)
    JOIN vectors b ON a.cpc_subclass = b.cpc_subclass AND a.company_id <> b.company_id
    GROUP BY ALL)
SELECT company_id,
       row_number() OVER (
           PARTITION BY company_id ORDER BY round(similarity, 9) DESC, competitor_id) AS rank,
       competitor_id, similarity
FROM compared QUALIFY rank <= 5
"""


def portfolio_shifts(
    spark: SparkSession,
    location: str,
    years: Years = GROWTH_YEARS,
    split_year: int = GROWTH_SPLIT_YEAR,
) -> DataFrame:
    """Measure the size and direction of each company's technology shift between two periods."""
    warehouse = Warehouse(spark, location)
    return portfolios.portfolio_shifts(
        *warehouse.tables("patents", "companies", "relationships"),
        load_primary_categories(warehouse),
        years,
        split_year,
    )


PORTFOLIO_SHIFTS_SQL = f"""
WITH cells AS (
    SELECT company_id, name, cpc_subclass,
           count(*) FILTER (year <= 2016) AS early, count(*) FILTER (year > 2016) AS recent
    FROM {sql.COMPANY_PATENTS} JOIN {sql.PRIMARY_CLASSES} USING (patent_id)
    JOIN patents USING (patent_id)
    WHERE year BETWEEN 2010 AND 2025 AND cpc_subclass IS NOT NULL GROUP BY ALL),
gains AS (
    SELECT *, (sum(early) OVER own)::BIGINT AS early_patents,
           (sum(recent) OVER own)::BIGINT AS recent_patents,
           recent * early_patents - early * recent_patents AS gain
    FROM cells WINDOW own AS (PARTITION BY company_id))
SELECT company_id, name, early_patents, recent_patents,
       sum(greatest(gain, 0)) / (early_patents * recent_patents) * 100 AS shift_pct,
       first(cpc_subclass ORDER BY gain DESC, cpc_subclass) FILTER (gain > 0) AS towards,
       first(cpc_subclass ORDER BY gain, cpc_subclass) FILTER (gain < 0) AS away_from
FROM gains WHERE early_patents > 0 AND recent_patents > 0
GROUP BY company_id, name, early_patents, recent_patents
"""
