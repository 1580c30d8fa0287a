"""Inventor careers and mobility between companies and countries."""

from pyspark.sql import DataFrame, SparkSession

from grantloom.model import WAREHOUSE_TABLES
from grantloom.operators import careers
from grantloom.plans import fragments as sql
from grantloom.sources.scratch import keeps_only_result
from grantloom.sources.warehouse import Warehouse


@keeps_only_result
def inventor_careers(spark: SparkSession, location: str) -> DataFrame:
    """Compute each inventor's patent count, active years, longest streak and co-inventor count."""
    tables = Warehouse(spark, location).tables("patents", "inventors", "relationships")
    return careers.inventor_careers(*tables)


INVENTOR_CAREERS_SQL = f"""
WITH dated AS (SELECT * FROM {sql.INVENTOR_PATENTS} JOIN {sql.REPORTED_PATENTS} USING (patent_id)),
runs AS (
    SELECT *, year - dense_rank() OVER (PARTITION BY inventor_id ORDER BY year) AS run FROM dated),
streaks AS (
    SELECT *, count(DISTINCT year) OVER (PARTITION BY inventor_id, run) AS streak FROM runs)
SELECT own.inventor_id, count(DISTINCT patent_id) AS patents,
       min(own.year) AS first_year, max(own.year) AS last_year,
       count(DISTINCT own.year) AS active_years, max(streak) AS longest_streak,
       count(DISTINCT team.inventor_id) - 1 AS co_inventors
FROM streaks own JOIN dated team USING (patent_id) GROUP BY own.inventor_id
"""


def inventor_moves(spark: SparkSession, location: str) -> DataFrame:
    """Count inventor moves by source and destination company."""
    return careers.inventor_moves(*Warehouse(spark, location).tables(*WAREHOUSE_TABLES))


INVENTOR_MOVES_SQL = f"""
WITH main AS (
    SELECT inventor_id, year, company_id
    FROM relationships JOIN {sql.REPORTED_PATENTS} USING (patent_id)
    JOIN inventors USING (inventor_id) JOIN companies USING (company_id)
    WHERE inventor_id <> '' AND company_id <> '' GROUP BY inventor_id, year, company_id
    QUALIFY row_number() OVER (
        PARTITION BY inventor_id, year ORDER BY count(DISTINCT patent_id) DESC, company_id) = 1)
SELECT from_company_id, company_id AS to_company_id, count(*) AS moves,
       count(DISTINCT inventor_id) AS inventors, max(year) AS last_year
FROM (SELECT *, lag(company_id) OVER (PARTITION BY inventor_id ORDER BY year) AS from_company_id
      FROM main)
WHERE from_company_id <> company_id GROUP BY ALL
"""


def inventor_country_history(spark: SparkSession, location: str) -> DataFrame:
    """Build an SCD Type 2 history of inventor countries; the warehouse stores only the first."""
    tables = Warehouse(spark, location).tables(
        "raw_inventor", "raw_location", "raw_patent"
    )
    return careers.inventor_country_history(*tables)


INVENTOR_COUNTRY_HISTORY_SQL = f"""
WITH mentions AS (
    SELECT m.line_no, inventor_id, {sql.parsed_date("patent_date")} AS valid_from,
           upper({sql.stripped("l.country")}) AS country
    FROM raw_inventor m JOIN {sql.FIRST_LOCATIONS} l USING (location_id)
    JOIN {sql.FIRST_PATENT_RECORDS} p ON p.stripped_id = {sql.stripped("m.patent_id")}),
sightings AS (
    SELECT * FROM mentions
    WHERE inventor_id IS NOT NULL AND valid_from IS NOT NULL AND country <> ''
    QUALIFY row_number() OVER (PARTITION BY inventor_id, valid_from ORDER BY line_no) = 1),
arrivals AS (
    SELECT * FROM sightings
    QUALIFY country IS DISTINCT FROM
            lag(country) OVER (PARTITION BY inventor_id ORDER BY valid_from))
SELECT inventor_id, valid_from,
       lead(valid_from) OVER (PARTITION BY inventor_id ORDER BY valid_from) AS valid_to, country
FROM arrivals
"""


def inventor_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Compute the size and yearly retention of inventor cohorts, grouped by first patent year."""
    tables = Warehouse(spark, location).tables("patents", "inventors", "relationships")
    return careers.inventor_cohorts(*tables)


INVENTOR_COHORTS_SQL = f"""
WITH dated AS (SELECT * FROM {sql.INVENTOR_PATENTS} JOIN {sql.REPORTED_PATENTS} USING (patent_id)),
starts AS (
    SELECT inventor_id, min(year) AS cohort, count(*) OVER (PARTITION BY min(year)) AS size
    FROM dated GROUP BY inventor_id)
SELECT cohort, year, count(DISTINCT inventor_id) AS active, active / size * 100 AS active_pct
FROM dated JOIN starts USING (inventor_id) GROUP BY cohort, year, size
"""
