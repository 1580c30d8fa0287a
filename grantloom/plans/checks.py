"""Data quality checks for the raw and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from grantloom.functions.text import LEGAL_FORMS
from grantloom.model import FOREIGN_KEYS, RAW_COLUMNS, REPORT_YEARS, Years
from grantloom.operators import merges, quality
from grantloom.operators.numbering import add_row_number
from grantloom.plans import fragments as sql
from grantloom.plans.technology import load_primary_categories
from grantloom.sources.warehouse import Warehouse


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate primary keys in the raw data and report whether their records conflict."""
    return quality.duplicate_keys(Warehouse(spark, location))


def _duplicate_keys_sql(table: str, key: str) -> str:
    value_cols = ", ".join(
        name for name in RAW_COLUMNS[table] if name not in (key, "patent_id")
    )
    return f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS n, min(line_no) AS first_line,
           count(DISTINCT [{value_cols}]) AS versions
    FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING n > 1"""


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    _duplicate_keys_sql(*pair) for pair in quality.DELIVERY_KEYS.items()
)


def orphan_links(spark: SparkSession, location: str) -> DataFrame:
    """Count relationships that reference a missing patent, inventor or company."""
    return quality.orphan_links(Warehouse(spark, location))


ORPHAN_LINKS_SQL = " UNION ALL ".join(f"""
    SELECT '{key}' AS foreign_key, count(*) AS checked_rows,
           count(*) FILTER (parent.{key} IS NULL) AS orphan_rows,
           count(DISTINCT link.{key}) FILTER (parent.{key} IS NULL) AS orphan_keys
    FROM relationships link LEFT JOIN {table} parent ON parent.{key} = link.{key}
    WHERE link.{key} <> ''""" for key, table in FOREIGN_KEYS.items())


def relationship_ids(spark: SparkSession, location: str) -> DataFrame:
    """Assign consecutive relationship ids from 1, ordered by the foreign keys and existing id."""
    relationships = Warehouse(spark, location)["relationships"].withColumnRenamed(
        "id", "old_id"
    )
    return add_row_number(
        relationships, [*map(asc_nulls_last, FOREIGN_KEYS), "old_id"], "new_id"
    )


RELATIONSHIP_IDS_SQL = """
SELECT row_number() OVER (ORDER BY patent_id, inventor_id NULLS LAST, company_id NULLS LAST, id)
           AS new_id,
       id AS old_id, patent_id, inventor_id, company_id
FROM relationships
"""


def ownership_changes(spark: SparkSession, location: str) -> DataFrame:
    """Find patents whose assignees differ between the raw data and the warehouse."""
    warehouse = Warehouse(spark, location)
    return merges.ownership_changes(
        warehouse["raw_assignee"], warehouse["relationships"]
    )


OWNERSHIP_CHANGES_SQL = f"""
WITH delivered AS (
    SELECT * FROM (SELECT {sql.stripped("patent_id")} AS patent_id, assignee_id AS company_id
                   FROM raw_assignee)
    WHERE patent_id <> '' AND company_id <> ''),
stored AS (SELECT patent_id, company_id FROM relationships WHERE company_id <> '')
SELECT *, 'gained' AS change FROM (FROM delivered EXCEPT FROM stored)
WHERE patent_id IN (SELECT patent_id FROM stored)
UNION ALL
SELECT *, 'lost' FROM (FROM stored EXCEPT FROM delivered)
WHERE patent_id IN (SELECT patent_id FROM delivered)
"""


def yearly_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Report yearly patent coverage for abstracts, CPC classes, known inventors and assignees.

    A partial load silently distorts trends and shares. It shows up here as a drop in coverage.
    """
    warehouse = Warehouse(spark, location)
    return quality.yearly_coverage(warehouse, load_primary_categories(warehouse))


def _count_patents_in_sql(subquery: str) -> str:
    return f"count(*) FILTER (patent_id IN (SELECT patent_id FROM {subquery}))"


YEARLY_COVERAGE_SQL = f"""
SELECT year, count(*) AS patents,
       count(*) FILTER ({sql.stripped("abstract")} <> '') AS with_abstract,
       {_count_patents_in_sql(sql.PRIMARY_CLASSES)} AS with_class,
       {_count_patents_in_sql(sql.INVENTOR_PATENTS)} AS with_inventor,
       {_count_patents_in_sql(sql.COMPANY_PATENTS)} AS with_company
FROM patents GROUP BY year
"""


def grant_gaps(
    spark: SparkSession, location: str, years: Years = REPORT_YEARS
) -> DataFrame:
    """Find weeks with no grants and estimate the number of missing patents.

    Patents are granted every week, so a gap identifies source data that needs a backfill.
    """
    return quality.grant_gaps(Warehouse(spark, location)["patents"], years)


GRANT_GAPS_SQL = """
WITH weekly AS (
    SELECT date_trunc('week', filing_date)::DATE AS monday, count(*) AS n FROM patents
    WHERE year BETWEEN 1976 AND 2025 AND filing_date IS NOT NULL GROUP BY ALL)
SELECT lag(monday) OVER (ORDER BY monday) + 7 AS first_day, monday - 1 AS last_day,
       ((monday - first_day) // 7)::INT AS empty_weeks,
       empty_weeks * avg(n) OVER (ORDER BY monday ROWS BETWEEN 13 PRECEDING AND 12 FOLLOWING)
           AS expected_patents
FROM weekly QUALIFY empty_weeks > 0
"""


def inventor_namesakes(spark: SparkSession, location: str) -> DataFrame:
    """Find potential duplicate inventors: ids that share a normalized name and an assignee."""
    tables = Warehouse(spark, location).tables(
        "inventors", "companies", "relationships"
    )
    return quality.inventor_namesakes(*tables)


INVENTOR_NAMESAKES_SQL = r"""
WITH named AS (
    SELECT inventor_id,
           array_to_string(regexp_extract_all(replace(lower(name), '.', ''), '[\pL\p{Nd}]+'), ' ')
               AS name_key
    FROM inventors WHERE inventor_id <> ''),
links AS (
    SELECT *, count(DISTINCT inventor_id) OVER (PARTITION BY name_key, company_id, patent_id) AS ids
    FROM relationships JOIN named USING (inventor_id) JOIN companies USING (company_id)
    WHERE company_id <> '' AND name_key NOT IN ('', 'unknown'))
SELECT name_key, company_id, count(DISTINCT inventor_id) AS inventors,
       count(DISTINCT patent_id) AS patents,
       count(DISTINCT patent_id) FILTER (ids > 1) AS joint_patents
FROM links GROUP BY ALL HAVING inventors > 1
"""


def company_name_variants(spark: SparkSession, location: str) -> DataFrame:
    """Find companies whose patents are split across multiple ids or name variants in rankings."""
    warehouse = Warehouse(spark, location)
    return quality.company_name_variants(
        warehouse["companies"], warehouse["relationships"]
    )


COMPANY_NAME_VARIANTS_SQL = rf"""
WITH named AS (
    SELECT *, regexp_extract_all(replace(lower(name), '.', ''), '[\pL\p{{Nd}}]+') AS words,
           regexp_replace(array_to_string(words, ' '), '( ({"|".join(LEGAL_FORMS)}))+$', '')
               AS name_key
    FROM companies WHERE company_id <> '')
SELECT name_key, count(DISTINCT company_id) AS companies, count(DISTINCT name) AS spellings,
       count(DISTINCT patent_id) AS patents
FROM named LEFT JOIN relationships USING (company_id)
WHERE name_key NOT IN ('', 'unknown') GROUP BY name_key HAVING count(DISTINCT company_id) > 1
"""
