"""Intermediate cleaning tables, for tracing cleaned rows back to their raw records."""

from pyspark.sql import DataFrame, SparkSession

from grantloom.operators import cleaning
from grantloom.plans import fragments as sql
from grantloom.sources.warehouse import Warehouse


def first_abstracts(spark: SparkSession, location: str) -> DataFrame:
    """Return the first abstract record for each raw patent id, as used during cleaning."""
    return cleaning.first_abstracts(Warehouse(spark, location)["raw_abstract"])


FIRST_ABSTRACTS_SQL = f"""
SELECT * FROM raw_abstract WHERE {sql.stripped("patent_id")} <> ''
QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1
"""


def clean_locations(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate locations by id, keeping the country from the first record."""
    return cleaning.clean_locations(Warehouse(spark, location)["raw_location"])


CLEAN_LOCATIONS_SQL = f"SELECT * FROM {sql.FIRST_LOCATIONS}"


def inventor_links(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct patent-inventor pairs in the raw data."""
    return cleaning.inventor_links(Warehouse(spark, location)["raw_inventor"])


INVENTOR_LINKS_SQL = f"""
SELECT DISTINCT patent_id, inventor_id FROM raw_inventor WHERE {sql.stripped("patent_id")} <> ''
"""


def company_links(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct patent-assignee pairs in the raw data."""
    return cleaning.company_links(Warehouse(spark, location)["raw_assignee"])


COMPANY_LINKS_SQL = f"""
SELECT DISTINCT patent_id, assignee_id AS company_id FROM raw_assignee
WHERE {sql.stripped("patent_id")} <> ''
"""
