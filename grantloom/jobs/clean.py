"""Clean one table of a stored raw delivery, and write it as CSV with a header.

Each job overwrites ``clean_<table>.csv`` in its output directory and returns the cleaned rows.
"""

from pyspark.sql import DataFrame, SparkSession

from grantloom.model import Tables
from grantloom.operators import cleaning
from grantloom.plans import fragments as sql
from grantloom.plans.delivery import (
    COMPANY_LINKS_SQL,
    FIRST_ABSTRACTS_SQL,
    INVENTOR_LINKS_SQL,
)
from grantloom.sources.delimited import read_clean_csv, write_csv
from grantloom.sources.scratch import materialize, output_folder
from grantloom.sources.warehouse import Warehouse

_CLEANERS = {
    "patents": (cleaning.clean_patents, "raw_patent", "raw_abstract"),
    "inventors": (cleaning.clean_inventors, "raw_inventor", "raw_location"),
    "companies": (cleaning.clean_companies, "raw_assignee"),
    "relationships": (cleaning.clean_relationships, "raw_inventor", "raw_assignee"),
}


def clean_table(raw_tables: Tables, table: str) -> DataFrame:
    """Build one of the four warehouse tables by cleaning its raw inputs."""
    cleaner, *inputs = _CLEANERS[table]
    return cleaner(*(raw_tables[name] for name in inputs))


def clean_file(directory: str, table: str) -> str:
    """Return the path of a table's cleaned CSV in ``directory``."""
    return f"{directory}/clean_{table}.csv"


def _clean_and_save(
    spark: SparkSession, location: str, table: str, output: str | None
) -> DataFrame:
    # CSV cannot distinguish null from '', so return the DataFrame instead of re-reading the file.
    cleaned_df = materialize(clean_table(Warehouse(spark, location), table))
    write_csv(cleaned_df, clean_file(output_folder(spark, output), table))
    return cleaned_df


def clean_patents(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Keep each patent's first record, join its abstract, parse its date and fill missing text."""
    return _clean_and_save(spark, location, "patents", output)


CLEAN_PATENTS_SQL = f"""
SELECT stripped_id AS patent_id,
       coalesce({sql.stripped("patent_title")}, 'Unknown') AS title,
       coalesce({sql.stripped("patent_abstract")}, '') AS abstract,
       {sql.parsed_date("patent_date")} AS filing_date, year(filing_date)::INT AS year,
       patent_type AS type
FROM {sql.FIRST_PATENT_RECORDS} LEFT JOIN ({FIRST_ABSTRACTS_SQL}) USING (patent_id)
"""


def clean_inventors(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Deduplicate inventors, adding a full name and the country of their first location."""
    return _clean_and_save(spark, location, "inventors", output)


def _full_name_sql(prefix: str) -> str:
    first, last = (
        sql.stripped(f"coalesce({prefix}_{part}, '')") for part in ("first", "last")
    )
    full_name = sql.stripped(f"{first} || ' ' || {last}")
    return f"nullif({full_name}, '')"


CLEAN_INVENTORS_SQL = f"""
SELECT inventor_id, coalesce({_full_name_sql("disambig_inventor_name")}, 'Unknown') AS name,
       coalesce(nullif(upper({sql.stripped("coalesce(country, 'unknown')")}), ''), 'Unknown')
           AS country
FROM raw_inventor LEFT JOIN {sql.FIRST_LOCATIONS} USING (location_id)
WHERE inventor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY inventor_id ORDER BY line_no) = 1
"""


def clean_companies(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Deduplicate assignees, using the organisation name or falling back to the individual's."""
    return _clean_and_save(spark, location, "companies", output)


CLEAN_COMPANIES_SQL = f"""
SELECT assignee_id AS company_id,
       coalesce(nullif({sql.stripped("disambig_assignee_organization")}, ''),
                {_full_name_sql("disambig_assignee_individual_name")}, 'Unknown') AS name
FROM raw_assignee WHERE assignee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY assignee_id ORDER BY line_no) = 1
"""


def clean_relationships(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Full outer join inventors and assignees by patent, keeping patents with only one side."""
    return _clean_and_save(spark, location, "relationships", output)


CLEAN_RELATIONSHIPS_SQL = f"""
SELECT {sql.stripped("patent_id")} AS patent_id,
       coalesce(inventor_id, '') AS inventor_id, coalesce(company_id, '') AS company_id
FROM ({INVENTOR_LINKS_SQL}) FULL JOIN ({COMPANY_LINKS_SQL}) USING (patent_id)
"""


def patents_csv_round_trip(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the stored patents as cleaned CSV, and read them back as the loader would."""
    path = clean_file(output_folder(spark, output), "patents")
    write_csv(Warehouse(spark, location)["patents"], path)
    return read_clean_csv(spark, path, "patents").drop("line_no")


PATENTS_CSV_ROUND_TRIP_SQL = f"""
SELECT {sql.as_loaded("patent_id")} AS patent_id, {sql.as_loaded("title")} AS title,
       {sql.as_loaded("abstract")} AS abstract, filing_date, year, {sql.as_loaded("type")} AS type
FROM patents
"""
