"""Reporting jobs: the patent report export and the post-load status check."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, inline, lit, posexplode

from grantloom.model import WAREHOUSE_TABLES
from grantloom.operators import leaders
from grantloom.operators.documents import build_report_document
from grantloom.operators.joins import union_all
from grantloom.plans import fragments as sql
from grantloom.plans import rankings
from grantloom.session import run_concurrently
from grantloom.sources import files
from grantloom.sources.exports import export_csv, export_json
from grantloom.sources.scratch import materialize, output_folder
from grantloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_FILE = "patent_report.json"
REPORT_SCHEMA = """
    total_patents bigint,
    top_inventors array<struct<rank:bigint,name:string,country:string,patent_count:bigint>>,
    top_companies array<struct<rank:bigint,name:string,patent_count:bigint>>,
    top_countries array<struct<country:string,patent_count:bigint,share_pct:double>>,
    yearly_trends array<struct<year:int,patent_count:bigint>>
"""
# Maps each CSV file to its source array field in the JSON report.
REPORT_LISTS = {
    "top_inventors.csv": "top_inventors",
    "top_companies.csv": "top_companies",
    "country_trends.csv": "top_countries",
    "yearly_trends.csv": "yearly_trends",
}
STATUS_METRICS = [
    "total_patents",
    "total_inventors",
    "total_companies",
    "min_year",
    "max_year",
]


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON report that :func:`patent_report` wrote to ``folder``."""
    path = f"{folder}/{REPORT_FILE}"
    files.require_paths(spark, path)
    return spark.read.json(path, REPORT_SCHEMA, multiLine=True, mode="FAILFAST")


def patent_report(
    spark: SparkSession, location: str, output: str | None = None, n: int = 20
) -> DataFrame:
    """Export the top-N rankings and yearly trends as one JSON report and four CSV files.

    The CSV files are derived from the saved JSON, so all five are consistent. Returns the report
    as read back from the JSON file.
    """
    folder = output_folder(spark, output)
    tables = Warehouse(spark, location).tables(*WAREHOUSE_TABLES)
    export_json(build_report_document(*tables, n), f"{folder}/{REPORT_FILE}")
    report_df = read_report(spark, folder)

    def export_section(file: str) -> None:
        export_csv(
            report_df.select(inline(REPORT_LISTS[file])).drop("rank"),
            f"{folder}/{file}",
        )

    run_concurrently(spark, export_section, REPORT_LISTS)
    log.info("Saved the report in %s.", folder)
    return report_df


def _struct_list_sql(fields: str, order_by: str, source: str) -> str:
    return f"(SELECT coalesce(list(struct_pack({fields}) ORDER BY {order_by}), []) FROM {source})"


PATENT_REPORT_SQL = f"""
SELECT count(*) AS total_patents,
       {_struct_list_sql("rank, name, country, patent_count", "rank", sql.leading_inventors(20))}
           AS top_inventors,
       {_struct_list_sql("rank, name, patent_count", "rank", sql.leading_companies(20))} AS top_companies,
       {_struct_list_sql("country, patent_count, share_pct", "rank", f"({rankings.TOP_COUNTRIES_SQL})")}
           AS top_countries,
       {_struct_list_sql("year, patent_count", "year", sql.yearly(1976, 2025))} AS yearly_trends
FROM patents
"""


def status_report(spark: SparkSession, location: str) -> DataFrame:
    """Report a loaded warehouse's totals, year coverage, top countries and top company names.

    Reads all four tables eagerly and logs the outcome. Errors are re-raised.
    """
    try:
        report_df = materialize(
            _status_lines(*Warehouse(spark, location).tables(*WAREHOUSE_TABLES))
        )
    except Exception as error:
        log.error("The warehouse at %s cannot be read: %s", location, error)
        raise
    log.info("The warehouse at %s was read successfully.", location)
    return report_df


def _status_lines(
    patents: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
    relationships: DataFrame,
) -> DataFrame:
    metrics_df = leaders.summary(patents, inventors, companies).select(
        posexplode(array(*STATUS_METRICS)).alias("index", "value")
    )
    label = get(lit(STATUS_METRICS), "index")
    sections = {
        "summary": metrics_df.select(col("index") + 1, label, "value"),
        "countries": leaders.country_counts(inventors, relationships, 10),
        "companies": leaders.top_companies_by_name(companies, relationships, 5),
    }
    return union_all(
        df.select(lit(section), "*").toDF("section", "rank", "label", "value")
        for section, df in sections.items()
    ).coalesce(1)


STATUS_REPORT_SQL = f"""
SELECT 'summary' AS section, unnest(range(1, 6)) AS rank, unnest({STATUS_METRICS}) AS label,
       unnest([{", ".join(STATUS_METRICS)}]) AS value
FROM ({rankings.WAREHOUSE_SUMMARY_SQL})
UNION ALL SELECT 'countries', * FROM {sql.leading_countries(10)}
UNION ALL SELECT 'companies', * FROM ({rankings.TOP_COMPANIES_BY_NAME_SQL})
"""
