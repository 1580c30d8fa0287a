"""Summary metrics and top-N rankings of inventors, companies and countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from grantloom.model import WAREHOUSE_TABLES
from grantloom.operators import leaders
from grantloom.plans import fragments as sql
from grantloom.sources.scratch import keeps_only_result
from grantloom.sources.warehouse import Warehouse


def warehouse_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return patent, inventor, company and country counts, and the range of years covered."""
    return leaders.summary(
        *Warehouse(spark, location).tables("patents", "inventors", "companies")
    )


WAREHOUSE_SUMMARY_SQL = """
SELECT count(*) AS total_patents,
       (SELECT count(*) FROM inventors) AS total_inventors,
       (SELECT count(*) FROM companies) AS total_companies,
       (SELECT count(DISTINCT country) FROM inventors WHERE country NOT IN ('', 'Unknown'))
           AS total_countries,
       min(year) AS min_year, max(year) AS max_year
FROM patents
"""


def top_inventors(spark: SparkSession, location: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` inventors by patent count."""
    warehouse = Warehouse(spark, location)
    return leaders.top_inventors(warehouse["inventors"], warehouse["relationships"], n)


TOP_INVENTORS_SQL = f"SELECT * FROM {sql.leading_inventors(20)}"


def top_companies(spark: SparkSession, location: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` companies by patent count."""
    warehouse = Warehouse(spark, location)
    return leaders.top_companies(warehouse["companies"], warehouse["relationships"], n)


TOP_COMPANIES_SQL = f"SELECT * FROM {sql.leading_companies(20)}"


def top_companies_by_name(spark: SparkSession, location: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` company names by patent count, merging IDs that share a name."""
    warehouse = Warehouse(spark, location)
    return leaders.top_companies_by_name(
        warehouse["companies"], warehouse["relationships"], n
    )


_NAME_COUNTS = f"""(
    SELECT name, count(DISTINCT patent_id) AS patents FROM {sql.COMPANY_PATENTS} GROUP BY name)"""

TOP_COMPANIES_BY_NAME_SQL = f"""
SELECT * FROM {sql.ranked(_NAME_COUNTS, "patents DESC, name NULLS LAST", 5)}
"""


def top_countries(spark: SparkSession, location: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` inventor countries and their share of patents that list an inventor."""
    warehouse = Warehouse(spark, location)
    return leaders.top_countries(warehouse["inventors"], warehouse["relationships"], n)


TOP_COUNTRIES_SQL = f"""
SELECT * FROM {sql.ranked(sql.COUNTRY_WORLD_SHARES, "patent_count DESC, country", 20)}
"""


def country_counts(spark: SparkSession, location: str, n: int = 30) -> DataFrame:
    """Return the top ``n`` inventor countries by patent count, excluding unknown countries."""
    warehouse = Warehouse(spark, location)
    return leaders.country_counts(warehouse["inventors"], warehouse["relationships"], n)


COUNTRY_COUNTS_SQL = f"SELECT * FROM {sql.leading_countries(30)}"


@keeps_only_result
def newest_patent_details(
    spark: SparkSession, location: str, n: int = 100
) -> DataFrame:
    """Return the latest ``n`` patent-inventor-company relationships, with titles and names."""
    return leaders.patent_details(
        *Warehouse(spark, location).tables(*WAREHOUSE_TABLES), n
    )


NEWEST_PATENT_DETAILS_SQL = """
SELECT row_number() OVER (ORDER BY year DESC NULLS LAST, patent_id, inventor_id, company_id, id)
           AS rank,
       patent_id, title, year,
       i.name AS inventor_name, i.country AS inventor_country, c.name AS company_name
FROM relationships
JOIN patents USING (patent_id)
JOIN inventors i USING (inventor_id)
JOIN companies c USING (company_id)
WHERE inventor_id <> '' AND company_id <> ''
QUALIFY rank <= 100
"""


def above_average_inventors(
    spark: SparkSession, location: str, n: int | None = None
) -> DataFrame:
    """Return inventors with an above-average patent count, optionally limited to the top ``n``."""
    warehouse = Warehouse(spark, location)
    df = leaders.above_average_inventors(
        warehouse["inventors"], warehouse["relationships"]
    )
    return df if n is None else df.orderBy(desc("patent_count"), "inventor_id").limit(n)


ABOVE_AVERAGE_INVENTORS_SQL = f"""
SELECT *, {sql.round_half_up("sum(patent_count) OVER ()", "count(*) OVER ()")} AS avg_all_inventors
FROM {sql.INVENTOR_COUNTS}
QUALIFY patent_count > avg(patent_count) OVER ()
"""


def inventor_ranks(
    spark: SparkSession, location: str, n: int | None = None
) -> DataFrame:
    """Return each inventor's country rank, global rank and quartile by patent count.

    If ``n`` is set, return only the first ``n`` rows ordered by country and rank.
    """
    warehouse = Warehouse(spark, location)
    ranks = leaders.inventor_ranks(warehouse["inventors"], warehouse["relationships"])
    return (
        ranks
        if n is None
        else ranks.orderBy("country", "country_rank", "inventor_id").limit(n)
    )


INVENTOR_RANKS_SQL = f"""
SELECT inventor_id, country, name, patent_count,
       rank() OVER (PARTITION BY country ORDER BY patent_count DESC) AS country_rank,
       dense_rank() OVER (ORDER BY patent_count DESC) AS global_rank,
       ntile(4) OVER (ORDER BY patent_count DESC, inventor_id) AS quartile
FROM {sql.INVENTOR_COUNTS} WHERE country <> 'Unknown'
"""
