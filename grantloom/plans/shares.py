"""Dashboard leaderboards and share metrics, computed over the full warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantloom.operators import leaders, shares
from grantloom.plans import fragments as sql
from grantloom.plans import rankings
from grantloom.sources.warehouse import Warehouse


def inventor_leaderboard(spark: SparkSession, location: str, n: int = 12) -> DataFrame:
    """Return the top ``n`` inventors with each patent count as a percentage of the highest."""
    return shares.inventor_leaderboard(rankings.top_inventors(spark, location, n))


INVENTOR_LEADERBOARD_SQL = f"""
SELECT *, floor(patent_count / max(patent_count) OVER () * 100)::BIGINT AS pct_of_leader
FROM {sql.leading_inventors(12)}
"""


def top_inventor_countries(
    spark: SparkSession, location: str, n: int = 15
) -> DataFrame:
    """Return the country distribution of the top ``n`` inventors."""
    return shares.top_inventor_countries(rankings.top_inventors(spark, location, n))


TOP_INVENTOR_COUNTRIES_SQL = f"""
SELECT country, count(*) AS inventors,
       {sql.round_half_even("count(*) / sum(count(*)) OVER () * 100", 1)} AS share_pct
FROM {sql.leading_inventors(15)} WHERE country IS NOT NULL GROUP BY country
"""


def company_shares(spark: SparkSession, location: str, n: int = 15) -> DataFrame:
    """Return the top ``n`` companies with each one's share of their combined patent count."""
    return shares.company_shares(rankings.top_companies(spark, location, n))


COMPANY_SHARES_SQL = f"""
SELECT rank, company_id, name, patent_count AS patents,
       {sql.round_half_even("patent_count / sum(patent_count) OVER () * 100", 1)} AS share
FROM {sql.leading_companies(15)}
"""


def _country_table(spark: SparkSession, location: str, n: int = 30) -> DataFrame:
    return shares.country_shares(rankings.country_counts(spark, location, n))


_COUNTRY_TABLE = f"""(
    SELECT *, round(sum(share) OVER (ORDER BY rank), 2) AS cumshare
    FROM (SELECT *, {sql.round_half_even("patents / sum(patents) OVER () * 100", 2)} AS share
          FROM {sql.leading_countries(30)}))"""


def country_shares(spark: SparkSession, location: str, n: int = 30) -> DataFrame:
    """Return the top ``n`` countries with share, cumulative share and ISO alpha-3 code for maps."""
    return shares.add_country_iso(_country_table(spark, location, n))


COUNTRY_SHARES_SQL = f"SELECT *, {sql.alpha3('country')} AS iso3 FROM {_COUNTRY_TABLE}"


def country_profile(
    spark: SparkSession,
    location: str,
    selections: Sequence[str] = ("JP", "DEU", "ZZ", ""),
) -> DataFrame:
    """Look up countries by alpha-2 or alpha-3 code, falling back to the top 15 if unmatched."""
    return shares.country_profile(_country_table(spark, location), selections)


COUNTRY_PROFILE_SQL = f"""
SELECT selection, * EXCLUDE (selection)
FROM (SELECT *, unnest(['JP', 'DEU', 'ZZ', '']) AS selection FROM {_COUNTRY_TABLE})
QUALIFY CASE WHEN bool_or(country = left(selection, 2)) OVER (PARTITION BY selection)
             THEN country = left(selection, 2) ELSE rank <= 15 END
"""


def countries_with_other(
    spark: SparkSession, location: str, keep: int = 8
) -> DataFrame:
    """Return the top ``keep`` countries, grouping the rest of the top 30 into an "Other" row."""
    return shares.countries_with_other(_country_table(spark, location), keep)


COUNTRIES_WITH_OTHER_SQL = f"""
WITH countries AS {_COUNTRY_TABLE}
SELECT * FROM countries WHERE rank <= 8
UNION ALL
SELECT 9, 'Other', coalesce(sum(patents), 0)::BIGINT, round(coalesce(sum(share), 0), 2), 100
FROM countries WHERE rank > 8
"""


def country_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Return the top country, the combined share of the top three and the active country count."""
    active_count = leaders.count_countries(Warehouse(spark, location)["inventors"])
    concentration = shares.country_concentration(_country_table(spark, location))
    return concentration.withColumn("active_countries", active_count)


COUNTRY_CONCENTRATION_SQL = f"""
SELECT arg_min(country, rank) AS leader, arg_min(patents, rank) AS leader_patents,
       arg_min(share, rank) AS leader_share, round(sum(share), 2) AS top3_share,
       string_agg(country, ' · ' ORDER BY rank) AS top3_countries,
       (SELECT count(DISTINCT country) FROM inventors WHERE country NOT IN ('', 'Unknown'))
           AS active_countries
FROM {_COUNTRY_TABLE} WHERE rank <= 3 HAVING count(*) > 0
"""
