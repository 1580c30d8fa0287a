"""Inventor metrics over time: patent output, employers and countries.

Every window runs over rows already aggregated by year or day, never over patents or links.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from grantloom.functions.dates import valid_date
from grantloom.functions.numbers import percent
from grantloom.functions.text import non_empty, strip
from grantloom.graph.network import Network
from grantloom.graph.overlap import partner_counts
from grantloom.model import REPORT_YEARS, Years
from grantloom.operators.cleaning import dedupe_patent_records, location_countries
from grantloom.operators.dedupe import dedupe_first
from grantloom.operators.joins import skew_join
from grantloom.operators.links import filter_known_parties, party_links, patent_years


def inventor_careers(
    patents: DataFrame,
    inventors: DataFrame,
    relationships: DataFrame,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Return each inventor's patent count, active years, longest streak and co-inventor count."""
    dated_links = skew_join(relationships, patent_years(patents, years), "patent_id")
    network = Network(inventors, dated_links, "inventor_id", patent_columns=["year"])
    # Gaps and islands: year minus row number is constant across consecutive years.
    streak_id = col("year") - row_number().over(
        Window.partitionBy("inventor_id").orderBy("year")
    )
    shared_aggs = [F.min("member").alias("member"), F.sum("patents").alias("patents")]
    streaks = (
        network.pairs.groupBy("inventor_id", "year")
        .agg(F.min("link").alias("member"), count("*").alias("patents"))
        .withColumn("run", streak_id)
        .groupBy("inventor_id", "run")
        .agg(*shared_aggs, F.min("year").alias("start"), count("*").alias("length"))
    )
    careers = streaks.groupBy("inventor_id").agg(
        *shared_aggs,
        F.min("start").alias("first_year"),
        F.max(col("start") + col("length") - 1).cast("int").alias("last_year"),
        F.sum("length").alias("active_years"),
        F.max("length").alias("longest_streak"),
    )
    return (
        careers.join(partner_counts(network.seats), "member", "left")
        .withColumn("co_inventors", coalesce("partners", lit(0)))
        .drop("member", "partners")
    )


def inventor_moves(
    patents: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
    relationships: DataFrame,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Count changes in inventors' primary company from one active year to the next."""
    links = filter_known_parties(
        relationships.filter(non_empty("inventor_id")), companies, "company_id"
    )
    yearly_counts = (
        skew_join(links, patent_years(patents, years), "patent_id")
        .groupBy("inventor_id", "year", "company_id")
        .agg(count_distinct("patent_id").alias("patents"))
    )
    primary_company = F.min(struct(-col("patents"), "company_id"))["company_id"]
    previous_company = lag("to_company_id").over(
        Window.partitionBy("inventor_id").orderBy("year")
    )
    return (
        yearly_counts.groupBy("inventor_id", "year")
        .agg(primary_company.alias("to_company_id"))
        .join(inventors.select("inventor_id"), "inventor_id")
        .withColumn("from_company_id", previous_company)
        .filter(col("from_company_id") != col("to_company_id"))
        .groupBy("from_company_id", "to_company_id")
        .agg(
            count("*").alias("moves"),
            count_distinct("inventor_id").alias("inventors"),
            F.max("year").alias("last_year"),
        )
    )


def inventor_country_history(
    raw_inventor: DataFrame, raw_location: DataFrame, raw_patent: DataFrame
) -> DataFrame:
    """Build each inventor's country history as contiguous SCD Type 2 periods, by grant date."""
    grant_dates = (
        dedupe_patent_records(raw_patent)
        .select("patent_id", valid_date("patent_date").alias("valid_from"))
        .filter(col("valid_from").isNotNull())
    )
    inventor_records = raw_inventor.filter(col("inventor_id").isNotNull()).select(
        "line_no", "inventor_id", "location_id", strip("patent_id").alias("patent_id")
    )
    countries = location_countries(raw_location).filter(non_empty("country"))
    observations = skew_join(
        skew_join(inventor_records, countries, "location_id"), grant_dates, "patent_id"
    )
    date_window = Window.partitionBy("inventor_id").orderBy("valid_from")
    return (
        dedupe_first(observations, ["inventor_id", "valid_from"])
        .withColumn(
            "stays", col("country").eqNullSafe(lag("country").over(date_window))
        )
        .filter(~col("stays"))
        .select(
            "inventor_id",
            "valid_from",
            lead("valid_from").over(date_window).alias("valid_to"),
            "country",
        )
    )


def inventor_cohorts(
    patents: DataFrame,
    inventors: DataFrame,
    relationships: DataFrame,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Count ``active`` inventors per year for each ``cohort`` (year of first patent)."""
    links = party_links(relationships, "inventor_id")
    active_years = (
        skew_join(links, patent_years(patents, years), "patent_id")
        .select("inventor_id", "year")
        .distinct()
        .join(inventors.select("inventor_id"), "inventor_id")
    )
    # Every inventor is active in their first year, so a cohort's maximum count is its size.
    cohort_size = F.max("active").over(Window.partitionBy("cohort"))
    return (
        active_years.withColumn(
            "cohort", F.min("year").over(Window.partitionBy("inventor_id"))
        )
        .groupBy("cohort", "year")
        .agg(count("*").alias("active"))
        .withColumn("active_pct", percent("active", cohort_size))
    )
