"""Patent trends over time by country, company, team size and keyword."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode_outer,
    flatten,
    inline,
    lit,
    map_from_entries,
    map_keys,
    percentile,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from grantloom.functions.dates import decade
from grantloom.functions.numbers import growth_percent, percent
from grantloom.functions.text import find_matching_terms
from grantloom.model import REPORT_YEARS, Years
from grantloom.operators.joins import broadcast_if_small, skew_join
from grantloom.operators.links import country_links, party_links, patent_years
from grantloom.operators.ranking import rank_distinct_counts, top_n, total
from grantloom.operators.series import yearly_counts
from grantloom.sources.scratch import materialize, materialize_counted

TRACKED_TERMS = ("battery", "wireless", "neural", "drone", "sensor")


def country_decade_counts(
    patents: DataFrame, inventors: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Count distinct ``patents`` per known inventor ``country`` and ``decade``, over all years."""
    # Deduplicate to one row per patent and country, regardless of team size.
    patent_countries = (
        country_links(inventors, relationships)
        .select("patent_id", "country")
        .distinct()
    )
    return (
        patent_countries.join(patent_years(patents, None), "patent_id")
        .groupBy("country", decade("year").alias("decade"))
        .agg(count("*").alias("patents"))
    )


def country_decade_matrix(counts: DataFrame, n: int = 12) -> DataFrame:
    """Return the top ``n`` countries with ``patents`` aligned to a shared ``decades`` array."""
    decade_map = map_from_entries(collect_list(struct("decade", "patents")))
    countries = counts.groupBy("country").agg(
        F.sum("patents").alias("total"), decade_map.alias("cells")
    )
    all_decades = flatten(collect_list(map_keys("cells")).over(Window.partitionBy()))
    dense_counts = transform(
        "decades", lambda d: coalesce(try_element_at("cells", d), lit(0))
    )
    return (
        top_n(countries, n, desc("total"), "country")
        .withColumn("decades", sort_array(array_distinct(all_decades)))
        .select("country", "total", "decades", dense_counts.alias("patents"))
    )


def explode_matrix(matrix: DataFrame) -> DataFrame:
    """Explode the matrix into ``country``, ``decade`` and ``patents`` rows, keeping zero counts."""
    cell = inline(arrays_zip("decades", "patents"))
    return matrix.select("country", cell.alias("decade", "patents"))


def pivot_matrix(matrix: DataFrame) -> DataFrame:
    """Pivot the matrix to one column per decade."""
    return explode_matrix(matrix).groupBy("country").pivot("decade").sum("patents")


def country_yearly_trends(
    patents: DataFrame,
    inventors: DataFrame,
    relationships: DataFrame,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Compute whole and inventor-weighted patent counts and annual growth per country and year."""
    inventor_counts = (
        country_links(inventors, relationships)
        .groupBy("patent_id", "country")
        .agg(count_distinct("inventor_id").alias("seats"))
    )
    # Each patent has one row per country, so window partitions stay small even for large teams.
    fractional_counts = inventor_counts.withColumn(
        "piece", col("seats") / total("seats", "patent_id")
    )
    prev_year_window = (
        Window.partitionBy("country").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        fractional_counts.join(patent_years(patents, years), "patent_id")
        .groupBy("country", "year")
        .agg(count("*").alias("patents"), F.sum("piece").alias("fractional_patents"))
        .withColumn(
            "growth_pct",
            growth_percent(F.max("patents").over(prev_year_window), "patents"),
        )
    )


def company_yearly_ranks(
    patents: DataFrame,
    companies: DataFrame,
    relationships: DataFrame,
    n: int = 10,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Return the companies ranked ``n`` or better each year, with their previous year's rank."""
    company_patents = party_links(relationships, "company_id").distinct()
    company_year_counts = (
        skew_join(company_patents, patent_years(patents, years), "patent_id")
        .groupBy("year", "company_id")
        .agg(count("*").alias("patents"))
    )
    counts = materialize(
        company_year_counts.join(companies.select("company_id"), "company_id")
    )
    rank_lookup = rank_distinct_counts(counts, ["year"], "patents").select(
        "year", "patents", "rank"
    )
    ranked = skew_join(
        counts,
        broadcast_if_small(*materialize_counted(rank_lookup)),
        ["year", "patents"],
    )
    previous_ranks = ranked.select(
        (col("year") + 1).alias("year"),
        "company_id",
        col("rank").alias("previous_rank"),
    )
    return (
        ranked.filter(col("rank") <= n)
        .join(previous_ranks, ["year", "company_id"], "left")
        .join(companies, "company_id")
        .select("year", "company_id", "name", "patents", "rank", "previous_rank")
    )


def team_size_trends(
    patents: DataFrame, relationships: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Compute the mean, exact median and maximum team size and single-inventor share per year."""
    team_sizes = (
        party_links(relationships, "inventor_id")
        .groupBy("patent_id")
        .agg(count_distinct("inventor_id").alias("size"))
    )
    histogram = (
        team_sizes.join(patent_years(patents, years), "patent_id")
        .groupBy("year", "size")
        .agg(count("*").alias("teams"))
    )
    size, frequency = col("size"), col("teams")
    return histogram.groupBy("year").agg(
        F.sum(frequency).alias("patents"),
        (F.sum(size * frequency) / F.sum(frequency)).alias("mean_size"),
        percentile(size, 0.5, frequency).alias("median_size"),
        F.max(size).alias("max_size"),
        percent(F.sum(when(size == 1, frequency).otherwise(0)), F.sum(frequency)).alias(
            "solo_pct"
        ),
    )


def keyword_trends(
    patents: DataFrame,
    terms: Sequence[str] = TRACKED_TERMS,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Compute the yearly count and share of patents with each term in their title or abstract."""
    matched_terms = find_matching_terms(concat_ws(" ", "title", "abstract"), terms)
    # explode_outer stops Spark from repeating the text search just to filter out non-matching rows.
    term_counts = (
        patents.filter(col("year").between(*years))
        .select("year", explode_outer(matched_terms).alias("term"))
        .filter(col("term").isNotNull())
        .groupBy("term", "year")
        .agg(count("*").alias("patents"))
    )
    return term_counts.join(yearly_counts(patents, years), "year").select(
        "term", "year", "patents", percent("patents", "patent_count").alias("share_pct")
    )
