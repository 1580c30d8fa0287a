"""Percentage shares within top-N rankings.

Every input is a ranking from :mod:`grantloom.operators.leaders`, so it has a few dozen rows
regardless of warehouse size. Shares are relative to the ranking's total, not to all patents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    min_by,
    some,
    sort_array,
    struct,
    when,
)

from grantloom.functions.codes import to_alpha2, to_alpha3
from grantloom.functions.numbers import percent, round_half_even
from grantloom.operators.ranking import total


def percent_of_total(count_col: str, decimals: int) -> Column:
    """Return each row's percentage of the column total, with half-even rounding."""
    return round_half_even(percent(count_col, total(count_col)), decimals)


def inventor_leaderboard(top_inventors: DataFrame) -> DataFrame:
    """Add ``pct_of_leader``, each count as a percentage of the maximum, rounded down."""
    max_count = F.max("patent_count").over(Window.partitionBy())
    return top_inventors.withColumn(
        "pct_of_leader", floor(percent("patent_count", max_count))
    )


def top_inventor_countries(top_inventors: DataFrame) -> DataFrame:
    """Count the top inventors by country, excluding null countries."""
    return (
        top_inventors.filter(col("country").isNotNull())
        .groupBy("country")
        .agg(count("*").alias("inventors"))
        .withColumn("share_pct", percent_of_total("inventors", 1))
        .orderBy(desc("inventors"), "country")
    )


def company_shares(top_companies: DataFrame) -> DataFrame:
    """Return the top companies with their ``patents`` count and percentage ``share``."""
    return top_companies.withColumnRenamed("patent_count", "patents").withColumn(
        "share", percent_of_total("patents", 1)
    )


def country_shares(country_counts: DataFrame) -> DataFrame:
    """Add ``share`` and ``cumshare``, the cumulative sum of the already rounded shares."""
    cumulative_window = Window.orderBy("rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return country_counts.withColumn(
        "share", percent_of_total("patents", 2)
    ).withColumn("cumshare", round_half_even(F.sum("share").over(cumulative_window), 2))


def add_country_iso(
    df: DataFrame, column: str = "country", to: str = "iso3"
) -> DataFrame:
    """Add an ``iso3`` or ``iso2`` column with the ISO alpha-3 or alpha-2 country code."""
    convert = {"iso3": to_alpha3, "iso2": to_alpha2}[to]
    return df.withColumn(to, convert(column))


def country_profile(
    shares: DataFrame, selections: Sequence[str], fallback_n: int = 15
) -> DataFrame:
    """Return the row for each alpha-2 or alpha-3 code, or the top ``fallback_n`` if unmatched."""
    is_match = col("country") == to_alpha2("selection")
    has_match = some(is_match).over(Window.partitionBy("selection"))
    return (
        shares.withColumn("selection", explode(lit(list(dict.fromkeys(selections)))))
        .withColumn(
            "shown", when(has_match, is_match).otherwise(col("rank") <= fallback_n)
        )
        .filter("shown")
        .select("selection", *shares.columns)
        .orderBy("selection", "rank")
    )


def countries_with_other(shares: DataFrame, n: int = 8) -> DataFrame:
    """Keep the top ``n`` rows and sum the rest into an ``Other`` row, which is always present."""
    other_placeholder = shares.sparkSession.range(1).select(
        lit(n + 1).cast("long").alias("rank"),
        lit(0).cast("long").alias("patents"),
        lit(0.0).alias("share"),
    )
    is_top_n = col("rank") <= n
    return (
        shares.unionByName(other_placeholder, allowMissingColumns=True)
        .coalesce(1)
        .groupBy(
            least("rank", lit(n + 1)).alias("rank"),
            when(is_top_n, col("country")).otherwise("Other").alias("country"),
            when(is_top_n, col("cumshare")).otherwise(100.0).alias("cumshare"),
        )
        .agg(
            F.sum("patents").alias("patents"),
            round_half_even(F.sum("share"), 2).alias("share"),
        )
        .select(*shares.columns)
        .orderBy("rank")
    )


def country_concentration(shares: DataFrame) -> DataFrame:
    """Summarize the top country and the top three in one row; empty input returns no rows."""
    ranked_countries = sort_array(collect_list(struct("rank", "country")))
    return (
        shares.filter(col("rank") <= 3)
        .agg(
            min_by("country", "rank").alias("leader"),
            min_by("patents", "rank").alias("leader_patents"),
            min_by("share", "rank").alias("leader_share"),
            round_half_even(F.sum("share"), 2).alias("top3_share"),
            array_join(ranked_countries["country"], " · ").alias("top3_countries"),
        )
        .filter(col("leader").isNotNull())
    )
