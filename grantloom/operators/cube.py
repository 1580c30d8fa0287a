"""Exact distinct counts for every combination of dashboard filters: year, country and category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from grantloom.functions.codes import UNCLASSIFIED
from grantloom.model import REPORT_YEARS, Years
from grantloom.operators.joins import skew_join
from grantloom.operators.links import country_links, patent_years
from grantloom.sources.scratch import materialize

DIMENSIONS = ["year", "country", "category"]


def _expand_grouping_sets(df: DataFrame, *dimensions: str) -> DataFrame:
    """Repeat each row with every subset of these dimensions set to null, which means "all"."""
    for dim in dimensions:
        df = df.withColumn(dim, explode(array(dim, lit(None))))
    return df


def _count_distinct_per_cell(
    links: DataFrame, key: str, additive_dims: list[str]
) -> DataFrame:
    """Return partial distinct counts of ``key``, which has one value in each of ``additive_dims``.

    Totals over additive dimensions are plain sums, so they are expanded after counting. Only the
    non-additive dimensions multiply the rows that must be deduplicated.
    """
    non_additive_dims = [dim for dim in DIMENSIONS if dim not in additive_dims]
    distinct_keys = _expand_grouping_sets(
        links.select(key, *DIMENSIONS), *non_additive_dims
    ).distinct()
    counts = distinct_keys.groupBy(*DIMENSIONS, lit(key).alias("counted")).count()
    return _expand_grouping_sets(counts, *additive_dims)


def _sum_counts_for(key: str) -> Column:
    return F.sum(when(col("counted") == key, col("count")))


def build_filter_cube(
    patents: DataFrame,
    inventors: DataFrame,
    relationships: DataFrame,
    categories: DataFrame,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Count distinct ``patents`` and ``inventors`` by year, country and category; null means all."""
    patent_dims = (
        patent_years(patents, years)
        .join(categories.select("patent_id", "category"), "patent_id", "left")
        .fillna(UNCLASSIFIED, "category")
    )
    links = materialize(
        skew_join(country_links(inventors, relationships), patent_dims, "patent_id")
    )
    return (
        _count_distinct_per_cell(links, "patent_id", ["year", "category"])
        .unionByName(_count_distinct_per_cell(links, "inventor_id", ["country"]))
        .groupBy(DIMENSIONS)
        .agg(
            _sum_counts_for("patent_id").alias("patents"),
            _sum_counts_for("inventor_id").alias("inventors"),
        )
    )
