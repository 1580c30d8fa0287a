"""Approximate aggregations using sketches whose size is bounded regardless of data volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    transform,
    xxhash64,
)

from grantloom.functions.codes import UNCLASSIFIED
from grantloom.functions.text import null_if_empty
from grantloom.model import DASHBOARD_YEARS, REPORT_YEARS, Years
from grantloom.operators.joins import skew_join
from grantloom.operators.links import (
    country_links,
    filter_by_country,
    patent_counts,
    patent_years,
)

# 2^15 HyperLogLog buckets: at most 32 KiB per sketch, and a standard error under 0.6%.
SKETCH_PRECISION = 15
PARTIES = ("inventor", "company")
PERCENTILES = (25, 50, 75, 90, 99)
ALL_CATEGORIES = "All"


def yearly_party_sketches(
    patents: DataFrame, relationships: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Build an HLL ``sketch`` per ``year`` and ``party`` of the ids linked to that year's patents."""
    sketch_aggs = (
        hll_sketch_agg(null_if_empty(f"{p}_id"), SKETCH_PRECISION).alias(p)
        for p in PARTIES
    )
    return (
        skew_join(relationships, patent_years(patents, years), "patent_id")
        .groupBy("year")
        .agg(*sketch_aggs)
        .unpivot("year", list(PARTIES), "party", "sketch")
    )


def _year_range(first: Column, last: Column) -> Column:
    return struct(first.alias("first_year"), last.alias("last_year"))


def active_parties(
    sketches: DataFrame,
    ranges: Sequence[Years] = (DASHBOARD_YEARS, REPORT_YEARS),
    span: int = 5,
) -> DataFrame:
    """Estimate distinct ids per year, per trailing ``span``-year window and for each of ``ranges``.

    Each yearly sketch is merged into every range that contains its year; no other data is read.
    """
    year = col("year")
    fixed_ranges = array(
        *(_year_range(lit(first), lit(last)) for first, last in ranges)
    )
    lookahead_window = (
        Window.partitionBy("party").orderBy("year").rangeBetween(0, span - 1)
    )
    matching_ranges = array_distinct(
        concat(
            array(_year_range(year, year)),
            transform("span_ends", lambda end: _year_range(end - (span - 1), end)),
            F.filter(
                fixed_ranges,
                lambda bounds: year.between(bounds.first_year, bounds.last_year),
            ),
        )
    )
    range_sketches = sketches.withColumn(
        "span_ends", collect_list(year).over(lookahead_window)
    ).select("party", inline(matching_ranges), "sketch")
    # Emit a row for every fixed range, even if it contains no data.
    placeholder_rows = (
        sketches.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(PARTIES))).alias("party"))
        .select("party", inline(fixed_ranges))
    )
    return (
        range_sketches.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("party", "first_year", "last_year")
        .agg(hll_sketch_estimate(hll_union_agg("sketch", True)).alias("estimate"))
    )


def output_quantiles(
    inventors: DataFrame,
    relationships: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of patents per inventor by country, with at most 0.1% rank error."""
    counts = patent_counts(filter_by_country(inventors), relationships, "inventor_id")
    quantiles = percentile_approx("patent_count", [p / 100 for p in percentiles], 1000)
    percentile_rows = inline(arrays_zip(lit(list(percentiles)), "cuts"))
    return (
        counts.groupBy("country")
        .agg(count("*").alias("inventors"), quantiles.alias("cuts"))
        .select(
            "country", "inventors", percentile_rows.alias("percentile", "patent_count")
        )
        .select("country", "percentile", "inventors", "patent_count")
    )


def country_category_estimates(
    inventors: DataFrame, relationships: DataFrame, categories: DataFrame
) -> DataFrame:
    """Estimate distinct patents per country and category, with country totals under ``All``."""
    links = skew_join(
        country_links(inventors, relationships),
        categories.select("patent_id", "category"),
        "patent_id",
        "left",
    )
    # Hash the ids because HLL sketches skip empty strings.
    return (
        links.fillna(UNCLASSIFIED, "category")
        .groupBy("country", "category")
        .agg(hll_sketch_agg(xxhash64("patent_id"), SKETCH_PRECISION).alias("sketch"))
        .withColumn("category", explode(array("category", lit(ALL_CATEGORIES))))
        .groupBy("country", "category")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"))
    )
