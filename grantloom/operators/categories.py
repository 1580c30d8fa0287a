"""Classify patents into technology categories and compare those categories.

``categories`` has one row per patent, from :func:`primary_category` or :func:`type_category`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    lit,
    lower,
    row_number,
    when,
)

from grantloom.functions.codes import section_category
from grantloom.functions.numbers import growth_percent, percent, round_half_even
from grantloom.functions.text import null_if_empty, title_case
from grantloom.model import Years
from grantloom.operators.dedupe import dedupe_first
from grantloom.operators.joins import skew_join
from grantloom.operators.links import party_links, patent_years
from grantloom.operators.ranking import top_n, top_n_per_group, total
from grantloom.operators.shares import percent_of_total
from grantloom.sources.scratch import materialize

DEFAULT_TYPE = "utility"
MISSING_CODE = "(none)"
TREND_YEARS: Years = (1990, 2025)
GROWTH_YEARS: Years = (2010, 2025)
GROWTH_SPLIT_YEAR = 2016


def primary_classes(raw_cpc: DataFrame) -> DataFrame:
    """Return the first inventional CPC record per patent id. Null ids count as one patent."""
    inventional = raw_cpc.filter(lower("cpc_type") == "inventional").drop("cpc_type")
    return dedupe_first(inventional, ["patent_id"])


def primary_category(raw_cpc: DataFrame) -> DataFrame:
    """Return each classified patent's section, category, class and subclass."""
    return primary_classes(raw_cpc).select(
        "patent_id",
        col("cpc_section").alias("section"),
        section_category("cpc_section").alias("category"),
        "cpc_class",
        "cpc_subclass",
    )


def type_category(patents: DataFrame) -> DataFrame:
    """Derive the category columns from the patent type, for a warehouse without CPC data."""
    section = coalesce(null_if_empty("type"), lit(DEFAULT_TYPE))
    return patents.select("patent_id", section.alias("section")).withColumns(
        {
            "category": title_case("section"),
            "cpc_class": col("section"),
            "cpc_subclass": col("section"),
        }
    )


def patent_subclasses(categories: DataFrame) -> DataFrame:
    """Return ``patent_id`` and ``cpc_subclass`` for patents with a non-null subclass."""
    return categories.filter(col("cpc_subclass").isNotNull()).select(
        "patent_id", "cpc_subclass"
    )


def category_summary(categories: DataFrame, max_slices: int = 9) -> DataFrame:
    """Count patents per non-null section, with shares of the total and the top ``max_slices``."""
    sort_order = [desc("patent_count"), "section"]
    is_top_section = row_number().over(Window.orderBy(*sort_order)) <= max_slices
    return (
        categories.filter(col("section").isNotNull())
        .groupBy("section", "category")
        .agg(count("*").alias("patent_count"))
        .withColumn("share_pct", percent_of_total("patent_count", 2))
        .withColumn("slice", when(is_top_section, col("patent_count")))
        .withColumn("pie_pct", percent("slice", total("slice")))
        .drop("slice")
        .orderBy(*sort_order)
    )


def category_trends(
    categories: DataFrame, patents: DataFrame, years: Years = TREND_YEARS, n: int = 6
) -> DataFrame:
    """Count patents per year for the ``n`` largest categories within ``years``."""
    category_rank = dense_rank().over(Window.orderBy(desc("size"), "category"))
    return (
        categories.join(patent_years(patents, years), "patent_id")
        .groupBy("year", "category")
        .agg(count("*").alias("patent_count"))
        .withColumn("size", total("patent_count", "category"))
        .withColumn("place", category_rank)
        .filter(col("place") <= n)
        .select("year", "category", "patent_count")
        .orderBy("year", "category")
    )


def top_companies_by_category(
    categories: DataFrame,
    companies: DataFrame,
    relationships: DataFrame,
    num_categories: int = 5,
    n: int = 4,
    distinct: bool = False,
) -> DataFrame:
    """Return the top ``n`` company names in each of the ``num_categories`` largest categories.

    Both are ranked by link row count, which weights each patent by its team size. With
    ``distinct`` they are ranked by distinct patents. Links to unnamed or missing companies count
    towards a category's size but are excluded from its company ranking.
    """
    link_counts = (
        party_links(relationships, "company_id")
        .groupBy("patent_id", "company_id")
        .agg(count("*").alias("rows"))
    )
    classified = skew_join(
        link_counts, categories.select("patent_id", "category"), "patent_id"
    )
    company_counts = materialize(
        skew_join(classified, companies, "company_id", "left")
        .groupBy("category", "name")
        .agg(
            F.sum("rows").alias("link_rows"),
            count_distinct("patent_id").alias("distinct_patents"),
        )
    )
    measure = "distinct_patents" if distinct else "link_rows"
    category_sizes = company_counts.groupBy("category").agg(
        F.sum(measure).alias("size")
    )
    top_categories = broadcast(
        top_n(category_sizes, num_categories, desc("size"), "category")
    )
    candidates = company_counts.filter(col("name").isNotNull()).join(
        top_categories, "category", "left_semi"
    )
    return top_n_per_group(candidates, ["category"], n, desc(measure), "name").select(
        "category", "rank", "name", "link_rows", "distinct_patents"
    )


def period_counts(df: DataFrame, split_year: int, *group_cols: str) -> DataFrame:
    """Count rows per group up to and including ``split_year`` (``early``) and after (``recent``)."""
    return df.groupBy(*group_cols).agg(
        count_if(col("year") <= split_year).alias("early"),
        count_if(col("year") > split_year).alias("recent"),
    )


def category_growth(
    categories: DataFrame,
    patents: DataFrame,
    years: Years = GROWTH_YEARS,
    split_year: int = GROWTH_SPLIT_YEAR,
) -> DataFrame:
    """Return each category's patent counts up to and after ``split_year``, and the growth rate."""
    dated_patents = categories.join(patent_years(patents, years), "patent_id")
    return period_counts(dated_patents, split_year, "category").select(
        "category",
        col("early").alias(f"early_{years[0]}_{split_year}"),
        col("recent").alias(f"recent_{split_year + 1}_{years[1]}"),
        round_half_even(growth_percent("early", "recent"), 1).alias("growth_pct"),
    )


def emerging_subclasses(
    categories: DataFrame,
    patents: DataFrame,
    relationships: DataFrame,
    years: Years = GROWTH_YEARS,
    split_year: int = GROWTH_SPLIT_YEAR,
) -> DataFrame:
    """Return each subclass's growth and the number of companies first seen after ``split_year``."""
    dated_patents = patent_subclasses(categories).join(
        patent_years(patents, years), "patent_id"
    )
    new_company_counts = (
        skew_join(party_links(relationships, "company_id"), dated_patents, "patent_id")
        .groupBy("cpc_subclass", "company_id")
        .agg(F.min("year").alias("entered"))
        .groupBy("cpc_subclass")
        .agg(count_if(col("entered") > split_year).alias("new_companies"))
    )
    return (
        period_counts(dated_patents, split_year, "cpc_subclass")
        .withColumn("growth_pct", growth_percent("early", "recent"))
        .join(new_company_counts, "cpc_subclass", "left")
        .fillna(0, "new_companies")
    )


def classification_rollup(categories: DataFrame) -> DataFrame:
    """Roll up patent counts by section, class and subclass, with each node's share of its parent."""
    levels = ["section", "cpc_class", "cpc_subclass"]
    leaf_counts = (
        categories.groupBy(*levels)
        .agg(count("*").alias("patents"))
        .fillna(MISSING_CODE, levels)
    )
    depth = sum(col(level).isNotNull().cast("int") for level in levels)
    parent_keys = [
        when(col("depth") > i, col(level)) for i, level in enumerate(levels, 1)
    ]
    share = percent("patent_count", total("patent_count", "depth", *parent_keys))
    return (
        leaf_counts.rollup(*levels)
        .agg(F.sum("patents").alias("patent_count"))
        .filter(col("patent_count") > 0)
        .select(depth.alias("depth"), *levels, "patent_count")
        .withColumn("pct_of_parent", when(col("depth") > 0, share))
    )
