"""Technology analysis: classify patents once, then run four analyses on the categories."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from grantloom.model import RAW_COLUMNS
from grantloom.operators import categories
from grantloom.operators.joins import union_all
from grantloom.plans import fragments as sql
from grantloom.plans import technology
from grantloom.session import run_concurrently
from grantloom.sources import files
from grantloom.sources.delimited import read_tsv
from grantloom.sources.exports import export_csv
from grantloom.sources.scratch import Scratch, materialize, output_folder
from grantloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def classify(warehouse: Warehouse, classes: str | None = None) -> DataFrame:
    """Assign one category per patent from the CPC input, falling back to patent types without one.

    The CPC input is the TSV file at ``classes``, or the ``raw_cpc`` table by default. Pass ``''``
    to force the fallback.
    """
    if classes and files.exists(warehouse.spark, classes):
        return categories.primary_category(
            read_tsv(warehouse.spark, classes, RAW_COLUMNS["raw_cpc"])
        )
    if classes is None and "raw_cpc" in warehouse:
        return technology.load_primary_categories(warehouse)
    log.warning("There is no class input, so patents are categorised by their type.")
    return categories.type_category(warehouse["patents"])


def category_analysis(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    classes: str | None = None,
) -> DataFrame:
    """Compute the category summary, trends, top companies and growth, and export three CSVs."""
    output_dir = output_folder(spark, output)
    warehouse = Warehouse(spark, location)
    patents, companies, links = warehouse.tables(
        "patents", "companies", "relationships"
    )
    exports = {
        "summary": ("category_summary.csv", [desc("patent_count"), "section"]),
        "trends": ("category_trends.csv", ["year", "category"]),
        "growth": ("emerging_tech_growth.csv", [desc("growth_pct"), "category"]),
    }
    with Scratch(spark) as scratch:
        labels = materialize(
            classify(warehouse, classes).select("patent_id", "section", "category")
        )
        analyses = {
            "summary": lambda: categories.category_summary(labels).drop("pie_pct"),
            "trends": lambda: categories.category_trends(labels, patents),
            "companies": lambda: categories.top_companies_by_category(
                labels, companies, links
            ),
            "growth": lambda: categories.category_growth(labels, patents),
        }

        def run_analysis(name: str) -> DataFrame:
            result = scratch.keep(analyses[name]())
            if name in exports:
                filename, sort_columns = exports[name]
                export_csv(result, f"{output_dir}/{filename}", sort_columns)
            return result

        results = run_concurrently(spark, run_analysis, analyses)

    projections = [
        ("summary", "section", "patent_count", "share_pct"),
        ("trends", col("year").cast("string"), "patent_count", lit(None)),
        ("companies", "name", "link_rows", lit(None)),
        ("growth", lit("early"), "early_2010_2016", "growth_pct"),
        ("growth", lit("recent"), "recent_2017_2025", "growth_pct"),
    ]
    return union_all(
        results[name]
        .select(lit(name), "category", *columns)
        .toDF("result", "category", "item", "patents", "pct")
        for name, *columns in projections
    )


CATEGORY_ANALYSIS_SQL = f"""
SELECT 'summary' AS result, category, section AS item, patent_count AS patents, share_pct AS pct
FROM ({technology.CATEGORY_SUMMARY_SQL})
UNION ALL
SELECT 'trends', category, year::TEXT, patent_count, NULL FROM ({technology.CATEGORY_TRENDS_SQL})
UNION ALL
SELECT 'companies', category, name, link_rows, NULL
FROM ({technology.TOP_COMPANIES_BY_CATEGORY_SQL})
UNION ALL
SELECT 'growth', category, unnest(['early', 'recent']), unnest([early_2010_2016, recent_2017_2025]),
       growth_pct
FROM ({technology.CATEGORY_GROWTH_SQL})
"""


def type_category_analysis(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Run the category analysis without CPC input, using patent types as the categories."""
    return category_analysis(spark, location, output, classes="")


TYPE_CATEGORY_ANALYSIS_SQL = CATEGORY_ANALYSIS_SQL.replace(
    sql.PRIMARY_CLASSES, f"({technology.TYPE_CATEGORY_SQL})"
)
