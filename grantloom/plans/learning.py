"""Classification, forecasting, clustering, recommendation and topic modeling queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from grantloom.model import Years
from grantloom.models import forecast, recommend, sections, segments, topics
from grantloom.plans import fragments as sql
from grantloom.plans.technology import load_primary_categories
from grantloom.sources.exports import export_csv
from grantloom.sources.scratch import Scratch, keeps_only_result, output_folder
from grantloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def predict_section(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Predict the CPC section of unclassified patents from their text.

    The held-out accuracy is logged and saved as ``section_accuracy.csv`` in ``output``.
    """
    warehouse = Warehouse(spark, location)
    with Scratch(spark) as scratch:
        predictions = scratch.keep(
            sections.predict_sections(
                warehouse["patents"], load_primary_categories(warehouse)
            )
        )
    report_path = f"{output_folder(spark, output)}/section_accuracy.csv"
    held_out_count, correct_count, accuracy = export_csv(
        sections.section_accuracy(predictions), report_path
    ).first()
    if held_out_count:
        log.info(
            "Held-out accuracy is %.4f: %d of %d patents.",
            accuracy,
            correct_count,
            held_out_count,
        )
    else:
        log.warning("No labelled patent is held out, so the accuracy is unknown.")
    return predictions


def forecast_subclass_counts(
    spark: SparkSession,
    location: str,
    years: Years = forecast.FIT_YEARS,
    horizon: int = 3,
) -> DataFrame:
    """Fit a linear trend per CPC subclass and forecast grants for the next ``horizon`` years."""
    warehouse = Warehouse(spark, location)
    return forecast.forecast_subclass_counts(
        warehouse["patents"], load_primary_categories(warehouse), years, horizon
    )


FORECAST_SUBCLASS_COUNTS_SQL = f"""
WITH counts AS (
    SELECT cpc_subclass, year, count(*) AS grants
    FROM {sql.PRIMARY_CLASSES} JOIN patents USING (patent_id)
    WHERE cpc_subclass IS NOT NULL AND year BETWEEN 2010 AND 2024 GROUP BY ALL),
points AS (SELECT DISTINCT cpc_subclass, unnest(range(2010, 2025)) AS year FROM counts),
lines AS (
    SELECT cpc_subclass, regr_slope(coalesce(grants, 0), year) AS rise,
           regr_intercept(coalesce(grants, 0), year) AS base
    FROM points LEFT JOIN counts USING (cpc_subclass, year) GROUP BY cpc_subclass)
SELECT cpc_subclass, year, round(rise, 4) + 0 AS slope,
       round(greatest(base + rise * year, 0), 4) AS forecast
FROM (SELECT *, unnest([2025, 2026, 2027]) AS year FROM lines)
"""


def company_segments(
    spark: SparkSession, location: str, min_patents: int = 5
) -> DataFrame:
    """Cluster companies by the distribution of their patents across CPC sections."""
    warehouse = Warehouse(spark, location)
    return segments.company_segments(
        warehouse["companies"],
        warehouse["relationships"],
        load_primary_categories(warehouse),
        min_patents,
    )


def _load_histories(warehouse: Warehouse, years: Years) -> DataFrame:
    return recommend.subclass_histories(
        *warehouse.tables("patents", "companies", "relationships"),
        load_primary_categories(warehouse),
        years,
    )


@keeps_only_result
def recommend_subclasses(
    spark: SparkSession,
    location: str,
    years: Years = recommend.HISTORY_YEARS,
    n: int = 5,
) -> DataFrame:
    """Recommend the CPC subclasses that each company is likely to enter next."""
    return recommend.recommend_subclasses(
        _load_histories(Warehouse(spark, location), years), n
    )


@keeps_only_result
def recommendation_backtest(
    spark: SparkSession,
    location: str,
    years: Years = recommend.HISTORY_YEARS,
    outcome_years: Years = recommend.OUTCOME_YEARS,
) -> DataFrame:
    """Backtest the hit rate of subclass recommendations against a popularity baseline."""
    warehouse = Warehouse(spark, location)
    return recommend.backtest(
        _load_histories(warehouse, years), _load_histories(warehouse, outcome_years)
    )


def abstract_topics(
    spark: SparkSession, location: str, n: int = 12, seed: int = 0
) -> DataFrame:
    """Extract topics from titles and abstracts and compute their share of each year's patents."""
    return topics.topic_trends(Warehouse(spark, location)["patents"], n, seed=seed)
