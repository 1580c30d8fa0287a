"""Incremental refresh: atomically merge a delivery and update all warehouse aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from grantloom.jobs import merge
from grantloom.jobs.dashboard import dashboard_datasets, dashboard_metrics
from grantloom.operators.categories import category_summary
from grantloom.operators.joins import union_all
from grantloom.plans.technology import load_primary_categories
from grantloom.session import run_concurrently
from grantloom.sources.scratch import Scratch
from grantloom.sources.warehouse import Warehouse

_COUNTED_TABLES = {"relationships": "relationships", "classes": "raw_cpc"}


def incremental_refresh(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Merge a delivery into all tables, refresh the aggregates, and return before/after metrics.

    See :mod:`grantloom.jobs.merge` for the arguments. CPC classes are merged if the delivery
    includes them. The refresh is atomic, and reapplying a delivery leaves the metrics unchanged.
    """
    return apply_delivery(*merge.open_merge(spark, location, output, delivery))


def apply_delivery(
    target: Warehouse, raw: Warehouse | dict[str, DataFrame]
) -> DataFrame:
    """Merge a delivery and return the before/after metrics for each ``panel`` and ``item``.

    Implements :func:`incremental_refresh`. Both snapshots are computed from the base tables, so
    they are correct regardless of which jobs ran earlier.
    """
    steps = [merge.merge_patents, merge.merge_parties, merge.merge_links]
    if "raw_cpc" in raw:
        steps.append(merge.merge_classes)
    with Scratch(target.spark) as scratch, target.update() as update:
        before_df = _snapshot_metrics(target, _build_datasets(target), "before")
        run_concurrently(target.spark, lambda step: step(update, raw), steps)
        datasets = update.replace_all(_build_datasets(update.tables))
        update.replace("yearly_counts", datasets["dashboard_years"])
        after_df = _snapshot_metrics(update.tables, datasets, "after")
        return scratch.keep(before_df.join(after_df, ["panel", "item"], "full"))


def _build_datasets(tables: Warehouse) -> dict[str, DataFrame]:
    datasets = dashboard_datasets(tables)
    if "raw_cpc" in tables:
        datasets["category_summary"] = category_summary(load_primary_categories(tables))
    return datasets


def _snapshot_metrics(
    tables: Warehouse, datasets: dict[str, DataFrame], suffix: str
) -> DataFrame:
    panels, null_rank = dict(datasets), lit(None)
    metrics = [
        tables[table].agg(lit("rows"), lit(item), null_rank, count("*"))
        for item, table in _COUNTED_TABLES.items()
        if table in tables
    ]
    if "category_summary" in panels:
        sections_df = panels.pop("category_summary")
        metrics.append(
            sections_df.select(lit("sections"), "section", null_rank, "patent_count")
        )
    metrics.append(dashboard_metrics(panels))
    return union_all(
        df.toDF("panel", "item", f"rank_{suffix}", f"value_{suffix}") for df in metrics
    )
