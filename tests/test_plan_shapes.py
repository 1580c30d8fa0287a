"""Test the physical plan properties that performance at scale depends on."""

import inspect
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, when

from grantloom import Warehouse
from grantloom.cli import commands
from grantloom.operators.cleaning import bridge
from grantloom.operators.joins import skew_join
from grantloom.plans import portfolios, rankings, technology, trends
from tests.support import assert_matches_sql, with_row_numbers, write_tables

ITERATIVE = ("grantloom.plans.networks", "grantloom.plans.learning")
DECLARATIVE = {
    name: inspect.unwrap(function)
    for name, function in commands().items()
    if function.__module__.startswith("grantloom.plans")
    and function.__module__ not in ITERATIVE
}


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(configure):
    """Simulate large tables: disable auto broadcast joins and lower the skew threshold to 4 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


@pytest.mark.parametrize("name", DECLARATIVE)
def test_plans_avoid_python_udfs_and_non_equi_joins(spark, awkward, plan, name):
    plan_text = plan(DECLARATIVE[name](spark, awkward))
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", plan_text
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, generated, plan):
    plan_text = plan(rankings.top_companies(spark, generated), "formatted")
    assert "ReadSchema: struct<patent_id:string,company_id:string>" in plan_text
    assert (
        "Not(EqualTo(company_id,))" in plan_text
        and "TakeOrderedAndProject" in plan_text
    )
    plan_text = plan(technology.category_growth(spark, generated), "formatted")
    assert (
        "struct<line_no:bigint,patent_id:string,cpc_section:string,cpc_type:string>"
        in plan_text
    )
    assert "ReadSchema: struct<patent_id:string,year:int>" in plan_text
    assert (
        "GreaterThanOrEqual(year,2010)" in plan_text and "partial_min_by" in plan_text
    )


def test_year_range_filter_prunes_partitions(spark, awkward, tmp_path, plan):
    with Warehouse(spark, tmp_path).update() as update:
        update.replace("patents", Warehouse(spark, awkward)["patents"])
    plan_text = plan(trends.yearly_counts(spark, tmp_path, (2015, 2016)), "formatted")
    assert re.search(r"PartitionFilters: .*year#\d+ >= 2015", plan_text)


def test_top_n_per_group_applies_limit_before_shuffle(spark, awkward, plan):
    for query in (
        technology.top_companies_by_category,
        portfolios.nearest_competitors.__wrapped__,
    ):
        assert re.search("WindowGroupLimit .* Partial", plan(query(spark, awkward)))


def skewed_links(spark):
    """Generate distinct links, a third of which share a single patent_id."""
    patent_id = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000).cast("string")
    party_id = md5(col("id").cast("string"))
    return spark.range(0, 60_000, 1, 8).select(
        patent_id.alias("patent_id"), party_id.alias("party")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, nothing_is_small, plan, how
):
    def has_skew_split(join_fn):
        counts_df = skewed_links(spark).groupBy("patent_id").count().where("count > 1")
        joined_df = join_fn(skewed_links(spark), counts_df, "patent_id", how)
        result_df = joined_df.groupBy("patent_id").agg(
            *map(F.max, joined_df.columns[1:])
        )
        result_df.collect()
        return "skew=true" in plan(result_df)

    assert has_skew_split(skew_join)
    assert not has_skew_split(lambda left, *args: left.join(*args))


@pytest.mark.parametrize("hot_side", [0, 1], ids=["inventors", "owners"])
def test_bridge_handles_join_skew_on_either_side(
    spark, nothing_is_small, plan, hot_side
):
    join_inputs = [spark.range(-1, 5000).selectExpr("string(id)", "'one'")] * 2
    join_inputs[hot_side] = skewed_links(spark)
    inventors_df = join_inputs[0].toDF("patent_id", "inventor_id")
    bridge_df = bridge(inventors_df, join_inputs[1].toDF("patent_id", "company_id"))
    assert len(bridge_df.collect()) == 60_000
    assert "skew=true" in plan(bridge_df)


def test_newest_patent_details_handles_many_recent_patents_without_links(
    spark, tmp_path
):
    location = write_tables(
        tmp_path,
        patents=[
            (f"p{n}", None, None, None, 2020 - n // 100, None) for n in range(1500)
        ],
        inventors=[("i", "I", None)],
        companies=[("c", "C")],
        relationships=with_row_numbers(
            (f"p{n}", "i", "c") for n in (3, *range(1200, 1400))
        ),
    )
    details_df = rankings.newest_patent_details(spark, location)
    assert_matches_sql(details_df, location, rankings.NEWEST_PATENT_DETAILS_SQL)
