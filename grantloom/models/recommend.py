"""Recommend the technology subclasses that a company is likely to enter next.

A company is represented by its *core* subclasses, the few in which it has the most patents. Three
kinds of ranked candidate lists are built from all company histories: subclasses that co-occur with
a given core subclass, subclasses within each class, and the most popular subclasses overall. A
candidate's score is the weighted sum of its scores in the lists that apply to the company.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    left,
    lit,
    row_number,
    sequence,
    when,
)

from grantloom.model import Years
from grantloom.operators.categories import patent_subclasses
from grantloom.operators.joins import skew_join, union_all
from grantloom.operators.links import patent_years
from grantloom.operators.portfolios import portfolio_counts
from grantloom.operators.ranking import top_n_per_group, total
from grantloom.sources.scratch import materialize

HISTORY_YEARS: Years = (1976, 2016)
OUTCOME_YEARS: Years = (2017, 2025)

NUM_CORE_SUBCLASSES = 3
# A core subclass's list gets half weight when its total support equals this value.
SHRINKAGE_CONSTANT = 200
CLASS_WEIGHT = 0.2


def subclass_histories(
    patents: DataFrame,
    companies: DataFrame,
    relationships: DataFrame,
    categories: DataFrame,
    years: Years = HISTORY_YEARS,
) -> DataFrame:
    """Count distinct ``patents`` per known company and primary subclass within ``years``."""
    subclasses = patent_subclasses(categories).join(
        patent_years(patents, years), "patent_id"
    )
    return portfolio_counts(companies, relationships, subclasses.drop("year"))


def recommend_subclasses(
    histories: DataFrame, n: int = 5, num_core_subclasses: int = NUM_CORE_SUBCLASSES
) -> DataFrame:
    """Return each company's top ``n`` subclasses held only by others, with ``rank`` 1 the best.

    A company with ``m`` subclasses takes the first ``m + n`` entries of each of its lists. This
    guarantees ``n`` new subclasses whenever that many exist, and the cost scales with the size of
    the histories rather than companies times subclasses. With ``num_core_subclasses=0``, ranking
    uses popularity alone.
    """
    squared_count = F.pow("patents", 2)
    company_window = Window.partitionBy("company_id").orderBy(
        desc("patents"), "cpc_subclass"
    )
    portfolios = materialize(
        histories.withColumns(
            {
                "is_core": row_number().over(company_window) <= num_core_subclasses,
                "weight": squared_count / total(squared_count, "company_id"),
                "depth": total(lit(1), "company_id") + n,
            }
        )
    )
    core_rows = portfolios.filter("is_core")
    company_lists = union_all(
        df.select("company_id", "depth", list_key.alias("list"), weight.alias("weight"))
        for df, list_key, weight in [
            (core_rows, _core_list_key(), col("weight")),
            (core_rows, _class_list_key(), col("weight") * CLASS_WEIGHT),
            (
                portfolios.select("company_id", "depth").distinct(),
                _popular_list_key(),
                lit(1.0),
            ),
        ]
    )
    list_positions = company_lists.withColumn(
        "place", explode(sequence(lit(1), "depth"))
    )
    scored = (
        skew_join(list_positions, _build_candidate_lists(portfolios), ["list", "place"])
        .groupBy("company_id", "cpc_subclass")
        .agg(F.round(F.sum(col("weight") * col("score")), 12).alias("score"))
        .join(portfolios, ["company_id", "cpc_subclass"], "left_anti")
    )
    return top_n_per_group(
        scored, ["company_id"], n, desc("score"), "cpc_subclass"
    ).select("company_id", "rank", "cpc_subclass")


def backtest(histories: DataFrame, outcomes: DataFrame, n: int = 5) -> DataFrame:
    """Evaluate the model and a popularity baseline against later outcomes.

    ``entrants`` counts companies with a history that later enter a subclass previously held only
    by other companies. ``hits`` counts those that entered a recommended subclass.
    """
    join_keys = ["company_id", "cpc_subclass"]
    histories = materialize(histories)
    actuals = outcomes.join(histories, join_keys, "left_anti")
    for key in join_keys:
        actuals = skew_join(actuals, histories.select(key).distinct(), key, "left_semi")
    actuals = materialize(actuals.select(join_keys))
    hit_company_id = when(col("rank").isNotNull(), col("company_id"))
    return union_all(
        actuals.join(
            recommend_subclasses(histories, n, num_core_subclasses), join_keys, "left"
        ).agg(
            lit(method).alias("method"),
            count_distinct("company_id").alias("entrants"),
            count_distinct(hit_company_id).alias("hits"),
        )
        for method, num_core_subclasses in (
            ("model", NUM_CORE_SUBCLASSES),
            ("popularity", 0),
        )
    )


def _core_list_key() -> Column:
    return concat(lit("core "), "cpc_subclass")


def _class_list_key() -> Column:
    """Build the list key from the CPC class, the first three characters of the subclass code."""
    return concat(lit("class "), left("cpc_subclass", lit(3)))


def _popular_list_key() -> Column:
    return lit("popular")


def _build_candidate_lists(portfolios: DataFrame) -> DataFrame:
    """Return one row per ``list`` and ``cpc_subclass``, with its rank (``place``) and ``score``."""
    core_rows = portfolios.filter("is_core").select(
        "company_id", _core_list_key().alias("list"), "weight"
    )
    cooccurrences = (
        core_rows.join(portfolios.select("company_id", "cpc_subclass"), "company_id")
        .filter(col("list") != _core_list_key())
        .groupBy("list", "cpc_subclass")
        .agg(F.round(F.sum("weight"), 6).alias("support"))
    )
    popularity = portfolios.groupBy("cpc_subclass").agg(
        count("*").cast("double").alias("support")
    )
    support = col("support")
    total_support = total("support", "list")
    candidate_lists = [
        cooccurrences.withColumn(
            "score", support / (total_support + SHRINKAGE_CONSTANT)
        ),
        popularity.withColumn("list", _class_list_key()).withColumn(
            "score", 1 / total(lit(1), "list")
        ),
        popularity.withColumn("list", _popular_list_key()).withColumn(
            "score", support / total_support
        ),
    ]
    rank_window = Window.partitionBy("list").orderBy(support.desc(), "cpc_subclass")
    rank = row_number().over(rank_window).cast("long")
    return materialize(union_all(candidate_lists).withColumn("place", rank))
