"""Summarize and compare the patent portfolios of companies and countries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from grantloom.functions.dates import decade
from grantloom.functions.numbers import percent
from grantloom.functions.text import non_empty
from grantloom.model import REPORT_YEARS, Years
from grantloom.operators.categories import (
    GROWTH_YEARS,
    GROWTH_SPLIT_YEAR,
    patent_subclasses,
    period_counts,
)
from grantloom.operators.joins import broadcast_if_small, skew_join
from grantloom.operators.links import country_links, party_links, patent_years
from grantloom.operators.ranking import rank_distinct_counts, top_n_per_group, total
from grantloom.sources.scratch import materialize, materialize_counted


def portfolio_counts(
    companies: DataFrame, relationships: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count distinct ``patents`` per known company and label.

    ``labels`` has one row per ``patent_id``, and its other columns are used as grouping keys.
    """
    holdings = party_links(relationships, "company_id").distinct()
    counts = (
        skew_join(holdings, labels, "patent_id")
        .groupBy("company_id", *labels.drop("patent_id").columns)
        .agg(count("*").alias("patents"))
    )
    return counts.join(companies.select("company_id"), "company_id")


def company_profiles(
    patents: DataFrame,
    companies: DataFrame,
    relationships: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Return patent, inventor and joint patent counts, year range and top category per company."""
    holdings = party_links(relationships, "company_id").distinct()
    patent_attributes = (
        holdings.groupBy("patent_id")
        .agg((count("*") > 1).alias("joint"))
        .join(patent_years(patents, None), "patent_id", "left")
        .join(categories.select("patent_id", "category"), "patent_id", "left")
    )
    category_stats = (
        skew_join(holdings, patent_attributes, "patent_id")
        .groupBy("company_id", "category")
        .agg(
            count("*").alias("held"),
            count_if("joint").alias("joint_patents"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    sort_key = when(col("category").isNotNull(), struct(-col("held"), "category"))
    portfolios = category_stats.groupBy("company_id").agg(
        F.sum("held").alias("patents"),
        F.sum("joint_patents").alias("joint_patents"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.min(sort_key)["category"].alias("top_category"),
    )
    inventor_counts = (
        relationships.filter(non_empty("company_id") & non_empty("inventor_id"))
        .groupBy("company_id")
        .agg(count_distinct("inventor_id").alias("inventors"))
    )
    count_columns = ["patents", "inventors", "joint_patents"]
    return (
        companies.filter(non_empty("company_id"))
        .join(portfolios, "company_id", "left")
        .join(inventor_counts, "company_id", "left")
        .fillna(0, count_columns)
        .select(
            "company_id",
            "name",
            *count_columns,
            "first_year",
            "last_year",
            "top_category",
        )
    )


def country_specialization(
    inventors: DataFrame, relationships: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute each category's share of a country's patents divided by its global share."""
    pairs = (
        country_links(inventors, relationships)
        .select("patent_id", "country")
        .distinct()
    )
    country_share = col("patents") / total("patents", "country")
    global_share = total("patents", "category") / total("patents")
    return (
        pairs.join(categories, "patent_id")
        .groupBy("country", "category")
        .agg(count("*").alias("patents"))
        .withColumn("specialization", country_share / global_share)
    )


def category_concentration(
    patents: DataFrame,
    companies: DataFrame,
    relationships: DataFrame,
    categories: DataFrame,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Compute the Herfindahl index of owners and the top-four share per category and decade."""
    markets = categories.join(patent_years(patents, years), "patent_id").select(
        "patent_id", "category", decade("year").alias("decade")
    )
    ranked_sizes = rank_distinct_counts(
        portfolio_counts(companies, relationships, markets),
        ["category", "decade"],
        "patents",
    )
    portfolio_size = col("patents")
    company_count = col("holders")
    top_four_count = least(company_count, greatest(5 - col("rank"), lit(0)))
    total_holdings = F.sum(portfolio_size * company_count)
    return ranked_sizes.groupBy("category", "decade").agg(
        F.sum(company_count).alias("companies"),
        total_holdings.alias("holdings"),
        (
            F.sum(F.pow(portfolio_size, 2) * company_count) / F.pow(total_holdings, 2)
        ).alias("hhi"),
        percent(F.sum(portfolio_size * top_four_count), total_holdings).alias(
            "top4_pct"
        ),
    )


def nearest_competitors(
    companies: DataFrame,
    relationships: DataFrame,
    categories: DataFrame,
    num_largest: int = 100,
    n: int = 5,
    min_size: int = 5,
) -> DataFrame:
    """Find the ``n`` most similar companies for each of the ``num_largest`` top patent holders.

    Compares all companies with at least ``min_size`` patents by cosine similarity of subclass
    counts. Each subclass row joins at most ``num_largest`` rows, so the cost is linear in the
    number of companies.
    """
    counts = portfolio_counts(companies, relationships, patent_subclasses(categories))
    # A company has one row per subclass here, so these window partitions are small.
    metrics = {
        "size": total("patents", "company_id"),
        "length": sqrt(total(F.pow("patents", 2), "company_id")),
    }
    vectors = materialize(counts.withColumns(metrics).filter(col("size") >= min_size))
    sizes = vectors.select("company_id", "size").distinct()
    top_owners = broadcast(sizes.orderBy(desc("size"), "company_id").limit(num_largest))
    top_vectors, num_rows = materialize_counted(
        vectors.join(top_owners, "company_id", "left_semi")
    )
    # Partition by competitor so that dot products are summed and ranked before the next shuffle.
    # Fix the partition count, because Spark would otherwise derive it from the pre-join size.
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    competitors = vectors.repartition(num_partitions, "company_id").select(
        "cpc_subclass",
        col("company_id").alias("competitor_id"),
        col("patents").alias("rival_patents"),
        col("length").alias("rival_length"),
    )
    dot_product = F.sum(col("patents").cast("double") * col("rival_patents"))
    similarities = (
        skew_join(
            competitors, broadcast_if_small(top_vectors, num_rows), "cpc_subclass"
        )
        .filter(col("company_id") != col("competitor_id"))
        .groupBy("company_id", "competitor_id")
        .agg(
            (dot_product / F.max(col("length") * col("rival_length"))).alias(
                "similarity"
            )
        )
    )
    order = [F.round("similarity", 9).desc(), "competitor_id"]
    return top_n_per_group(similarities, ["company_id"], n, *order).select(
        "company_id", "rank", "competitor_id", "similarity"
    )


def portfolio_shifts(
    patents: DataFrame,
    companies: DataFrame,
    relationships: DataFrame,
    categories: DataFrame,
    years: Years = GROWTH_YEARS,
    split_year: int = GROWTH_SPLIT_YEAR,
) -> DataFrame:
    """Measure how each company's subclass distribution changed after ``split_year``.

    ``shift_pct`` is the total variation distance as a percentage: 0 for identical distributions,
    and 100 if the two periods share no subclass. ``towards`` and ``away_from`` are the subclasses
    whose shares rose and fell most, with ties broken by the lowest code. Only companies with
    classified patents in both periods are included.
    """
    dated = patent_subclasses(categories).join(
        patent_years(patents, years), "patent_id"
    )
    holdings = skew_join(
        party_links(relationships, "company_id").distinct(), dated, "patent_id"
    )
    totals = {
        f"{period}_patents": total(period, "company_id")
        for period in ("early", "recent")
    }
    # Scale the shares to integers using a common denominator, so equal changes tie exactly.
    early_total, recent_total = (col(name).cast("decimal(17)") for name in totals)
    scaled_delta = col("recent") * early_total - col("early") * recent_total
    scaled_distance = F.sum(F.abs(scaled_delta)).cast("double") / 2

    def find_top_subclass(delta: Column) -> Column:
        return F.min(when(delta > 0, struct(-delta, "cpc_subclass")))["cpc_subclass"]

    shifts = (
        period_counts(holdings, split_year, "company_id", "cpc_subclass")
        .withColumns(totals)
        .filter("early_patents > 0 AND recent_patents > 0")
        .groupBy("company_id", *totals)
        .agg(
            percent(scaled_distance, (early_total * recent_total).cast("double")).alias(
                "shift_pct"
            ),
            find_top_subclass(scaled_delta).alias("towards"),
            find_top_subclass(-scaled_delta).alias("away_from"),
        )
    )
    return companies.join(shifts, "company_id")
