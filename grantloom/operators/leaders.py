"""Patent counts, top-N lists and rankings for inventors, companies and countries.

A patent count is the exact number of distinct patent ids in the links of a known party. Ties
are broken by the grouping key (id or name).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    length,
    sha2,
    struct,
    substring,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from grantloom.functions.numbers import ratio_half_up
from grantloom.functions.text import non_empty
from grantloom.model import UNKNOWN, UNNAMED_COUNTRIES
from grantloom.operators.joins import broadcast_if_small, skew_join
from grantloom.operators.links import (
    country_links,
    filter_by_country,
    party_links,
    patent_counts,
)
from grantloom.operators.numbering import add_row_number, ntile_from_position
from grantloom.operators.ranking import (
    rank_distinct_counts,
    top_n_from_table,
    top_n,
    total,
)
from grantloom.sources.scratch import materialize, materialize_counted

_BOUND_BUCKETS = 1 << 18
_DIGEST_BYTES = 16


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(count("*")).scalar()


def count_countries(inventors: DataFrame) -> Column:
    """Return the number of distinct named countries as a scalar subquery."""
    return filter_by_country(inventors).agg(count_distinct("country")).scalar()


def summary(
    patents: DataFrame, inventors: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return one row with the table row counts, the number of countries and the year range."""
    patent_stats = patents.agg(
        count("*").alias("total_patents"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )
    return patent_stats.select(
        "total_patents",
        row_count(inventors).alias("total_inventors"),
        row_count(companies).alias("total_companies"),
        count_countries(inventors).alias("total_countries"),
        "min_year",
        "max_year",
    )


def top_inventors(
    inventors: DataFrame, relationships: DataFrame, n: int = 20
) -> DataFrame:
    """Return the top ``n`` inventors by patent count. Inventors sharing a name are not merged."""
    return _top_parties(inventors, relationships, "inventor_id", n)


def top_companies(
    companies: DataFrame, relationships: DataFrame, n: int = 20
) -> DataFrame:
    """Return the top ``n`` company ids by patent count. A joint patent counts for each assignee."""
    return _top_parties(companies, relationships, "company_id", n)


def _top_parties(
    parties: DataFrame, relationships: DataFrame, key: str, n: int
) -> DataFrame:
    """Return the exact top ``n`` parties, pruning hash buckets that cannot qualify.

    A bucket's link count is an upper bound on the patent count of any party in it. The first pass
    counts parties in the largest buckets and takes the nth highest count as a threshold. The second
    counts the remaining buckets that reach the threshold; if none does, AQE skips it. If the first
    pass finds fewer than ``n`` parties, the threshold is zero and all parties are counted.
    """
    links = party_links(relationships, key)
    # Use a bitmask because modulo is nullable: Spark would add null filters to some uses of
    # upper_bounds, which prevents reusing its result.
    bucket = xxhash64(col(key).cast("string")).bitwiseAND(_BOUND_BUCKETS - 1)
    upper_bounds = links.groupBy(bucket.alias("_bucket")).count()
    sort_order = [desc("patent_count"), key]

    def count_patents_in_buckets(buckets: DataFrame) -> DataFrame:
        bucket_ids = broadcast(buckets.select("_bucket"))
        join_condition = bucket == col("_bucket")
        filtered_dfs = (
            df.join(bucket_ids, join_condition, "left_semi") for df in (parties, links)
        )
        return patent_counts(*filtered_dfs, key)

    bucket_sort_key = struct("count", "_bucket")
    top_buckets = upper_bounds.orderBy(desc("count"), desc("_bucket")).limit(
        min(10 * n, _BOUND_BUCKETS)
    )
    first_pass_counts = count_patents_in_buckets(top_buckets)
    nth_count = when(count("*") == n, F.min("patent_count")).otherwise(0)
    threshold = first_pass_counts.orderBy(*sort_order).limit(n).agg(nth_count).scalar()
    remaining_buckets = upper_bounds.filter(
        bucket_sort_key < top_buckets.agg(F.min(bucket_sort_key)).scalar()
    )
    second_pass_counts = count_patents_in_buckets(
        remaining_buckets.filter(col("count") >= threshold)
    )
    return top_n(first_pass_counts.unionByName(second_pass_counts), n, *sort_order)


def top_companies_by_name(
    companies: DataFrame, relationships: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` company names by distinct patents across all ids sharing the name."""
    counts = (
        skew_join(party_links(relationships, "company_id"), companies, "company_id")
        .groupBy("name")
        .agg(count_distinct("patent_id").alias("patents"))
    )
    return top_n(counts, n, desc("patents"), asc_nulls_last("name"))


def country_counts(
    inventors: DataFrame,
    relationships: DataFrame,
    n: int = 30,
    excluded: Sequence[str] = UNNAMED_COUNTRIES,
) -> DataFrame:
    """Return the top ``n`` inventor countries by patent count. A patent counts once per country."""
    compact_key = _compact_join_key("inventor_id")
    join_inputs = (
        df.withColumn("inventor_id", compact_key) for df in (inventors, relationships)
    )
    counts = (
        country_links(*join_inputs, excluded)
        .groupBy("country")
        .agg(count_distinct("patent_id").alias("patents"))
    )
    return top_n(counts, n, desc("patents"), "country")


def _compact_join_key(key: str) -> Column:
    """Return a join-only key: the raw id if under 128 bits, else its SHA-256 cut to 128 bits."""
    raw_bytes = col(key).cast("string").cast("binary")
    digest = unhex(substring(sha2(raw_bytes, 256), 1, 2 * _DIGEST_BYTES))
    return when(length(raw_bytes) >= _DIGEST_BYTES, digest).otherwise(raw_bytes)


def top_countries(
    inventors: DataFrame,
    relationships: DataFrame,
    n: int = 20,
    excluded: Sequence[str] = (UNKNOWN,),
) -> DataFrame:
    """Return the top ``n`` countries with their share of all patents that have an inventor."""
    total_patents = party_links(relationships, "inventor_id").agg(
        count_distinct("patent_id")
    )
    return (
        country_counts(inventors, relationships, n, excluded)
        .withColumn("invented", total_patents.scalar())
        .select(
            "rank",
            "country",
            col("patents").alias("patent_count"),
            ratio_half_up(col("patents") * 100, col("invented"), 2).alias("share_pct"),
        )
    )


def patent_details(
    patents: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
    relationships: DataFrame,
    n: int = 100,
) -> DataFrame:
    """Return the ``n`` latest links with a known patent, inventor and company, with their names.

    The latest patents almost always yield enough links, and a broadcast join finds those without
    a shuffle. Ranking all links is only a fallback. Both paths rank on ids and years alone, then
    look up titles and names for the selected rows.
    """
    sort_order = [desc_nulls_last("year"), "patent_id"]

    def select_top_links(dated_links: DataFrame) -> DataFrame:
        for key, parties in (("company_id", companies), ("inventor_id", inventors)):
            dated_links = skew_join(
                dated_links.filter(non_empty(key)), parties.select(key), key
            )
        return top_n(dated_links, n, *sort_order, "inventor_id", "company_id", "id")

    year_lookup = patents.select("patent_id", "year")
    latest_patents = broadcast(top_n_from_table(year_lookup, 10 * n, *sort_order))
    latest_links = materialize(relationships.join(latest_patents, "patent_id"))
    top_links, link_count = materialize_counted(select_top_links(latest_links))
    if link_count < n:
        top_links = select_top_links(skew_join(relationships, year_lookup, "patent_id"))
    lookups = {
        "patent_id": patents.select("patent_id", "title"),
        "inventor_id": inventors.withColumnsRenamed(
            {"name": "inventor_name", "country": "inventor_country"}
        ),
        "company_id": companies.withColumnRenamed("name", "company_name"),
    }
    for key, lookup in lookups.items():
        top_links = lookup.join(broadcast(top_links), key)
    columns = [
        "patent_id",
        "title",
        "year",
        "inventor_name",
        "inventor_country",
        "company_name",
    ]
    return top_links.select("rank", *columns).orderBy("rank").limit(n)


def above_average_inventors(
    inventors: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return inventors with more patents than the unrounded mean of all linked inventors."""
    counts = patent_counts(inventors, relationships, "inventor_id")
    totals = counts.agg(
        struct(F.sum("patent_count").alias("patents"), count("*").alias("inventors"))
    )
    total_patents = col("everyone.patents")
    total_inventors = col("everyone.inventors")
    return (
        counts.withColumn("everyone", totals.scalar())
        .filter(col("patent_count") > try_divide(total_patents, total_inventors))
        .select(
            *counts.columns,
            ratio_half_up(total_patents, total_inventors, 2).alias("avg_all_inventors")
        )
    )


def inventor_ranks(
    inventors: DataFrame, relationships: DataFrame, excluded: Sequence[str] = (UNKNOWN,)
) -> DataFrame:
    """Return each inventor's country rank, global dense rank and productivity quartile."""
    counts = patent_counts(
        filter_by_country(inventors, excluded), relationships, "inventor_id"
    )
    numbered = add_row_number(counts, [desc("patent_count"), "inventor_id"], "position")
    country_ranks = rank_distinct_counts(numbered, ["country"], "patent_count").select(
        "country", "patent_count", col("rank").alias("country_rank")
    )
    global_ranks = rank_distinct_counts(numbered, [], "patent_count").select(
        "patent_count",
        col("dense_rank").alias("global_rank"),
        total("holders").alias("ranked"),
    )
    ranks = broadcast_if_small(
        *materialize_counted(country_ranks.join(global_ranks, "patent_count"))
    )
    return skew_join(numbered, ranks, ["country", "patent_count"]).select(
        "inventor_id",
        "country",
        "name",
        "patent_count",
        "country_rank",
        "global_rank",
        ntile_from_position(col("position"), col("ranked"), 4).alias("quartile"),
    )
