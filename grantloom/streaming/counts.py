"""Incrementally maintain exact counts, regardless of arrival order or batch boundaries.

See :class:`grantloom.streaming.feed.Feed` for the arguments. Deduplication state is keyed by
(group, patent), so a large group's state is distributed across all partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    lit,
    max_by,
    when,
)

from grantloom.functions.codes import section_category
from grantloom.functions.dates import valid_date, week_start
from grantloom.functions.numbers import ratio_half_up
from grantloom.functions.text import non_empty, strip
from grantloom.model import UNKNOWN
from grantloom.operators.categories import primary_classes
from grantloom.operators.cleaning import filter_valid_patent_ids
from grantloom.operators.joins import skew_join
from grantloom.operators.links import filter_by_country
from grantloom.operators.ranking import top_n, total
from grantloom.operators.shares import percent_of_total
from grantloom.plans import fragments as sql
from grantloom.plans.technology import CATEGORY_SUMMARY_SQL
from grantloom.sources.scratch import materialize
from grantloom.sources.warehouse import Update
from grantloom.streaming.feed import BATCH_BYTES, Feed, dedupe_stream


def _union_with_stored(feed: Feed, table: str, df: DataFrame) -> DataFrame:
    """Union ``df`` with the same columns of the table's last committed version, if any."""
    return (
        df.unionByName(feed.store[table].select(df.columns))
        if table in feed.store
        else df
    )


def _count_new_patents(links: DataFrame, group_col: str) -> DataFrame:
    """Emit a ``patent_count`` of 1 for each (group, patent) pair not seen in an earlier batch."""
    new_pairs = dedupe_stream(links.select("id", group_col, "patent_id"), "id")
    return new_pairs.select(group_col, lit(1).alias("patent_count"))


def _sum_patent_counts(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy(group_col).agg(F.sum("patent_count").alias("patent_count"))


def stream_weekly_grants(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain ``weekly_grants``: record and distinct patent counts per grant week."""
    feed = Feed(spark, location, output, interval, batch_bytes)
    grants = (
        filter_valid_patent_ids(feed.stream("raw_patent"))
        .select(
            "line_no",
            week_start(valid_date("patent_date")).alias("week_start"),
            strip("patent_id").alias("patent_id"),
        )
        .filter(col("week_start").isNotNull())
    )
    patent_deltas = dedupe_stream(grants, "line_no").select(
        "week_start", lit(0), lit(1)
    )
    deltas = grants.select("week_start", lit(1), lit(0)).union(patent_deltas)

    def merge_batch(batch_df: DataFrame, update: Update) -> None:
        by_week = _union_with_stored(feed, "weekly_grants", batch_df).groupBy(
            "week_start"
        )
        update.replace(
            "weekly_grants", by_week.sum("records", "patents").toDF(*batch_df.columns)
        )

    feed.run(
        "weekly_grants", deltas.toDF("week_start", "records", "patents"), merge_batch
    )
    return feed.store["weekly_grants"]


STREAM_WEEKLY_GRANTS_SQL = f"""
SELECT date_trunc('week', day)::DATE AS week_start, count(*) AS records,
       count(DISTINCT id) AS patents
FROM (SELECT {sql.parsed_date("patent_date")} AS day, {sql.stripped("patent_id")} AS id
      FROM raw_patent)
WHERE day IS NOT NULL AND id <> '' GROUP BY ALL
"""


def stream_company_counts(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    n: int = 20,
) -> DataFrame:
    """Maintain ``company_counts`` and ``top_companies``; return the counts with ranks.

    Companies are a static table: links whose company ID is missing on arrival are not counted.
    """
    feed = Feed(spark, location, output, interval, batch_bytes)
    companies = feed.source["companies"]
    company_links = feed.stream("relationships").filter(non_empty("company_id"))

    def merge_batch(batch_df: DataFrame, update: Update) -> None:
        new_counts = _sum_patent_counts(batch_df, "company_id")
        if "company_counts" in feed.store:
            old_counts = feed.store.matching("company_counts", batch_df, "company_id")
            new_counts = _sum_patent_counts(
                new_counts.unionByName(old_counts.drop("name")), "company_id"
            )
        new_counts = materialize(companies.join(new_counts, "company_id"))
        update.upsert("company_counts", new_counts, "company_id")
        # Counts only increase, so the new top N comes from the previous top N or updated companies.
        candidates = (
            _union_with_stored(feed, "top_companies", new_counts)
            .groupBy("company_id")
            .agg(
                *(
                    max_by(name, "patent_count").alias(name)
                    for name in ("name", "patent_count")
                )
            )
        )
        update.replace(
            "top_companies", top_n(candidates, n, desc("patent_count"), "company_id")
        )

    feed.run(
        "company_counts", _count_new_patents(company_links, "company_id"), merge_batch
    )
    ranks = broadcast(feed.store["top_companies"].select("company_id", "rank"))
    return feed.store["company_counts"].join(ranks, "company_id", "left")


STREAM_COMPANY_COUNTS_SQL = f"""
SELECT counts.*, rank
FROM {sql.COMPANY_COUNTS} counts LEFT JOIN {sql.leading_companies(20)} USING (company_id)
"""


def stream_country_shares(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain ``country_shares``: each country's count and share of patents with an inventor."""
    feed = Feed(spark, location, output, interval, batch_bytes)
    countries = filter_by_country(feed.source["inventors"], [UNKNOWN]).select(
        "inventor_id", "country"
    )
    links = (
        feed.stream("relationships").filter(non_empty("inventor_id")).drop("company_id")
    )
    country_links = skew_join(links, countries, "inventor_id", "left").drop(
        "inventor_id"
    )
    # Every link is also counted under a null country, which represents the global total.
    rollup_keys = explode(array_distinct(array("country", lit(None))))
    country_patents = feed.relay("located_links", country_links).withColumn(
        "country", rollup_keys
    )

    def merge_batch(batch_df: DataFrame, update: Update) -> None:
        totals = _sum_patent_counts(
            _union_with_stored(feed, "country_counts", batch_df), "country"
        )
        count = col("patent_count")
        is_global_total = col("country").isNull()
        share = ratio_half_up(count * 100, total(when(is_global_total, count)), 2)
        shares = update.replace("country_counts", totals).withColumn("share_pct", share)
        update.replace("country_shares", shares.filter(~is_global_total))

    feed.run(
        "country_shares", _count_new_patents(country_patents, "country"), merge_batch
    )
    return feed.store["country_shares"]


STREAM_COUNTRY_SHARES_SQL = f"SELECT * FROM {sql.COUNTRY_WORLD_SHARES}"


def stream_category_summary(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain ``category_summary``, reassigning patents whose primary class changes.

    The streaming state holds each patent's first class so far. ``patent_sections`` records the
    section it is counted under, so that count can be decremented on reassignment.
    """
    feed = Feed(spark, location, output, interval, batch_bytes)
    classes = primary_classes(feed.stream("raw_cpc").drop("cpc_class", "cpc_subclass"))
    sections = classes.select("patent_id", col("cpc_section").alias("section"))

    def merge_batch(batch_df: DataFrame, update: Update) -> None:
        deltas = batch_df.select("section", lit(1).alias("patent_count"))
        if "patent_sections" in feed.store:
            old_sections = feed.store.matching("patent_sections", batch_df, "patent_id")
            deltas = deltas.unionByName(
                old_sections.select("section", lit(-1).alias("patent_count"))
            )
        summary = (
            _sum_patent_counts(
                _union_with_stored(feed, "category_summary", deltas), "section"
            )
            .filter(col("section").isNotNull() & (col("patent_count") > 0))
            .select(
                "section", section_category("section").alias("category"), "patent_count"
            )
            .withColumn("share_pct", percent_of_total("patent_count", 2))
        )
        update.replace("category_summary", summary)
        update.upsert("patent_sections", batch_df, "patent_id")

    feed.run("category_summary", sections, merge_batch)
    return feed.store["category_summary"]


STREAM_CATEGORY_SUMMARY_SQL = (
    f"SELECT * EXCLUDE (pie_pct) FROM ({CATEGORY_SUMMARY_SQL})"
)
