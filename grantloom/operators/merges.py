"""Detect the changes that a delivery makes to stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, year

from grantloom.functions.dates import valid_date
from grantloom.functions.text import non_empty, null_if_empty, strip
from grantloom.model import REPORT_YEARS, Years
from grantloom.operators.cleaning import dedupe_patent_records
from grantloom.operators.joins import split_by_bloom_filter, skew_join, union_all
from grantloom.operators.links import party_links
from grantloom.operators.numbering import add_row_number
from grantloom.sources.scratch import materialize


def empty_to_null(df: DataFrame, *columns: str) -> DataFrame:
    """Replace empty strings with null in ``columns``, matching how the warehouse stores them."""
    return df.withColumns({name: null_if_empty(name) for name in columns})


def diff_delivery(
    stored: DataFrame, delivered: DataFrame, key: str, placeholders: Sequence[str] = ()
) -> DataFrame:
    """Return the upserted row and ``change`` type for each delivered key.

    The change is ``inserted``, ``updated`` or ``unchanged``. Delivered values, including nulls,
    take precedence, except that ``placeholders`` never overwrite the values of an existing key.
    """
    value_columns = [name for name in stored.columns if name != key]
    # Prefilter the stored table so that a small delivery never triggers a full-table shuffle.
    matches, _ = split_by_bloom_filter(stored, delivered, key)
    before = col("before")

    def merge_value(name: str) -> Column:
        keep_stored = before.isNotNull() & col(name).isin(list(placeholders))
        return when(keep_stored, before[name]).otherwise(col(name))

    change = when(before.isNull(), "inserted").when(
        before == struct(*value_columns), "unchanged"
    )
    return (
        delivered.join(
            matches.select(key, struct(*value_columns).alias("before")), key, "left"
        )
        .withColumns({name: merge_value(name) for name in value_columns})
        .select(*stored.columns, change.otherwise("updated").alias("change"))
    )


def label_changes(merged: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Add ``change`` to a merged table, defaulting to ``kept`` for rows not in the delivery."""
    return merged.join(changes.select(key, "change"), key, "left").fillna(
        "kept", "change"
    )


def bridge_to_relationships(stored: DataFrame, bridge: DataFrame) -> DataFrame:
    """Deduplicate a cleaned bridge table and assign relationship ids above the stored maximum."""
    links = empty_to_null(bridge, "inventor_id", "company_id").distinct()
    max_id = stored.agg(coalesce(F.max("id"), lit(0))).scalar()
    return add_row_number(links, [], "id").withColumn("id", col("id") + max_id)


def detect_class_changes(
    before: DataFrame, after: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Return each patent's post-merge primary category, ``previous_section`` and ``change``.

    The change is ``kept`` for patents absent from ``delivered``, and otherwise ``inserted``,
    ``removed``, ``unchanged`` or ``updated``. Null ids are treated as a single patent.
    """

    def to_keyed_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(struct("patent_id").alias("key"), struct("*").alias(name))

    change = (
        when(isnull("named"), "kept")
        .when(isnull("before"), "inserted")
        .when(isnull("after"), "removed")
        .when(col("before") == col("after"), "unchanged")
        .otherwise("updated")
    )
    value_columns = (f"after.{name}" for name in after.columns if name != "patent_id")
    previous_section = col("before.section").alias("previous_section")
    return (
        to_keyed_struct(before, "before")
        .join(to_keyed_struct(after, "after"), "key", "full")
        .join(
            to_keyed_struct(delivered.select("patent_id").distinct(), "named"),
            "key",
            "left",
        )
        .select(
            "key.patent_id", *value_columns, previous_section, change.alias("change")
        )
    )


def detect_year_changes(stored_years: DataFrame, raw_patent: DataFrame) -> DataFrame:
    """Return ``patent_id``, ``year`` and ``old_year`` for delivered patents whose year changes.

    ``stored_years`` has ``patent_id`` and ``year``. New patents have a null ``old_year``.
    """
    delivered = dedupe_patent_records(raw_patent).select(
        "patent_id", year(valid_date("patent_date")).alias("year")
    )
    before = stored_years.select("patent_id", col("year").alias("old_year"))
    year_changed = ~col("year").eqNullSafe(col("old_year"))
    return delivered.join(before, "patent_id", "left").filter(year_changed)


def shift_yearly_counts(
    yearly: DataFrame, year_changes: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Return yearly patent counts: ``count_before``, ``added``, ``removed`` and ``count_after``."""
    zero, one = lit(0), lit(1)
    count_columns = ["count_before", "added", "removed"]
    count_dfs = [
        yearly.select("year", "patent_count", zero, zero),
        year_changes.select("year", zero, one, zero),
        year_changes.select("old_year", zero, zero, one),
    ]
    return (
        union_all(df.toDF("year", *count_columns) for df in count_dfs)
        .filter(col("year").between(*years))
        .groupBy("year")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn("count_after", col("count_before") + col("added") - col("removed"))
    )


def ownership_changes(raw_assignee: DataFrame, relationships: DataFrame) -> DataFrame:
    """Find owners ``gained`` or ``lost`` by patents with an owner in both delivery and warehouse.

    Links are filtered to the delivered patents first, so the cost scales with the delivery size.
    """
    owners = raw_assignee.select(strip("patent_id"), "assignee_id").toDF(
        "patent_id", "company_id"
    )
    delivered = party_links(owners, "company_id").filter(non_empty("patent_id"))

    def semi_join_on_patent(links: DataFrame, other: DataFrame) -> DataFrame:
        patent_ids = other.select("patent_id").distinct()
        return skew_join(links, patent_ids, "patent_id", "left_semi").distinct()

    before = materialize(
        semi_join_on_patent(party_links(relationships, "company_id"), delivered)
    )
    after = semi_join_on_patent(delivered, before)
    return (
        before.withColumn("stored", lit(True))
        .join(
            after.withColumn("delivered", lit(True)),
            ["patent_id", "company_id"],
            "full",
        )
        .filter(isnull("stored") | isnull("delivered"))
        .select(
            "patent_id",
            "company_id",
            when(col("delivered"), "gained").otherwise("lost").alias("change"),
        )
    )
