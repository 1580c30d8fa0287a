"""Read-only data quality checks for deliveries and the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
)

from grantloom.functions.dates import valid_date, week_start
from grantloom.functions.text import (
    company_name_key,
    is_blank,
    name_key,
    non_empty,
    compact_text_key,
    strip,
)
from grantloom.model import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REPORT_YEARS,
    UNKNOWN,
    Tables,
    Years,
)
from grantloom.operators.cleaning import clean_locations, dedupe_patent_records
from grantloom.operators.joins import skew_join, union_all
from grantloom.operators.links import filter_known_parties, party_links

DELIVERY_KEYS = {
    "raw_patent": "patent_id",
    "raw_abstract": "patent_id",
    "raw_inventor": "inventor_id",
    "raw_location": "location_id",
    "raw_assignee": "assignee_id",
}
# A task holds the distinct values of every column it profiles, so scan the largest separately.
_SEPARATELY_PROFILED_COLUMNS = {
    "patents": ("abstract",),
    "relationships": ("id", "inventor_id"),
}


def duplicate_keys(delivery: Tables) -> DataFrame:
    """Find duplicate keys in each raw table and count their distinct record ``versions``."""

    def find_duplicates(table: str, key: str) -> DataFrame:
        df = delivery[table].filter(col(key).isNotNull())
        value_columns = [
            name for name in df.columns if name not in ("line_no", "patent_id", key)
        ]
        return (
            df.groupBy(
                key, *(compact_text_key(name).alias(name) for name in value_columns)
            )
            .agg(count("*").alias("n"), F.min("line_no").alias("first_line"))
            .groupBy(lit(table).alias("table_name"), col(key).alias("key_value"))
            .agg(
                F.sum("n").alias("n"),
                F.min("first_line").alias("first_line"),
                count("*").alias("versions"),
            )
            .filter(col("n") > 1)
        )

    return union_all(
        find_duplicates(table, key) for table, key in DELIVERY_KEYS.items()
    )


def find_duplicate_primary_keys(table: str, df: DataFrame) -> DataFrame:
    """Return ``key_value`` and ``n`` for a warehouse table's duplicate non-null primary keys."""
    key = col(PRIMARY_KEYS[table])
    grouped = df.filter(key.isNotNull()).groupBy(key.alias("key_value"))
    return grouped.agg(count("*").alias("n")).filter(col("n") > 1)


def _flag_parent_keys(parent: DataFrame, key: str) -> DataFrame:
    return parent.select(key, lit(True).alias(f"{key}_found"))


def orphan_links(tables: Tables) -> DataFrame:
    """Count checked rows, orphan rows and orphan keys for each foreign key in relationships."""

    def count_orphans(key: str, parent: str) -> DataFrame:
        key_counts = tables["relationships"].filter(non_empty(key)).groupBy(key).count()
        orphan_rows = when(col(f"{key}_found").isNull(), col("count"))
        return key_counts.join(_flag_parent_keys(tables[parent], key), key, "left").agg(
            lit(key).alias("foreign_key"),
            coalesce(F.sum("count"), lit(0)).alias("checked_rows"),
            coalesce(F.sum(orphan_rows), lit(0)).alias("orphan_rows"),
            count(orphan_rows).alias("orphan_keys"),
        )

    return union_all(count_orphans(key, parent) for key, parent in FOREIGN_KEYS.items())


def broken_links(tables: Tables) -> DataFrame:
    """Return relationships with any non-empty foreign key missing from its parent table."""
    links = tables["relationships"]
    is_orphan = lit(False)
    for key, parent in FOREIGN_KEYS.items():
        links = skew_join(links, _flag_parent_keys(tables[parent], key), key, "left")
        is_orphan |= non_empty(key) & col(f"{key}_found").isNull()
    return links.filter(is_orphan).select(*tables["relationships"].columns)


def profile_columns(
    table: str, df: DataFrame, unique_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, null count and distinct count of each column.

    The caller must have verified ``unique_columns``, which are counted without deduplication.
    """
    text_keys = {
        name: compact_text_key(name) for name, dtype in df.dtypes if dtype == "string"
    }
    compacted = df.withColumns(text_keys)
    large_columns = [
        name
        for name in df.columns
        if name in _SEPARATELY_PROFILED_COLUMNS.get(table, ())
    ]
    profiles = [
        compacted.agg(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for name in large_columns
    ]
    if large_columns != df.columns:
        profiles.append(
            _profile_in_one_scan(compacted.drop(*large_columns), unique_columns)
        )
    return union_all(profiles).select(lit(table).alias("table_name"), "*")


def _profile_in_one_scan(df: DataFrame, unique_columns: Sequence[str]) -> DataFrame:
    exprs = {name: col(name).cast("string") for name in df.columns}
    exprs |= {
        name: when(col(name).isNotNull(), "")
        for name in exprs
        if name in unique_columns
    }
    unpivoted = df.withColumns(exprs).unpivot([], None, "name", "value")

    def sum_counts(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def build_profile(name: str) -> Column:
        in_column = col("name") == name
        is_null = col("value").isNull()
        distinct = (
            sum_counts(in_column & ~is_null)
            if name in unique_columns
            else count_if(in_column & ~is_null)
        )
        return struct(
            lit(name).alias("column_name"),
            sum_counts(in_column).alias("row_count"),
            sum_counts(in_column & is_null).alias("null_count"),
            distinct.alias("distinct_count"),
        )

    # End with a global aggregate so that an empty table still yields one row per column.
    profiles = array(*map(build_profile, df.columns)).alias("lines")
    return (
        unpivoted.groupBy("name", "value").count().agg(profiles).select(inline("lines"))
    )


def flag_invalid_lines(delivery: Tables) -> DataFrame:
    """Return ``table_name``, ``line_no`` and ``reasons`` for rows cleaning would drop or degrade.

    Only ids and dates are read, which keeps titles and abstracts out of the joins.
    """
    first_lines = dedupe_patent_records(delivery["raw_patent"]).select(
        col("patent_id").alias("stripped_id"), col("line_no").alias("first_line")
    )
    locations = _flag_parent_keys(
        clean_locations(delivery["raw_location"]), "location_id"
    )

    def validate_table(table: str) -> DataFrame:
        records = delivery[table]
        if "patent_id" in records.columns:
            stripped = records.withColumn("stripped_id", strip("patent_id"))
            records = skew_join(stripped, first_lines, "stripped_id", "left")
        if table == "raw_inventor":
            records = skew_join(records, locations, "location_id", "left")
        rules = _validation_rules(table)
        reasons = array(
            *(when(condition, reason) for reason, condition in rules.items())
        )
        return records.filter(greatest(lit(False), *rules.values())).select(
            lit(table).alias("table_name"),
            "line_no",
            array_compact(reasons).alias("reasons"),
        )

    return union_all(validate_table(table) for table in DELIVERY_KEYS)


def _validation_rules(table: str) -> dict[str, Column]:
    """Map each failure reason that applies to a table to the condition that triggers it."""
    no_patent_id = {"no_patent_id": is_blank("patent_id")}
    unknown_patent = {
        "unknown_patent": col("first_line").isNull() & ~is_blank("patent_id")
    }
    no_key = {"no_key": col(DELIVERY_KEYS[table]).isNull()}
    bad_date = col("patent_date").isNotNull() & valid_date("patent_date").isNull()
    is_duplicate = col("line_no") > col("first_line")
    no_location = col("location_id").isNotNull() & col("location_id_found").isNull()
    return {
        "raw_patent": no_patent_id
        | {"bad_date": bad_date, "repeated_patent": is_duplicate},
        "raw_abstract": no_patent_id | unknown_patent,
        "raw_inventor": no_patent_id
        | no_key
        | unknown_patent
        | {"unknown_location": no_location},
        "raw_location": no_key,
        "raw_assignee": no_patent_id | no_key | unknown_patent,
    }[table]


def yearly_coverage(tables: Tables, categories: DataFrame) -> DataFrame:
    """Count patents per ``year`` (including null) and how many have each attribute populated."""
    patents = tables["patents"].withColumn("abstract", ~is_blank("abstract"))
    details = {"class": categories}
    for party, table in (("inventor", "inventors"), ("company", "companies")):
        details[party] = filter_known_parties(
            tables["relationships"], tables[table], f"{party}_id"
        )
    for name, df in details.items():
        presence_flags = df.select("patent_id", lit(True).alias(name)).distinct()
        patents = patents.join(presence_flags, "patent_id", "left")
    counts = (count_if(name).alias(f"with_{name}") for name in ("abstract", *details))
    return patents.groupBy("year").agg(count("*").alias("patents"), *counts)


def grant_gaps(
    patents: DataFrame, years: Years = REPORT_YEARS, num_weeks: int = 13
) -> DataFrame:
    """Find each run of ``empty_weeks`` (Monday to Sunday) between two weeks with grants.

    ``expected_patents`` estimates the gap's patent count from the mean of the ``num_weeks``
    non-empty weeks on either side. The window processes only one row per week.
    """
    dated = patents.filter(col("year").between(*years) & col("filing_date").isNotNull())
    window = Window.orderBy("monday")
    rolling_mean = avg("count").over(window.rowsBetween(-num_weeks, num_weeks - 1))
    return (
        dated.groupBy(week_start("filing_date").alias("monday"))
        .count()
        .withColumn("first_day", date_add(lag("monday").over(window), 7))
        .withColumn("last_day", date_sub("monday", 1))
        .withColumn("empty_weeks", (datediff("monday", "first_day") / 7).cast("int"))
        .withColumn("expected_patents", col("empty_weeks") * rolling_mean)
        .filter("empty_weeks > 0")
        .drop("monday", "count")
    )


def inventor_namesakes(
    inventors: DataFrame, companies: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Count ``inventors`` and ``patents`` for names shared by multiple ids at a known company.

    Name matching ignores case and punctuation. ``joint_patents`` counts patents that list two or
    more of the ids together, which shows that those ids belong to different people.
    """
    named = inventors.filter(non_empty("inventor_id")).withColumn(
        "name_key", name_key("name")
    )
    named = named.filter(~col("name_key").isin("", UNKNOWN.lower()))
    links = skew_join(
        relationships.filter(non_empty("company_id")), named, "inventor_id"
    )
    keys = ["name_key", "company_id"]
    id_counts = links.groupBy(keys).agg(
        count_distinct("inventor_id").alias("inventors")
    )
    patent_counts = (
        links.groupBy(*keys, "patent_id")
        .agg((count_distinct("inventor_id") > 1).alias("joint"))
        .groupBy(keys)
        .agg(count("*").alias("patents"), count_if("joint").alias("joint_patents"))
    )
    return filter_known_parties(
        id_counts.filter("inventors > 1"), companies, "company_id"
    ).join(patent_counts, keys)


def company_name_variants(companies: DataFrame, relationships: DataFrame) -> DataFrame:
    """Count patents for names shared by multiple ids, ignoring case, punctuation and legal form."""
    normalized_name = company_name_key("name")
    named = companies.filter(non_empty("company_id")).withColumn(
        "name_key", normalized_name
    )
    duplicate_names = (
        named.groupBy("name_key")
        .agg(count("*").alias("companies"), count_distinct("name").alias("spellings"))
        .filter((col("companies") > 1) & ~col("name_key").isin("", UNKNOWN.lower()))
    )
    patent_counts = (
        skew_join(party_links(relationships, "company_id"), named, "company_id")
        .groupBy("name_key")
        .agg(count_distinct("patent_id").alias("patents"))
    )
    return duplicate_names.join(patent_counts, "name_key", "left").fillna(0, "patents")
