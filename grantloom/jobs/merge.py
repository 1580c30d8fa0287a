"""Merge a delivery into existing tables without a full reload.

Each job reads the warehouse at ``location`` and the raw tables at ``delivery``, which defaults
to ``location``. Results are written to ``output``, where subsequent merges build on them.
``location`` is modified only if it is also the ``output``. Each job commits its tables atomically.

The first merge writes the full table. Subsequent merges rewrite only the affected partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from grantloom.jobs import clean
from grantloom.model import NO_LOCATION, PRIMARY_KEYS, RAW_COLUMNS, UNKNOWN, Tables
from grantloom.operators import merges
from grantloom.operators.categories import primary_category
from grantloom.operators.links import patent_years
from grantloom.operators.series import yearly_counts
from grantloom.plans import fragments as sql
from grantloom.plans.technology import load_primary_categories
from grantloom.session import run_concurrently
from grantloom.sources import files
from grantloom.sources.delimited import read_tsv
from grantloom.sources.scratch import Scratch, materialize
from grantloom.sources.warehouse import Update, Warehouse


def open_merge(
    spark: SparkSession, location: str, output: str | None, delivery: str | None
) -> tuple[Warehouse, Warehouse]:
    """Return the target warehouse and the delivery's raw tables for a merge."""
    source = Warehouse(spark, location)
    return source.working_copy(output), (
        Warehouse(spark, delivery) if delivery else source
    )


def _upsert(
    update: Update, table: str, incoming_df: DataFrame, placeholders: Sequence[str] = ()
) -> DataFrame:
    """Upsert by key, write ``<table>_changes``, and return the table with a ``change`` column."""
    key = PRIMARY_KEYS[table]
    diff_df = merges.diff_delivery(update.tables[table], incoming_df, key, placeholders)
    changes_df = update.replace(f"{table}_changes", diff_df)
    upserts_df = changes_df.filter(col("change") != "unchanged").drop("change")
    return merges.label_changes(update.upsert(table, upserts_df, key), changes_df, key)


def recount_years(update: Update) -> None:
    """Recompute ``yearly_counts`` from ``patents``, including the update's pending changes."""
    update.replace("yearly_counts", yearly_counts(update.tables["patents"]))


def merge_patents(update: Update, raw: Tables) -> DataFrame:
    """Run the merge step of :func:`upsert_patents` and refresh ``yearly_counts`` if it exists."""
    incoming_df = merges.empty_to_null(
        clean.clean_table(raw, "patents"), "title", "abstract", "type"
    )
    merged_df = _upsert(update, "patents", incoming_df)
    if "yearly_counts" in update.tables:
        recount_years(update)
    return merged_df


def merge_parties(update: Update, raw: Tables) -> dict[str, DataFrame]:
    """Run the merge step of :func:`upsert_parties`."""

    def merge_table(table: str) -> DataFrame:
        return _upsert(
            update, table, clean.clean_table(raw, table), (UNKNOWN, NO_LOCATION)
        )

    return run_concurrently(
        update.tables.spark, merge_table, ("inventors", "companies")
    )


def merge_links(update: Update, raw: Tables) -> DataFrame:
    """Run the merge step of :func:`replace_patent_links`."""
    existing_df = update.tables["relationships"]
    incoming_df = clean.clean_table(raw, "relationships")
    return update.upsert(
        "relationships",
        merges.bridge_to_relationships(existing_df, incoming_df),
        "patent_id",
    )


def merge_classes(update: Update, raw: Tables) -> DataFrame:
    """Run the merge step of :func:`replace_patent_classes`. Returns the new ``patent_categories``."""
    merged_df = update.upsert("raw_cpc", raw["raw_cpc"], "patent_id")
    return update.replace("patent_categories", primary_category(merged_df))


def upsert_patents(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert incoming patents, overwriting all columns of matched rows."""
    target, raw = open_merge(spark, location, output, delivery)
    with target.update() as update:
        return merge_patents(update, raw)


UPSERT_PATENTS_SQL = f"""
WITH delivered AS (
    SELECT * REPLACE (nullif(title, '') AS title, nullif(abstract, '') AS abstract,
                      nullif(type, '') AS type)
    FROM ({clean.CLEAN_PATENTS_SQL}))
SELECT *, CASE WHEN patent_id NOT IN (SELECT patent_id FROM patents) THEN 'inserted'
               WHEN patent_id IN (SELECT patent_id FROM (FROM delivered INTERSECT FROM patents))
               THEN 'unchanged' ELSE 'updated' END AS change
FROM delivered
UNION ALL SELECT *, 'kept' FROM patents ANTI JOIN delivered USING (patent_id)
"""


def upsert_parties(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert incoming inventors and companies. Placeholders never overwrite existing values."""
    target, raw = open_merge(spark, location, output, delivery)
    with target.update() as update:
        merged_tables = merge_parties(update, raw)
    inventors, companies = (
        merged_tables[table]
        .withColumnRenamed(PRIMARY_KEYS[table], "party_id")
        .select(lit(party).alias("party"), "*")
        for table, party in (("inventors", "inventor"), ("companies", "company"))
    )
    return inventors.unionByName(companies, allowMissingColumns=True)


def _parties_sql(inventors: str, companies: str) -> str:
    return f"""(
    SELECT 'inventor' AS party, inventor_id AS party_id, name, country FROM {inventors}
    UNION ALL SELECT 'company', company_id, name, NULL FROM {companies})"""


def _merged_value_sql(column: str) -> str:
    return f"""(CASE WHEN s.party IS NULL OR d.{column} NOT IN ('Unknown', 'UNKNOWN')
                     THEN d.{column} ELSE s.{column} END)"""


UPSERT_PARTIES_SQL = f"""
SELECT party, party_id, {_merged_value_sql("name")} AS name, {_merged_value_sql("country")} AS country,
       CASE WHEN s.party IS NULL THEN 'inserted' WHEN d.party IS NULL THEN 'kept'
            WHEN {_merged_value_sql("name")} IS DISTINCT FROM s.name
              OR {_merged_value_sql("country")} IS DISTINCT FROM s.country THEN 'updated'
            ELSE 'unchanged' END AS change
FROM {_parties_sql("inventors", "companies")} s
FULL JOIN {_parties_sql(f"({clean.CLEAN_INVENTORS_SQL})", f"({clean.CLEAN_COMPANIES_SQL})")} d
    USING (party, party_id)
"""


def replace_patent_links(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Replace the relationships of each patent in the delivery and return the merged table."""
    target, raw = open_merge(spark, location, output, delivery)
    with Scratch(spark), target.update() as update:
        return merge_links(update, raw)


def replace_patent_classes(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Replace the CPC classes of each patent in the delivery and return the category changes.

    ``delivery`` may also be a classification TSV file. Patents absent from the delivery keep
    their classes. Changes are immediately visible to the category queries.
    """
    target, raw = open_merge(spark, location, output, delivery)
    if delivery and "raw_cpc" not in raw:
        raw = {
            "raw_cpc": materialize(read_tsv(spark, delivery, RAW_COLUMNS["raw_cpc"]))
        }
    empty_df = primary_category(raw["raw_cpc"].limit(0))
    before_df = load_primary_categories(target) if "raw_cpc" in target else empty_df
    with target.update() as update:
        return merges.detect_class_changes(
            before_df, merge_classes(update, raw), raw["raw_cpc"]
        )


def update_yearly_counts(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Incrementally update ``yearly_counts`` and return the additions and removals per year.

    ``counted_years`` tracks the year each patent is counted under, so reapplying a delivery that
    has not been merged yet is idempotent. If a load or merge has changed the ``patents`` table,
    the counts are first rebuilt from it.
    """
    target, raw = open_merge(spark, location, output, delivery)
    if target.note("counted_patents") != target.version_of("patents"):
        with target.update() as update:
            update.replace("counted_years", patent_years(target["patents"], None))
            recount_years(update)
            update.note("counted_patents", target.version_of("patents"))

    with Scratch(spark) as scratch, target.update() as update:
        changes_df = materialize(
            merges.detect_year_changes(target["counted_years"], raw["raw_patent"])
        )
        adjusted_df = scratch.keep(
            merges.shift_yearly_counts(target["yearly_counts"], changes_df)
        )
        counts_df = adjusted_df.select("year", col("count_after").alias("patent_count"))
        update.upsert("counted_years", changes_df.drop("old_year"), "patent_id")
        update.replace("yearly_counts", counts_df.filter(col("patent_count") > 0))
    return adjusted_df


UPDATE_YEARLY_COUNTS_SQL = f"""
WITH delivered AS (
    SELECT stripped_id AS patent_id, year({sql.parsed_date("patent_date")})::INT AS year
    FROM {sql.FIRST_PATENT_RECORDS}),
merged AS (
    FROM delivered
    UNION ALL SELECT patent_id, year FROM patents ANTI JOIN delivered USING (patent_id))
SELECT year, count(patents.patent_id) AS count_before,
       count(*) FILTER (patents.patent_id IS NULL) AS added,
       count(*) FILTER (merged.patent_id IS NULL) AS removed,
       count(merged.patent_id) AS count_after
FROM patents FULL JOIN merged USING (patent_id, year)
WHERE year BETWEEN 1976 AND 2025 GROUP BY year
"""


def compact_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Compact each table into one directory for external tools and return the table locations."""
    warehouse = Warehouse(spark, location)
    fragmented = [
        name for name, folders in warehouse.folders_in_use().items() if len(folders) > 1
    ]
    if fragmented:
        with warehouse.update() as update:
            update.replace_all({name: warehouse[name] for name in fragmented})
    table_folders = [
        (name, folder) for name, (folder,) in warehouse.folders_in_use().items()
    ]
    return spark.createDataFrame(table_folders, "table_name string, folder string")


def find_orphaned_folders(spark: SparkSession, location: str) -> DataFrame:
    """List data directories from earlier runs that are no longer referenced by any table.

    Jobs clean up only their own writes. Delete these when no job is using the warehouse.
    """
    warehouse = Warehouse(spark, location)
    orphaned_folders = [
        (table, path)
        for table, active_folders in warehouse.folders_in_use().items()
        for name in files.matching_names(
            spark, f"{warehouse.location}/{table}/grantloom-*"
        )
        if (path := f"{warehouse.location}/{table}/{name}") not in active_folders
    ]
    return spark.createDataFrame(orphaned_folders, "table_name string, folder string")
