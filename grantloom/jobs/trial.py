"""Build row-capped or sampled warehouses for development."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from grantloom.model import PRIMARY_KEYS, WAREHOUSE_TABLES
from grantloom.operators import sampling
from grantloom.operators.joins import union_all
from grantloom.operators.leaders import row_count
from grantloom.operators.numbering import limit_by_key
from grantloom.operators.quality import broken_links
from grantloom.session import run_concurrently
from grantloom.sources.scratch import Scratch, materialize, output_folder
from grantloom.sources.warehouse import Warehouse

DEFAULT_CAP = 500_000
TRIAL_CAPS = (DEFAULT_CAP, 1000)


def write_capped_warehouse(
    source: Warehouse, location: str, cap: int | None = None
) -> DataFrame:
    """Write each table's first ``cap`` rows by key (all if None) and return per-table statistics."""
    with Scratch(source.spark), Warehouse(source.spark, location).update() as update:

        def write_table(table: str) -> DataFrame:
            return update.replace(
                table, limit_by_key(source[table], cap, PRIMARY_KEYS[table])
            )

        capped_tables = run_concurrently(source.spark, write_table, WAREHOUSE_TABLES)

    def summarize_table(table: str) -> DataFrame:
        orphan_count = (
            row_count(broken_links(capped_tables))
            if table == "relationships"
            else lit(0)
        )
        stats_df = capped_tables[table].agg(
            count("*").alias("rows_kept"), F.max(PRIMARY_KEYS[table]).alias("last_key")
        )
        return stats_df.select(
            lit(cap).cast("long").alias("cap"),
            lit(table).alias("table_name"),
            "rows_kept",
            (row_count(source[table]) - col("rows_kept")).alias("rows_cut"),
            col("last_key").cast("string"),
            orphan_count.cast("long").alias("broken_links"),
        )

    return union_all(summarize_table(table) for table in WAREHOUSE_TABLES)


def capped_load(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    caps: Sequence[int | None] = TRIAL_CAPS,
) -> DataFrame:
    """Write a ``cap_<n>`` warehouse for each row cap and count its orphaned relationships."""
    source = Warehouse(spark, location)
    folder = output_folder(spark, output)

    def write_subset(cap: int | None) -> DataFrame:
        return write_capped_warehouse(
            source, f"{folder}/{'whole' if cap is None else f'cap_{cap}'}", cap
        )

    return union_all(
        run_concurrently(spark, write_subset, dict.fromkeys(caps or [None])).values()
    )


def _cap_summary_sql(cap: int) -> str:
    subqueries = {
        t: f"(FROM {t} ORDER BY {key} LIMIT {cap})" for t, key in PRIMARY_KEYS.items()
    }
    is_orphaned = " OR ".join(
        f"({key} <> '' AND {key} NOT IN (SELECT {key} FROM {subqueries[table]}))"
        for table, key in PRIMARY_KEYS.items()
        if table != "relationships"
    )
    return " UNION ALL ".join(f"""
        SELECT {cap}::BIGINT AS cap, '{table}' AS table_name, count(*) AS rows_kept,
               (SELECT count(*) FROM {table}) - count(*) AS rows_cut, max({key})::TEXT AS last_key,
               count(*) FILTER ({is_orphaned if table == "relationships" else "false"}) AS broken_links
        FROM {subqueries[table]}""" for table, key in PRIMARY_KEYS.items())


CAPPED_LOAD_SQL = " UNION ALL ".join(_cap_summary_sql(cap) for cap in TRIAL_CAPS)


def consistent_sample(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write a year-stratified patent sample with all its relationships, inventors and companies.

    Unlike a row cap, this preserves referential integrity. Returns the sampled patents with their
    relationship counts in ``link_rows``.
    """
    source = Warehouse(spark, location)
    with Scratch(spark), Warehouse(
        spark, output_folder(spark, output)
    ).update() as update:
        sampled_df = materialize(
            sampling.sample_patents_by_year(source["patents"], one_in, seed)
        )
        sample = update.replace_all(sampling.patent_subset(source, sampled_df))
        update.replace_all(sampling.linked_parties(source, sample["relationships"]))
    link_counts_df = (
        sample["relationships"].groupBy("patent_id").agg(count("*").alias("link_rows"))
    )
    return (
        sample["patents"]
        .select("patent_id", "year")
        .join(link_counts_df, "patent_id", "left")
        .fillna(0, "link_rows")
    )
