"""Ingest a delivery's TSV files into clean CSV files or raw tables."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from grantloom.jobs.clean import clean_file, clean_table
from grantloom.model import RAW_COLUMNS, WAREHOUSE_TABLES
from grantloom.operators.categories import primary_category
from grantloom.operators.joins import union_all
from grantloom.session import run_concurrently
from grantloom.sources import files
from grantloom.sources.delimited import read_tsv, write_csv
from grantloom.sources.records import count_records
from grantloom.sources.scratch import (
    Scratch,
    materialize,
    materialize_counted,
    output_folder,
)
from grantloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# File names in a bulk download of granted patents. Each may be a directory of part files.
RAW_FILES = {
    "raw_patent": "g_patent.tsv",
    "raw_abstract": "g_patent_abstract.tsv",
    "raw_inventor": "g_inventor_disambiguated.tsv",
    "raw_location": "g_location_disambiguated.tsv",
    "raw_assignee": "g_assignee_disambiguated.tsv",
    "raw_cpc": "g_cpc_current.tsv",
}
REQUIRED_TABLES = tuple(table for table in RAW_FILES if table != "raw_cpc")


def read_delivery(
    spark: SparkSession, raw_folder: str, tables: Iterable[str] = REQUIRED_TABLES
) -> dict[str, DataFrame]:
    """Read a delivery's files, failing on a missing file or column before anything is written."""

    def read_table(table: str) -> DataFrame:
        return read_tsv(spark, f"{raw_folder}/{RAW_FILES[table]}", RAW_COLUMNS[table])

    return run_concurrently(spark, read_table, tables)


def write_clean_files(
    spark: SparkSession,
    raw_folder: str,
    clean_folder: str,
    tables_to_count: Sequence[str] = REQUIRED_TABLES,
) -> dict[str, int]:
    """Overwrite the four clean CSV outputs and return raw row counts for ``tables_to_count``."""
    with Scratch(spark):
        raw = read_delivery(spark, raw_folder)

        def stage_table(table: str) -> tuple[DataFrame, int | None]:
            df = raw[table]
            return (
                materialize_counted(df)
                if table in tables_to_count
                else (materialize(df), None)
            )

        # Materialize so that each file is parsed once and cleaning reads only the columns it needs.
        staged = run_concurrently(spark, stage_table, raw)
        delivery = {table: df for table, (df, _) in staged.items()}

        def write_table(table: str) -> None:
            write_csv(clean_table(delivery, table), clean_file(clean_folder, table))

        run_concurrently(spark, write_table, WAREHOUSE_TABLES)
    log.info("Saved the clean files in %s.", clean_folder)
    return {
        table: count for table, (_, count) in staged.items() if table in tables_to_count
    }


def ingest_delivery(
    spark: SparkSession, raw_folder: str, output: str | None = None
) -> DataFrame:
    """Clean five raw files into four CSV outputs and return the input and output row counts."""
    folder = output_folder(spark, output)
    read_counts = write_clean_files(spark, raw_folder, folder)

    def count_saved(table: str) -> int:
        return count_records(spark, clean_file(folder, table), ",")

    counts = {
        "read": read_counts,
        "saved": run_concurrently(spark, count_saved, WAREHOUSE_TABLES),
    }
    rows = [
        (stage, *entry)
        for stage, by_table in counts.items()
        for entry in by_table.items()
    ]
    return spark.createDataFrame(rows, "stage string, dataset string, row_count long")


def store_delivery(
    spark: SparkSession, raw_folder: str, output: str | None = None
) -> DataFrame:
    """Write a delivery's files as raw tables for validation, merges and classification queries.

    Existing raw tables at ``output`` are overwritten, so write a partial delivery to a separate
    directory and merge it from there. If the optional classification file is present, each
    patent's category is precomputed in ``patent_categories``. Returns the row count per table.
    """
    has_classes = files.exists(spark, f"{raw_folder}/{RAW_FILES['raw_cpc']}")
    with Scratch(spark), Warehouse(
        spark, output_folder(spark, output)
    ).update() as update:
        raw = read_delivery(
            spark, raw_folder, RAW_FILES if has_classes else REQUIRED_TABLES
        )
        stored = update.replace_all(raw)
        if has_classes:
            stored |= update.replace_all(
                {"patent_categories": primary_category(stored["raw_cpc"])}
            )
    return union_all(
        df.agg(lit(table).alias("table_name"), F.count("*").alias("row_count"))
        for table, df in stored.items()
    )
