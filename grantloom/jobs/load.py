"""Load clean CSV files into the four warehouse tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from grantloom.errors import DuplicateKeyError
from grantloom.jobs.clean import clean_file
from grantloom.jobs.merge import recount_years
from grantloom.model import PRIMARY_KEYS, WAREHOUSE_TABLES
from grantloom.operators.joins import union_all
from grantloom.operators.numbering import add_row_number, limit_by_key
from grantloom.operators.quality import profile_columns, find_duplicate_primary_keys
from grantloom.session import run_concurrently
from grantloom.sources.delimited import read_clean_csv
from grantloom.sources.scratch import Scratch, materialize, output_folder
from grantloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_tables(
    spark: SparkSession, clean_folder: str, location: str, cap: int | None = None
) -> Warehouse:
    """Atomically replace all four tables and register them as SQL views.

    A duplicate primary key aborts the load and leaves the existing tables unchanged. If ``cap`` is
    set, only the first ``cap`` rows of each file are loaded, which can break referential integrity.
    """
    warehouse = Warehouse(spark, location)
    with Scratch(spark), warehouse.update(keep_previous=False) as update:

        def load_table(table: str) -> None:
            df = read_clean_csv(spark, clean_file(clean_folder, table), table)
            if cap is not None:
                df = limit_by_key(materialize(df), cap, "line_no")
            df = df.drop("line_no")
            if table == "relationships":
                update.replace(table, add_row_number(df, [], "id"))
            else:
                _validate_unique_keys(table, update.replace(table, df))

        run_concurrently(spark, load_table, WAREHOUSE_TABLES)
        if "yearly_counts" in warehouse:
            recount_years(update)
    warehouse.register_views()
    log.info("The warehouse at %s is ready.", location)
    return warehouse


def _validate_unique_keys(table: str, df: DataFrame) -> None:
    if (
        duplicates := find_duplicate_primary_keys(table, df)
        .orderBy("key_value")
        .take(5)
    ):
        examples = ", ".join(f"{row.key_value!r} ({row.n} times)" for row in duplicates)
        raise DuplicateKeyError(
            f"Nothing was loaded. '{table}' repeats keys such as {examples}."
        )


def load_warehouse(
    spark: SparkSession,
    clean_folder: str,
    output: str | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Reload the warehouse tables from clean CSV files and return a profile of each column."""
    warehouse = load_tables(spark, clean_folder, output_folder(spark, output), cap)

    def profile_table(table: str) -> DataFrame:
        # The load already validated key uniqueness, except for the generated relationship IDs.
        unique_columns = [] if table == "relationships" else [PRIMARY_KEYS[table]]
        return profile_columns(table, warehouse[table], unique_columns)

    return union_all(map(profile_table, WAREHOUSE_TABLES))
