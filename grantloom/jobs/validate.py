"""Validate raw input and record rejected files and quarantined rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, explode, size

from grantloom.model import RAW_COLUMNS
from grantloom.operators import parsing
from grantloom.operators.quality import DELIVERY_KEYS, flag_invalid_lines
from grantloom.plans import fragments as sql
from grantloom.sources.delimited import write_csv
from grantloom.sources.records import read_records
from grantloom.sources.scratch import materialize, output_folder
from grantloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PATENT_COLUMNS = RAW_COLUMNS["raw_patent"]
_MAX_LOGGED_REJECTIONS = 20


def _read_raw_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``patent_file_lines`` table at ``location``, falling back to the raw files there."""
    tables = Warehouse(spark, location)
    if "patent_file_lines" in tables:
        return tables["patent_file_lines"]
    return read_records(spark, location)


def read_patent_files(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    columns: Sequence[str] = PATENT_COLUMNS,
) -> DataFrame:
    """Read standalone TSV files, resolving columns by header name and numbering records per file.

    Files missing a required column are rejected. ``refused_files.csv`` lists each rejected file
    and its missing columns, and the first few are also logged.
    """
    records_df = _read_raw_records(spark, location)
    headers_df = materialize(parsing.parse_headers(records_df, columns))
    rejected_df = headers_df.filter(size("missing") > 0).select(
        "file_name", array_join("missing", ",").alias("missing_columns")
    )
    report_path = f"{output_folder(spark, output)}/refused_files.csv"
    write_csv(rejected_df, report_path)
    for name, missing in rejected_df.take(_MAX_LOGGED_REJECTIONS):
        log.warning(
            "Refused %s, which lacks %s. All refusals are in %s.",
            name,
            missing,
            report_path,
        )
    return parsing.number_records(
        parsing.select_fields(records_df, headers_df, columns)
    )


def patent_file_audit(
    spark: SparkSession, location: str, columns: Sequence[str] = PATENT_COLUMNS
) -> DataFrame:
    """Audit files before ingestion for missing columns, field count mismatches and invalid bytes."""
    records_df = _read_raw_records(spark, location)
    return parsing.audit_files(
        records_df, materialize(parsing.parse_headers(records_df, columns))
    )


def quarantine_raw_rows(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Quarantine raw records that cleaning would drop or degrade, along with the reasons.

    Writes ``quarantine_<table>`` for each raw table, plus ``quarantine_counts``. Returns one row
    per record and reason.
    """
    delivery = Warehouse(spark, location)
    flagged_df = materialize(flag_invalid_lines(delivery))
    issues_df = flagged_df.select(
        "table_name", "line_no", explode("reasons").alias("reason")
    )
    outputs = {
        "counts": issues_df.groupBy("table_name", "reason").agg(
            count("*").alias("records")
        )
    }
    for table in DELIVERY_KEYS:
        reasons_df = flagged_df.filter(col("table_name") == table).drop("table_name")
        outputs[table] = delivery[table].join(reasons_df, "line_no")
    with Warehouse(spark, output_folder(spark, output)).update() as update:
        update.replace_all({f"quarantine_{name}": df for name, df in outputs.items()})
    return issues_df


_PATENT_ID_SQL = sql.stripped("patent_id")
_FIRST_RECORDS_SQL = sql.FIRST_PATENT_RECORDS
_LINKED_TABLES = ("raw_abstract", "raw_inventor", "raw_assignee")
_QUARANTINE_RULES = [
    (
        "no_patent_id",
        ("raw_patent", *_LINKED_TABLES),
        f"coalesce({_PATENT_ID_SQL}, '') = ''",
    ),
    ("no_key", ("raw_inventor",), "inventor_id IS NULL"),
    ("no_key", ("raw_assignee",), "assignee_id IS NULL"),
    ("no_key", ("raw_location",), "location_id IS NULL"),
    (
        "bad_date",
        ("raw_patent",),
        f"patent_date IS NOT NULL AND {sql.parsed_date('patent_date')} IS NULL",
    ),
    (
        "repeated_patent",
        ("raw_patent",),
        f"{_PATENT_ID_SQL} <> '' AND line_no NOT IN (SELECT line_no FROM {_FIRST_RECORDS_SQL})",
    ),
    (
        "unknown_patent",
        _LINKED_TABLES,
        f"{_PATENT_ID_SQL} <> '' AND {_PATENT_ID_SQL} NOT IN (SELECT stripped_id FROM {_FIRST_RECORDS_SQL})",
    ),
    (
        "unknown_location",
        ("raw_inventor",),
        "location_id IS NOT NULL"
        f" AND location_id NOT IN (SELECT location_id FROM {sql.FIRST_LOCATIONS})",
    ),
]

QUARANTINE_RAW_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, line_no, '{reason}' AS reason FROM {table} WHERE {condition}"
    for reason, tables, condition in _QUARANTINE_RULES
    for table in tables
)
