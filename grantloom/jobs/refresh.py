"""End-to-end pipeline from raw files to the report, resumable at every stage."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from grantloom.jobs.ingest import RAW_FILES, REQUIRED_TABLES, write_clean_files
from grantloom.jobs.load import load_tables
from grantloom.jobs.reports import patent_report, read_report
from grantloom.sources import files
from grantloom.sources.scratch import output_folder
from grantloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession, raw_folder: str, output: str | None = None
) -> DataFrame:
    """Run the ingest, load and report stages, skipping any already completed for this delivery.

    Report files are written to ``output``, alongside the ``clean``, ``warehouse`` and ``progress``
    directories. A stage is checkpointed only on success, so partial output is never treated as
    complete. If any raw file changes, the checkpoint is reset before anything is overwritten.
    """
    folder = output_folder(spark, output)
    clean_folder = f"{folder}/clean"
    warehouse_folder = f"{folder}/warehouse"
    stages = {
        # Skip the raw row counts, which the report does not use.
        "ingest": lambda: write_clean_files(spark, raw_folder, clean_folder, ()),
        "load": lambda: load_tables(spark, clean_folder, warehouse_folder),
        "report": lambda: patent_report(spark, warehouse_folder, folder),
    }
    checkpoint = Warehouse(spark, f"{folder}/progress")
    fingerprint = _fingerprint_delivery(spark, raw_folder)
    if checkpoint.note("delivery") != fingerprint:
        with checkpoint.update() as update:
            update.note("delivery", fingerprint)
            update.note("finished", [])
    for stage, run_stage in stages.items():
        if stage in checkpoint.note("finished"):
            log.info("The stage '%s' is already finished.", stage)
            continue
        run_stage()
        with checkpoint.update() as update:
            update.note("finished", [*checkpoint.note("finished"), stage])
    return read_report(spark, folder)


def _fingerprint_delivery(spark: SparkSession, raw_folder: str) -> str:
    """Compute a delivery's fingerprint from its file paths, sizes and modification times."""
    files_df = files.list_data_files(
        spark, *(f"{raw_folder}/{RAW_FILES[t]}" for t in REQUIRED_TABLES)
    )
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64(*files_df.columns))
    ).first()
    return f"{count}:{digest}"
