"""I/O for delimited files with headers: raw TSV input and the cleaned CSV passed between jobs."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, struct, when
from pyspark.sql.types import DateType, IntegerType, StructField

from grantloom.errors import MissingColumnError
from grantloom.functions.dates import year_number
from grantloom.functions.text import MISSING_MARKERS
from grantloom.model import SCHEMAS
from grantloom.operators.joins import broadcast_if_small
from grantloom.operators.parsing import parse_headers, select_fields
from grantloom.sources import files
from grantloom.sources.records import read_records
from grantloom.sources.scratch import materialize

log = logging.getLogger(__name__)


def read_tsv(
    spark: SparkSession, path: str, columns: Sequence[str], **options
) -> DataFrame:
    """Read tab-separated files using :func:`read_delimited`."""
    return read_delimited(spark, path, columns, "\t", **options)


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    separator: str,
    *,
    optional: Sequence[str] = (),
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read a UTF-8 file or a directory of part files into ``line_no`` and string columns.

    Line endings may be LF, CRLF or mixed, and quoted text is preserved. ``line_no`` follows record
    order, with part files sorted by name, and may have gaps. Columns are matched by exact name
    against each file's header, and missing ``optional`` columns are null. Short records are padded,
    extra fields are ignored, invalid bytes become U+FFFD, and empty fields and ``markers`` become
    null.
    """
    required = [name for name in columns if name not in optional]
    records = read_records(spark, path, separator)
    headers = materialize(
        parse_headers(records.filter("is_first"), required, separator)
    )
    header_error = when(size("missing") > 0, struct("file_name", "missing"))
    header_count, first_error = headers.agg(count("*"), F.min(header_error)).first()
    if first_error or not header_count:
        name, missing = first_error or ("its data", required)
        raise MissingColumnError(
            f"At {path}, the header of {name} lacks: {', '.join(missing)}."
        )
    df = select_fields(
        records, broadcast_if_small(headers, header_count), columns, separator, markers
    )
    # Exclude the first header from the numbering so that data records start at 1.
    return df.withColumn("line_no", col("line_no") - 1).drop("file_name")


def write_csv(
    df: DataFrame, path: str, separator: str = ",", mode: str = "overwrite"
) -> None:
    """Write UTF-8 CSV part files with headers. Null and ``''`` are both written as empty fields."""
    df.write.csv(
        path,
        mode=mode,
        sep=separator,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_clean_csv(spark: SparkSession, path: str, table: str, **options) -> DataFrame:
    """Read a cleaned CSV using a warehouse table's schema, adding ``line_no`` and omitting ``id``.

    Unparseable dates and years become null, and the patent ``type`` column is optional. If the
    input is missing, log a warning and return an empty DataFrame.
    """
    fields = [field for field in SCHEMAS[table] if field.name != "id"]
    if not files.exists(spark, path):
        log.warning(
            "There is no clean input at %s, so '%s' will be empty.", path, table
        )
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in fields
        )
        return spark.range(0).select(col("id").alias("line_no"), *null_columns)
    columns = [field.name for field in fields]
    raw_df = read_delimited(spark, path, columns, ",", optional=["type"], **options)
    return raw_df.select(
        "line_no", *(_cast_field(field).alias(field.name) for field in fields)
    )


def _cast_field(field: StructField) -> Column:
    if field.dataType == IntegerType():
        return year_number(field.name)
    if field.dataType == DateType():
        return col(field.name).try_cast("date")
    return col(field.name)
