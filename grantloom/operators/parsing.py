"""Parse and validate records from delimited files whose headers vary by file.

``records`` has ``line_no``, ``file_name`` and a binary ``content`` column holding one full record.
Empty records are skipped, and the first non-empty record of each file is its header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    min_by,
    size,
    transform,
    when,
)

from grantloom.functions.fields import split_fields, unquote
from grantloom.functions.text import MISSING_MARKERS, null_if_missing
from grantloom.operators.joins import skew_join
from grantloom.operators.numbering import add_group_row_number


def _parse_fields(column: str, separator: str) -> Column:
    return split_fields(make_valid_utf8(col(column).cast("string")), separator)


def _is_data_record() -> Column:
    return (length("content") > 0) & (col("line_no") > col("header_line"))


def parse_headers(
    records: DataFrame, required: Sequence[str], separator: str = "\t"
) -> DataFrame:
    """Return each file's ``header_line``, ``header`` names and ``missing`` required columns."""
    non_empty_line_no = when(length("content") > 0, col("line_no"))
    column_names = transform(_parse_fields("header", separator), unquote)
    return (
        records.groupBy("file_name")
        .agg(
            F.min(non_empty_line_no).alias("header_line"),
            min_by("content", non_empty_line_no).alias("header"),
        )
        .withColumn("header", coalesce(column_names, array()))
        .withColumn("missing", array_except(lit(list(required)), "header"))
    )


def select_fields(
    records: DataFrame,
    headers: DataFrame,
    columns: Sequence[str],
    separator: str = "\t",
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Select ``file_name``, ``line_no`` and ``columns`` from files with all required columns.

    Short records are padded with nulls, extra fields are ignored and invalid bytes become
    U+FFFD. Empty fields and missing-value markers become null.
    """
    field_indices = array(
        *(array_position("header", name).cast("int") - 1 for name in columns)
    )
    valid_headers = headers.filter(size("missing") == 0).select(
        "file_name", "header_line", field_indices.alias("places")
    )
    parsed_columns = [
        null_if_missing(unquote(get("fields", get("places", index))), markers).alias(
            name
        )
        for index, name in enumerate(columns)
    ]
    return (
        skew_join(records, valid_headers, "file_name")
        .filter(_is_data_record())
        .withColumn("fields", _parse_fields("content", separator))
        .select("file_name", "line_no", *parsed_columns)
    )


def number_records(parsed: DataFrame) -> DataFrame:
    """Replace ``line_no`` with ``record_no``, a 1-based row number within each file."""
    columns = [name for name in parsed.columns if name not in ("file_name", "line_no")]
    numbered = add_group_row_number(parsed, "file_name", ["line_no"], "record_no")
    return numbered.select("file_name", "record_no", *columns)


def audit_files(
    records: DataFrame, headers: DataFrame, separator: str = "\t"
) -> DataFrame:
    """Report each file's missing columns and its counts of short, long and non-UTF-8 records."""
    layouts = headers.select(
        "file_name",
        "header_line",
        size("header").alias("width"),
        array_join("missing", ",").alias("missing_columns"),
    )
    field_count_diff = size(_parse_fields("content", separator)) - col("width")
    record_checks = skew_join(records, layouts, "file_name").select(
        "file_name",
        (col("missing_columns") == "").alias("accepted"),
        "missing_columns",
        when(_is_data_record(), field_count_diff).alias("surplus"),
        (_is_data_record() & ~is_valid_utf8(col("content").cast("string"))).alias(
            "bad_bytes"
        ),
    )
    return record_checks.groupBy("file_name", "accepted", "missing_columns").agg(
        count("surplus").alias("records"),
        count_if(col("surplus") < 0).alias("short_records"),
        count_if(col("surplus") > 0).alias("long_records"),
        count_if("bad_bytes").alias("bad_byte_records"),
    )
