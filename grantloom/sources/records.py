"""Parse delimited files of any size into records in parallel, with support for multiline values.

A record ends at an unquoted LF or CRLF. Spark's CSV reader either splits a file at every line
break or reads the whole file in one task. This module reads plain lines and tracks the quote state
of each input split twice: once assuming it starts outside a quoted value, and once inside.
Propagating the end states from split to split resolves the actual start state. Only the small
split summary table is exchanged, and only the lines of multiline records are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    lag,
    last,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    some,
    sort_array,
    struct,
    when,
    xxhash64,
)

from grantloom.errors import GrantloomError
from grantloom.functions.fields import ends_inside_quotes
from grantloom.operators.joins import broadcast_if_small
from grantloom.operators.ranking import sum_preceding
from grantloom.sources import files, quote_states
from grantloom.sources.scratch import materialize

# Maximum record size in bytes. Anything larger is treated as an unclosed quote.
LONGEST_RECORD = 256 << 20

_SPLIT_KEYS = ["file_name", "split_start"]


def read_records(spark: SparkSession, path: str, separator: str = "\t") -> DataFrame:
    """Read a file or directory as records with ``line_no``, ``file_name`` and binary ``content``.

    ``line_no`` is the record's starting line, numbered across all files in name order.
    ``is_first`` flags the first non-empty record of each file.
    """
    files.require_paths(spark, path)
    lines = materialize(_read_lines(spark, path, separator))
    splits = materialize(_summarize_splits(lines))
    oversized_record_file = when(col("open_bytes") > LONGEST_RECORD, col("file_name"))
    split_count, malformed_file, any_starts_inside, headers_on_first_line = splits.agg(
        count("*"),
        F.min(oversized_record_file),
        some("starts_inside"),
        every("header_on_top"),
    ).first()
    if malformed_file:
        raise GrantloomError(
            f"A quote in {malformed_file} is not closed within {LONGEST_RECORD} bytes."
        )

    # Filters on a stored column are pushed down to the Parquet scan, skipping non-matching pages.
    quote_state = _resolve_quote_state() if any_starts_inside else col("if_outside")
    # The record index is null except on lines of multiline records.
    record_index = col("records_before") + quote_state["ended"]
    line_in_file = col("row_id") - col("first_row_id") + col("lines_before")
    numbered_lines = lines.join(
        broadcast_if_small(splits, split_count), _SPLIT_KEYS
    ).select(
        (col("first_line") + line_in_file).alias("line_no"),
        "file_name",
        (coalesce(record_index, line_in_file) == col("empty_lines_on_top")).alias(
            "is_first"
        ),
        "on_top",
        "text",
        record_index.alias("record"),
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "text")))
    multiline_df = (
        numbered_lines.filter(col("record").isNotNull())
        .groupBy("file_name", "is_first", "record")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines["text"], "\n").alias("text"),
        )
    )
    content = _strip_carriage_return(col("text")).alias("content")
    single_line_df = numbered_lines.filter(col("record").isNull())
    if headers_on_first_line:
        # The values are unchanged, but a header lookup now scans only each split's first page.
        single_line_df = single_line_df.withColumn(
            "is_first", col("is_first") & col("on_top")
        )
        multiline_df = multiline_df.withColumn("is_first", lit(False))
    records = single_line_df.drop("on_top").unionByName(multiline_df)
    return records.select("line_no", "file_name", content, "is_first")


def count_records(spark: SparkSession, path: str, separator: str = "\t") -> int:
    """Count non-empty records, excluding headers, in one pass without materializing the text."""
    files.require_paths(spark, path)
    splits = _summarize_splits(_read_lines(spark, path, separator))
    unterminated = max_by("ends_inside", "split_start").cast("long")
    per_file = splits.groupBy("file_name").agg(
        (F.sum("filled") + unterminated).alias("records")
    )
    return per_file.filter("records > 0").agg(F.sum(col("records") - 1)).first()[0] or 0


def _read_lines(spark: SparkSession, path: str, separator: str) -> DataFrame:
    text = col("text")
    has_no_quotes = ~text.contains('"')
    open_if_outside = ~has_no_quotes & ends_inside_quotes(text, separator)
    open_if_inside = has_no_quotes | ends_inside_quotes(
        concat(lit('"'), text), separator
    )
    state_udf = arrow_udf(quote_states.follow_splits, quote_states.STATES)
    return (
        spark.read.text(path, lineSep="\n")
        .select("_metadata.file_name", "_metadata.file_block_start", "value")
        .toDF(*_SPLIT_KEYS, "text")
        .withColumn("row_id", monotonically_increasing_id())
        .withColumn(
            "states", state_udf(xxhash64(*_SPLIT_KEYS), open_if_outside, open_if_inside)
        )
        .select(
            *_SPLIT_KEYS, "row_id", text, text.isin("", "\r").alias("empty"), "states.*"
        )
    )


def _resolve_quote_state() -> Column:
    return when(col("starts_inside"), col("if_inside")).otherwise(col("if_outside"))


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's starting quote state and its line and record offsets.

    A split preserves the quote state, toggles it, or resets it to a fixed value. The current state
    is therefore the last reset value (outside quotes by default), toggled once per toggling split
    since. On a file's first split, ``header_on_top`` is true if the first line is the full header.
    """
    splits = lines.groupBy(_SPLIT_KEYS).agg(
        F.min("row_id").alias("first_row_id"),
        F.min(when(~col("empty"), col("row_id"))).alias("first_filled"),
        count("*").alias("lines"),
        some(col("on_top") & ~col("empty") & ~col("if_outside.open")).alias(
            "whole_top"
        ),
        *(
            struct(
                max_by(f"{state_col}.open", "row_id").alias("open"),
                count_if(~col(f"{state_col}.open")).alias("ended"),
                count_if(~col(f"{state_col}.open") & ~col("empty")).alias("filled"),
            ).alias(state_col)
            for state_col in ("if_outside", "if_inside")
        ),
    )
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("split_start")
    outside = col("if_outside.open")
    inside = col("if_inside.open")
    flipped = col("flipped")
    last_reset = last(
        when(outside == inside, outside != flipped), ignorenulls=True
    ).over(ordered_window)
    first_line = (
        sum_preceding("lines", Window.orderBy(*_SPLIT_KEYS)) - col("lines_before") + 1
    )
    first_non_empty_line = (
        col("first_filled") - col("first_row_id") + col("lines_before")
    )
    record_start = F.min("split_start").over(
        Window.partitionBy("file_name", "records_before")
    )
    return (
        splits.repartition(1)
        .withColumn("lines_before", sum_preceding("lines", ordered_window))
        .withColumn(
            "flipped", count_if(outside & ~inside).over(ordered_window) % 2 == 1
        )
        .withColumn("ends_inside", coalesce(last_reset, lit(False)) != flipped)
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(ordered_window))
        .withColumn(
            "records_before",
            sum_preceding(_resolve_quote_state()["ended"], ordered_window),
        )
        .select(
            *_SPLIT_KEYS,
            "starts_inside",
            "ends_inside",
            _resolve_quote_state()["filled"].alias("filled"),
            "records_before",
            "lines_before",
            "first_row_id",
            first_line.alias("first_line"),
            F.min(first_non_empty_line).over(file_window).alias("empty_lines_on_top"),
            when(col("lines_before") == 0, col("whole_top")).alias("header_on_top"),
            (col("split_start") - record_start).alias("open_bytes"),
        )
    )


def _strip_carriage_return(text: Column) -> Column:
    raw_bytes = text.cast("binary")
    return raw_bytes.substr(lit(1), length(raw_bytes) - text.endswith("\r").cast("int"))
