"""Top-N and ranking operators that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, row_number

MAX_SCAN_TASKS = 4000


def top_n_from_table(table: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the top ``n`` rows of a stored table.

    A single task merges the top rows of every partition, so the partition count is capped:
    scanning a large table could otherwise create millions of tasks.
    """
    return table.coalesce(MAX_SCAN_TASKS).orderBy(*order).limit(n)


def top_n(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank`` first. Each task emits only its top N."""
    rank = row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(n).select(rank.alias("rank"), "*")


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], n: int, *order: Column | str
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows
    per group.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    top_rows = df.withColumn("rank", rank).filter(col("rank") <= n)
    return top_rows.withColumn("rank", col("rank").cast("long"))


def rank_distinct_counts(
    df: DataFrame, group_keys: Sequence[str], count_column: str
) -> DataFrame:
    """Rank the distinct values of ``count_column`` within each group in descending order.

    Each value gets its frequency (``holders``), ``rank`` and ``dense_rank``. The window runs over
    the distinct counts instead of the rows. Counts that sum to N have fewer than sqrt(2N)
    distinct values, so it stays small at any scale.
    """
    window = Window.partitionBy(*group_keys).orderBy(desc(count_column))
    return (
        df.groupBy(*group_keys, count_column)
        .agg(count("*").alias("holders"))
        .withColumns(
            {
                "rank": sum_preceding("holders", window) + 1,
                "dense_rank": row_number().over(window).cast("long"),
            }
        )
    )


def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    """Sum ``value`` over all preceding rows in the window, returning 0 for the first row."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))


def total(value: Column | str, *group_keys: Column | str) -> Column:
    """Sum ``value`` over each row's group, or all rows if ungrouped. For small DataFrames only."""
    return F.sum(value).over(Window.partitionBy(*group_keys))
