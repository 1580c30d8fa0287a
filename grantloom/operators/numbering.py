"""Distributed consecutive row numbering and exact row limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from grantloom.functions.numbers import integer_divide
from grantloom.operators.joins import broadcast_if_small, skew_join
from grantloom.operators.ranking import top_n_from_table, sum_preceding
from grantloom.sources.scratch import materialize, materialize_counted

# For limits up to this size, the cutoff key is found by merging each task's top N rows.
SMALL_CAP = 2000


def add_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number column ``name``, following ``order`` (arbitrary if empty).

    Rows are range-partitioned, numbered within each partition, and offset by the row count of
    earlier partitions. Ending ``order`` with a unique column spreads a skewed value across
    partitions. The partitions are materialized first, so task retries cannot change the numbering.
    """
    ordered = df.orderBy(*order) if order else df
    id_columns = {
        "_range": spark_partition_id(),
        "_stamp": monotonically_increasing_id(),
    }
    with_ids = materialize(ordered.withColumns(id_columns))
    stats = with_ids.groupBy("_range").agg(
        F.count("*").alias("_n"), F.min("_stamp").alias("_low")
    )
    offset = sum_preceding("_n", Window.orderBy("_range")) - col("_low") + 1
    offsets = broadcast_if_small(
        stats.withColumn("_shift", offset), len(with_ids.inputFiles())
    )
    row_number = col("_stamp") + col("_shift")
    # Every partition has an offset, but Spark can prune a left join if the row number is unused.
    return with_ids.join(offsets, "_range", "left").select(
        row_number.alias(name), *df.columns
    )


def add_group_row_number(
    df: DataFrame, group_key: str, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number rows like :func:`add_row_number`, restarting at 1 for each non-null ``group_key``."""
    numbered = add_row_number(df, [group_key, *order], name)
    group_starts = numbered.groupBy(group_key).agg(F.min(name).alias("_start"))
    row_number = col(name) - col("_start") + 1
    return skew_join(numbered, group_starts, group_key).select(
        row_number.alias(name), *df.columns
    )


def ntile_from_position(position: Column, row_count: Column, num_tiles: int) -> Column:
    """Return the NTILE of a 1-based position among ``row_count`` rows, larger tiles first."""
    tile_size = integer_divide(row_count, lit(num_tiles))
    num_large_tiles = row_count % num_tiles
    index = position - 1
    in_large_tile = index < num_large_tiles * (tile_size + 1)
    return 1 + when(in_large_tile, integer_divide(index, tile_size + 1)).otherwise(
        integer_divide(index - num_large_tiles, greatest(tile_size, lit(1)))
    )


def limit_by_key(df: DataFrame, cap: int | None, key: str) -> DataFrame:
    """Return the first ``cap`` rows by a unique, non-null ``key``, or all rows if ``cap`` is None.

    Filters on a cutoff key to avoid sorting the table.
    """
    if cap is None or (cap > SMALL_CAP and df.count() <= cap):
        return df
    return df.filter(col(key) <= _find_cutoff_key(df.select(key), cap, key))


def _find_cutoff_key(keys: DataFrame, cap: int, key: str) -> Column:
    """Return the exact maximum of the ``cap`` smallest keys."""
    if cap <= SMALL_CAP:
        smallest_keys = top_n_from_table(keys, cap, key)
    else:
        # Use a sample to estimate an upper bound covering about 2 * cap keys. If it covers at
        # least cap keys, sort only those; otherwise fall back to sorting all keys.
        bound = _find_cutoff_key(
            keys.sample(SMALL_CAP / (2 * cap), seed=0), SMALL_CAP, key
        )
        candidates, count = materialize_counted(keys.filter(col(key) <= bound))
        numbered = add_row_number(
            candidates if count >= cap else keys, [key], "_position"
        )
        smallest_keys = numbered.filter(col("_position") <= cap)
    return lit(smallest_keys.agg(F.max(key)).first()[0])
