"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by


def dedupe_first(
    df: DataFrame, keys: Sequence[str], order_col: str = "line_no"
) -> DataFrame:
    """Keep the first row per key, including its nulls. ``order_col`` must be unique within a key.

    This is an aggregation, so each task shuffles at most one row per key regardless of skew, and
    unused columns are pruned from the scan. It also works on streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in (*keys, order_col)]
    first_values = (min_by(name, order_col).alias(name) for name in value_cols)
    return (
        df.groupBy(*keys)
        .agg(F.min(order_col).alias(order_col), *first_values)
        .select(*df.columns)
    )
