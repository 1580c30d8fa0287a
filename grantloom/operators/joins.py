"""Join and union helpers for skewed data."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BROADCAST_ROWS = 1_000_000
# Approximate row count at which a single key is too large for one task.
HOT_ROWS = 200_000
_HOT_SAMPLE_ROWS = 50
_MOST_HOT_KEYS = 2000
_SIEVE_WORDS = 1 << 19


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its measured row count bound is small enough."""
    return broadcast(df) if max_rows <= BROADCAST_ROWS else df


def find_hot_keys(df: DataFrame, *columns: str) -> dict[str, list[str]]:
    """Return each column's most frequent values among those with about ``HOT_ROWS`` rows or more.

    Frequencies come from a sample, so they may guide the shuffle but must never affect results.
    """
    fraction = min(1.0, _HOT_SAMPLE_ROWS / HOT_ROWS)
    hot_keys = (
        df.select(*(col(name).cast("string") for name in columns))
        .sample(fraction, seed=0)
        .unpivot([], None, "name", "value")
        .dropna()
        .groupBy("name", "value")
        .count()
        .filter(col("count") >= HOT_ROWS * fraction)
        .orderBy(desc("count"))
        .take(_MOST_HOT_KEYS)
    )
    return {
        name: [row.value for row in hot_keys if row.name == name] for name in columns
    }


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``left``.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An aggregation on the same key, before
    or after the join, silently disables this. Joining on the key's hash as well as on the key
    gives the join its own shuffles, so the optimisation always applies. An inner join may be split
    on either side. A side that Spark measures as small is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        side.withColumn("_route", F.hash(*join_keys)) for side in (left, right)
    )
    return left.join(right, [*join_keys, "_route"], how).drop("_route")


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``key`` in ``lookup_df``.

    A Bloom filter of bounded size is broadcast as a table of 64-bit words, so ``df`` is not
    shuffled. The false positive rate grows with the number of keys, but there are no false
    negatives. Key matching is null-safe.
    """
    key_hash = xxhash64(col(key).cast("string"))
    word_index = pmod(key_hash, _SIEVE_WORDS)
    bit_positions = (pmod(shiftright(key_hash, shift), 64) for shift in (32, 40, 48))
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(df.columns), probed.filter(
        ~might_match
    ).select(df.columns)


def filter_by_key(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Filter ``df`` with a null-safe ``left_semi`` or ``left_anti`` :func:`skew_join`.

    Only the possible matches from :func:`split_by_bloom_filter` are shuffled.
    """
    join_keys = {
        "_key": coalesce(col(key).cast("string"), lit("")),
        "_null": isnull(key),
    }
    lookup_keys = lookup_df.withColumns(join_keys).select(*join_keys).distinct()
    candidates, unmatched = split_by_bloom_filter(df, lookup_df, key)
    joined = skew_join(
        candidates.withColumns(join_keys), lookup_keys, list(join_keys), how
    ).select(df.columns)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
