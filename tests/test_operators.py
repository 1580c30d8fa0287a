"""Test the generic operators against plain Python or Spark's single-task window functions."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, ntile, rank

from grantloom.operators import numbering, series, shares
from grantloom.operators.categories import top_companies_by_category
from grantloom.operators.dedupe import dedupe_first
from grantloom.operators.ranking import rank_distinct_counts
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from space-separated column names and rows."""

    def create_df(columns: str, rows):
        return spark.createDataFrame(pa.table(dict(zip(columns.split(), zip(*rows)))))

    return create_df


def test_dedupe_keeps_entire_first_row_including_nulls(frame):
    records = [(9, "k", "late", "x"), (2, "k", None, "y"), (5, None, "z", None)]
    df = frame("line_no key a b", records)
    assert_same_rows(
        dedupe_first(df.repartition(3), ["key"]),
        [(2, "k", None, "y"), (5, None, "z", None)],
    )


@pytest.fixture
def lopsided(frame, configure):
    """Return rows skewed towards one group and their DataFrame, with AQE coalescing disabled."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    rows = [(rng.choice("aaaaaabcd"), key) for key in rng.sample(range(2**40), 2000)]
    return rows, frame("group key", rows).repartition(5)


def test_row_numbers_follow_sort_order_across_range_partitions(lopsided):
    rows, df = lopsided
    expected = [(row_number, *row) for row_number, row in enumerate(sorted(rows), 1)]
    assert_same_rows(numbering.add_row_number(df, ["group", "key"], "n"), expected)


def test_row_numbers_are_consecutive_without_sort_keys(lopsided):
    rows, df = lopsided
    numbered_rows = numbering.add_row_number(df, [], "n").collect()
    assert sorted(row.n for row in numbered_rows) == list(range(1, len(rows) + 1))


def test_row_numbers_restart_in_each_group(lopsided):
    _, df = lopsided
    native_row_number = F.row_number().over(Window.partitionBy("group").orderBy("key"))
    assert_same_rows(
        numbering.add_group_row_number(df, "group", ["key"], "n"),
        collect_tuples(df.select(native_row_number, "*")),
    )


@pytest.mark.parametrize("cap", [None, 0, 1, 7, 300, 1500, 1999, 2000, 2001])
def test_limit_by_key_keeps_lowest_keys(lopsided, monkeypatch, cap):
    monkeypatch.setattr(numbering, "SMALL_CAP", 100)
    rows, df = lopsided
    assert_same_rows(
        numbering.limit_by_key(df, cap, "key"), sorted(rows, key=lambda r: r[1])[:cap]
    )


def test_ntile_from_position_matches_native_ntile(frame):
    df = frame("rows position", [(n, p) for n in range(1, 30) for p in range(1, n + 1)])
    native_ntile = ntile(4).over(Window.partitionBy("rows").orderBy("position"))
    comparison_df = df.select(
        numbering.ntile_from_position(col("position"), col("rows"), 4), native_ntile
    )
    assert all(actual == expected for actual, expected in comparison_df.collect())


def test_histogram_ranks_equal_window_ranks(lopsided):
    df = lopsided[1].withColumn("count", col("key") % 13)
    window = Window.partitionBy("group").orderBy(desc("count"))
    expected_df = df.select(
        "group", "count", rank().over(window), dense_rank().over(window)
    )
    assert_same_rows(
        rank_distinct_counts(df, ["group"], "count").drop("holders"),
        set(collect_tuples(expected_df)),
    )


@pytest.fixture
def yearly(frame):
    counts = {2000: 10, 2001: 20, 2002: 30, 2004: 40, 2005: 50, 2006: 50, 2010: 5}
    return frame("year patent_count", counts.items())


def test_rolling_average_spans_missing_years(yearly):
    means = [row.rolling5 for row in series.rolling_average(yearly).collect()]
    assert means == [None, None, 30, 38, 35, None, None]


def test_peak_year_breaks_ties_by_earliest_year(yearly):
    assert collect_tuples(series.peak_year(yearly)) == [(2005, 50)]
    assert collect_tuples(series.mark_peak(yearly).filter("is_peak"), "year") == [
        (2005,)
    ]
    assert collect_tuples(series.recent_peak(yearly, since=2006)) == [(2006, 50, 2010)]
    assert collect_tuples(series.recent_peak(yearly)) == []


def test_period_stats_and_decade_averages(yearly):
    assert collect_tuples(series.period_stats(yearly)) == [
        (2005, 50, 29, 205, -50.0, "down")
    ]
    assert_same_rows(
        series.decade_average(yearly), [("2000s", 200 / 6), ("2010s", 5.0)]
    )


def test_percent_of_leader_is_truncated_in_double_precision(frame):
    leaderboard_df = shares.inventor_leaderboard(frame("patent_count", [(100,), (29,)]))
    assert collect_tuples(leaderboard_df) == [(100, 100), (29, 28)]


def test_country_codes_convert_from_iso3_to_iso2(frame):
    assert collect_tuples(
        shares.add_country_iso(frame("code", [("DEU",)]), "code", "iso2")
    ) == [("DEU", "DE")]


@pytest.mark.parametrize(
    ("distinct", "leader"), [(False, "Large team"), (True, "Two patents")]
)
def test_category_leaders_rank_by_row_or_distinct_patent_count(frame, distinct, leader):
    result_df = top_companies_by_category(
        frame("patent_id category", [(p, "Physics") for p in "123"]),
        frame("company_id name", [("a", "Large team"), ("b", "Two patents")]),
        frame("patent_id company_id", [("1", "a")] * 3 + [("2", "b"), ("3", "b")]),
        n=1,
        distinct=distinct,
    )
    assert collect_tuples(result_df, "name") == [(leader,)]
