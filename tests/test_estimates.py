"""Tests that approximate aggregations stay within their stated error bounds."""

from collections import defaultdict

import pytest

from grantloom import Warehouse
from grantloom.jobs.dashboard import approx_active_parties
from grantloom.operators.estimates import PERCENTILES, active_parties
from grantloom.plans import fragments as sql
from grantloom.plans.estimates import approx_country_patents, approx_output_quantiles
from tests.support import data_folder, duckdb_rows, collect_tuples


@pytest.fixture(params=["large", "awkward", "empty"])
def location(request):
    is_large = request.param == "large"
    return data_folder("sf0.1") if is_large else request.getfixturevalue(request.param)


def assert_near(rows, exact_counts):
    assert sorted(row[:-1] for row in rows) == sorted(exact_counts)
    for *key, estimate in rows:
        exact_count = exact_counts[tuple(key)]
        assert abs(estimate - exact_count) <= 0.03 * exact_count, key


def test_stored_sketches_estimate_active_parties_for_any_range(
    spark, location, tmp_path
):
    active_ids = defaultdict(set)
    query = f"""SELECT year, inventor_id, company_id
        FROM relationships JOIN {sql.REPORTED_PATENTS} USING (patent_id)"""
    for year, inventor, company in duckdb_rows(location, query):
        active_ids["inventor", year].add(inventor)
        active_ids["company", year].add(company)
    years = {year for _, year in active_ids}

    def compute_exact_counts(fixed_ranges, span):
        ranges = {
            *fixed_ranges,
            *((y, y) for y in years),
            *((y - span + 1, y) for y in years),
        }
        return {
            (party, start, end): len(
                set().union(*(active_ids[party, y] for y in range(start, end + 1)))
                - {None, ""}
            )
            for party in ("inventor", "company")
            for start, end in ranges
        }

    result = approx_active_parties(spark, location, tmp_path)
    assert_near(
        collect_tuples(result), compute_exact_counts([(1995, 2024), (1976, 2025)], 5)
    )
    sketches = Warehouse(spark, tmp_path)["party_sketches"]
    assert all(len(row.sketch) < 40_000 for row in sketches.collect())
    ranges = [(2001, 2013), (2015, 2016), (1900, 1901)]
    assert_near(
        collect_tuples(active_parties(sketches, ranges, span=2)),
        compute_exact_counts(ranges, 2),
    )


def test_country_estimates_are_within_tolerance(spark, location):
    query = f"""
        SELECT country, coalesce(category, 'All'), count(DISTINCT patent_id)
        FROM (SELECT patent_id, country, coalesce(category, 'Unclassified') AS category
              FROM {sql.LOCATED_PATENTS} LEFT JOIN {sql.PRIMARY_CLASSES} USING (patent_id))
        GROUP BY country, ROLLUP (category)"""
    exact_counts = {row[:2]: row[2] for row in duckdb_rows(location, query)}
    assert_near(collect_tuples(approx_country_patents(spark, location)), exact_counts)


def test_quantile_rank_error_is_at_most_one_percent(spark, location):
    query = f"""SELECT country, list(patent_count) FROM {sql.INVENTOR_COUNTS}
        WHERE country NOT IN ('', 'Unknown') GROUP BY country"""
    counts_by_country = dict(duckdb_rows(location, query))
    result = sorted(collect_tuples(approx_output_quantiles(spark, location)))
    assert [row[:2] for row in result] == [
        (c, p) for c in sorted(counts_by_country) for p in PERCENTILES
    ]
    for country, percentile, inventor_count, estimate in result:
        values = counts_by_country[country]
        assert inventor_count == len(values) and estimate in values
        assert (
            100 * sum(value <= estimate for value in values)
            >= (percentile - 1) * inventor_count
        )
        assert (
            100 * sum(value < estimate for value in values)
            <= (percentile + 1) * inventor_count
        )
