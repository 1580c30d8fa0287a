"""Edge-case tests for each query's most error-prone rule, with hand-computed expected results."""

from datetime import date
from functools import partial

import pytest

from grantloom.cli import commands
from grantloom.errors import GrantloomError, MissingInputError
from grantloom.jobs import dashboard
from grantloom.model import SCHEMAS
from tests.support import (
    assert_same_rows,
    csv_rows,
    with_row_numbers,
    collect_tuples,
    write_tables,
)

COMMANDS = commands()


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on partially specified tables.

    Row numbers are prepended where the schema needs them, missing trailing columns are padded
    with nulls, and omitted tables are written empty.
    """

    def run_query(query, **tables):
        padded_tables = {}
        for table, schema in SCHEMAS.items():
            rows = tables.get(table, [])
            rows = (
                with_row_numbers(rows) if schema.names[0] in ("line_no", "id") else rows
            )
            padded_tables[table] = [
                (*row, *[None] * (len(schema) - len(row))) for row in rows
            ]
        return COMMANDS.get(query, query)(
            spark, write_tables(tmp_path, **padded_tables)
        )

    return run_query


def granted(**years):
    return [(patent, None, None, None, year) for patent, year in years.items()]


def inventor_rows(**countries):
    return [(inventor, None, country) for inventor, country in countries.items()]


def company_rows(*ids):
    return [(company, company) for company in ids]


def cpc_rows(**codes):
    return [
        (patent, code[0], code[:3], code, "inventional")
        for patent, code in codes.items()
    ]


def invented(**teams):
    return [(patent, inventor) for patent, team in teams.items() for inventor in team]


def ownership_rows(**owners):
    return [
        (patent, None, company)
        for patent, companies in owners.items()
        for company in companies
    ]


def test_clean_relationships_does_not_join_padded_and_unpadded_ids(ask):
    inventors = [("p", "i"), ("p", "i"), ("p", None), (" p", "i"), (" ", "j")]
    result = ask(
        "clean_relationships", raw_inventor=inventors, raw_assignee=[("p", "c"), ("q",)]
    )
    assert_same_rows(
        result, [("p", "i", "c"), ("p", "", "c"), ("p", "i", ""), ("q", "", "")]
    )


@pytest.mark.parametrize("query", ["inventor_links", "company_links"])
def test_links_keep_null_parties_and_padding_but_drop_blank_patent_ids(ask, query):
    raw_rows = [
        ("p", "x"),
        ("p", "x"),
        ("p ", "x"),
        ("p", None),
        ("\t", "x"),
        (None, "x"),
    ]
    links = ask(query, raw_inventor=raw_rows, raw_assignee=raw_rows)
    assert_same_rows(links, [("p", "x"), ("p ", "x"), ("p", None)])


def test_null_first_abstract_is_not_backfilled(ask):
    abstracts = ask(
        "first_abstracts", raw_abstract=[("p", None), ("p", "later"), ("p ", "own")]
    )
    assert_same_rows(abstracts, [(1, "p", None), (3, "p ", "own")])


def test_type_category_uses_raw_type_as_section_and_title_case_as_category(ask):
    patents = [
        (str(n), *[None] * 4, patent_type)
        for n, patent_type in enumerate(["", "UTILITY", " re-issue"])
    ]
    expected = [
        ("utility", "Utility"),
        ("UTILITY", "Utility"),
        (" re-issue", " Re-Issue"),
    ]
    assert_same_rows(
        ask("type_category", patents=patents).select("section", "category"), expected
    )


def test_type_analysis_ignores_cpc_classes_and_returns_all_four_results(
    ask, tmp_path, caplog
):
    years_and_types = [
        (2016, "utility"),
        (2017, "UTILITY"),
        (2017, None),
        (1980, "plant"),
    ]
    result = ask(
        partial(COMMANDS["type_category_analysis"], output=tmp_path),
        patents=[
            (patent, None, None, None, *fields)
            for patent, fields in zip("abcd", years_and_types)
        ],
        raw_cpc=cpc_rows(a="G06F"),
        companies=company_rows("x"),
        relationships=ownership_rows(a="xx", b="x", orphan="x"),
    )
    expected = [
        ("summary", "Utility", "utility", 2, 50.0),
        ("summary", "Utility", "UTILITY", 1, 25.0),
        ("summary", "Plant", "plant", 1, 25.0),
        ("trends", "Utility", "2016", 1, None),
        ("trends", "Utility", "2017", 2, None),
        ("companies", "Utility", "x", 3, None),
        ("growth", "Utility", "early", 1, 100.0),
        ("growth", "Utility", "recent", 2, 100.0),
    ]
    assert_same_rows(result, expected)
    assert csv_rows(tmp_path / "emerging_tech_growth.csv")[1:] == [
        ["Utility", "1", "2", "100.0"]
    ]
    assert "categorised by their type" in caplog.text


def test_company_is_new_to_subclass_if_absent_from_early_period(ask):
    result = ask(
        "emerging_subclasses",
        patents=granted(old=2009, a=2016, b=2017, c=2025),
        raw_cpc=cpc_rows(old="G06F", a="G06F", b="G06F", c="H01M"),
        relationships=ownership_rows(old="y", a="x", b=["x", "y", "y", ""]),
    )
    assert_same_rows(result, [("G06F", 1, 1, 0.0, 1), ("H01M", 0, 1, 100.0, 0)])


def test_lift_counts_each_subclass_once_per_patent_regardless_of_cpc_type(ask):
    codes = {"a": "XYY", "b": "XY", "c": "X", "d": "Z", None: "YZ"}
    classes = [(patent, None, None, code) for patent in codes for code in codes[patent]]
    assert_same_rows(
        ask("subclass_cooccurrence", raw_cpc=classes), [("X", "Y", 2, 2 * 4 / 6)]
    )


def test_relationship_ids_follow_lexicographic_order_with_nulls_last(ask):
    links = [("99", "a"), ("100", None), ("100", "a"), ("100", ""), ("100", "a")]
    ids = ask("relationship_ids", relationships=links).select("new_id", "old_id")
    assert_same_rows(ids, [(1, 4), (2, 3), (3, 5), (4, 2), (5, 1)])


def test_duplicate_key_versions_distinguish_null_from_empty_and_ignore_patent_id(ask):
    result = ask(
        "duplicate_keys",
        raw_abstract=[
            ("q", "once"),
            ("p", None),
            ("p", ""),
            ("p", None),
            (None,),
            (None,),
        ],
        raw_inventor=[("p", "i", "Ann"), ("q", "i", "Ann"), ("q", "I", "Ann")],
    )
    assert_same_rows(
        result, [("raw_abstract", "p", 3, 2, 2), ("raw_inventor", "i", 2, 1, 1)]
    )


def test_null_or_empty_foreign_keys_are_not_orphans(ask):
    links = [("p", "", None), ("P", "i", ""), ("P", "i", None)]
    result = ask("orphan_links", patents=granted(p=None), relationships=links)
    expected = [
        ("patent_id", 3, 2, 1),
        ("inventor_id", 2, 2, 1),
        ("company_id", 0, 0, 0),
    ]
    assert_same_rows(result, expected)


def test_decade_counts_have_no_year_bounds_and_count_distinct_patents_per_country(ask):
    result = ask(
        "country_decade_counts",
        patents=granted(a=1907, b=None),
        inventors=inventor_rows(i="US", j="US", k="UNKNOWN", u="Unknown"),
        relationships=invented(a="ijku", b="i"),
    )
    assert_same_rows(result, [("US", 1900, 1), ("UNKNOWN", 1900, 1)])


def test_yearly_ranks_keep_ties_at_rank_ten_and_reset_previous_rank_after_gap_year(ask):
    top_companies = "123456789"
    result = ask(
        "company_yearly_ranks",
        patents=granted(a=2000, b=2000, c=2000, d=2001, e=2003),
        companies=company_rows(*top_companies, *"xyz"),
        relationships=ownership_rows(
            a=f"{top_companies}xyz",
            b=f"{top_companies}xy",
            c=top_companies,
            d="zz",
            e="z",
        ),
    )
    expected = [(2000, company, 1, None) for company in top_companies]
    expected += [(2000, "x", 10, None), (2000, "y", 10, None), (2001, "z", 1, 12)]
    ranks = result.select("year", "company_id", "rank", "previous_rank")
    assert_same_rows(ranks, [*expected, (2003, "z", 1, None)])


def test_team_size_trends_interpolate_median_and_exclude_empty_teams(ask):
    result = ask(
        "team_size_trends",
        patents=granted(**dict.fromkeys("abcde", 2000)),
        relationships=invented(a="ii", b="i", c="ij", d="ijklmn", e=["", None]),
    )
    assert_same_rows(result, [(2000, 4, 2.5, 1.5, 6, 50.0)])


def test_keywords_match_whole_words_once_per_patent(ask):
    texts = [
        ("Battery,", "battery-driven"),
        ("batteries", "sensor2 édrone"),
        ("dro", "ne"),
    ]
    patents = [(str(n), *text, None, 2000) for n, text in enumerate(texts)] + granted(
        bare=2000
    )
    assert_same_rows(
        ask("keyword_trends", patents=patents), [("battery", 2000, 1, 25.0)]
    )


def test_top_inventor_countries_filter_null_countries_after_limit(ask):
    countries = dict.fromkeys("abcdefghijkl") | {
        "m": "",
        "n": "Unknown",
        "o": "",
        "p": "US",
    }
    links = invented(patent=countries)
    result = ask(
        "top_inventor_countries",
        inventors=inventor_rows(**countries),
        relationships=links,
    )
    assert_same_rows(result, [("", 2, 66.7), ("Unknown", 1, 33.3)])


def test_company_shares_use_top_n_total_and_round_half_to_even(ask):
    company_ids = "abcdefghijklmnop"
    result = ask(
        "company_shares",
        companies=company_rows(*company_ids),
        relationships=ownership_rows(x=company_ids, y="b"),
    )
    expected = [("b", 12.5), *((company, 6.2) for company in "acdefghijklmno")]
    assert collect_tuples(result.orderBy("rank"), "company_id", "share") == expected


def test_country_profile_preserves_rank_and_falls_back_to_top_countries(ask):
    result = ask(
        partial(COMMANDS["country_profile"], selections=["DEU", "ZZ"]),
        inventors=inventor_rows(i="US", j="DE"),
        relationships=invented(a="ij", b="i"),
    )
    us_row = (1, "US", 2, 66.67, 66.67)
    de_row = (2, "DE", 1, 33.33, 100.0)
    assert_same_rows(result, [("DEU", *de_row), ("ZZ", *us_row), ("ZZ", *de_row)])


def test_cube_totals_are_non_additive_distinct_counts(ask):
    cube = ask(
        "dashboard_cube",
        patents=granted(a=2000, b=2000),
        inventors=inventor_rows(i="US", j="DE"),
        relationships=invented(a="ij", b="i"),
        raw_cpc=cpc_rows(a="G06F"),
    )
    cells = [(None, None, 2, 2), (None, "Physics", 1, 2), (None, "Unclassified", 1, 1)]
    cells += [("US", None, 2, 1), ("US", "Physics", 1, 1), ("US", "Unclassified", 1, 1)]
    cells += [("DE", None, 1, 1), ("DE", "Physics", 1, 1)]
    assert_same_rows(cube, [(year, *cell) for year in (2000, None) for cell in cells])


def test_ownership_changes_require_an_owner_in_both_tables(ask):
    result = ask(
        "ownership_changes",
        raw_assignee=[(" a", "x"), ("a", "y "), ("b", "x"), ("c", "")],
        relationships=ownership_rows(a="xy", b=[""], c="x"),
    )
    assert_same_rows(result, [("a", "y ", "gained"), ("a", "y", "lost")])


def test_returning_to_a_country_starts_a_new_period(ask):
    patent_locations = [
        ("3", "de"),
        ("3", "us"),
        ("1", "us"),
        ("2", "us"),
        ("4", "nowhere"),
        ("5", "us"),
    ]
    result = ask(
        "inventor_country_history",
        raw_patent=[(n, None, f"200{n}-1-1") for n in "12345"],
        raw_location=[("us", " us"), ("de", "DE"), ("de", "FR"), ("nowhere", " ")],
        raw_inventor=[
            (patent, "i", None, None, location_id)
            for patent, location_id in patent_locations
        ],
    )
    start_date, move_date, return_date = (
        date(year, 1, 1) for year in (2001, 2003, 2005)
    )
    periods = [
        (start_date, move_date, "US"),
        (move_date, return_date, "DE"),
        (return_date, None, "US"),
    ]
    assert_same_rows(result, [("i", *period) for period in periods])


def test_profiles_count_orphans_and_include_companies_without_patents(ask):
    result = ask(
        "company_profiles",
        patents=granted(a=1907, b=2091),
        companies=company_rows("x", "idle", ""),
        raw_cpc=cpc_rows(a="G06F", b="H01M"),
        relationships=[
            ("a", "i", "x"),
            ("a", "", "x"),
            *ownership_rows(a=["orphan"], b=["x", ""], c="x"),
        ],
    )
    expected = [
        ("x", 3, 1, 1, 1907, 2091, "Electricity"),
        ("idle", 0, 0, 0, None, None, None),
    ]
    assert_same_rows(result.drop("name"), expected)


CAREER_TABLES = {
    "patents": granted(early=1975, a=2000, b=2002, c=2003, d=2003),
    "inventors": inventor_rows(i=None, j=None, k=None),
    "relationships": invented(early="ik", a=["i", "j", "orphan"], b="i", c="i", d="ii"),
}


def test_careers_end_streak_at_gap_year_and_ignore_partners_on_out_of_range_patents(
    ask,
):
    expected = [("i", 4, 2000, 2003, 3, 2, 1), ("j", 1, 2000, 2000, 1, 1, 1)]
    assert_same_rows(ask("inventor_careers", **CAREER_TABLES), expected)


def test_cohort_retention_is_relative_to_first_year_across_gaps(ask):
    expected = [(2000, 2000, 2, 100.0), (2000, 2002, 1, 50.0), (2000, 2003, 1, 50.0)]
    assert_same_rows(ask("inventor_cohorts", **CAREER_TABLES), expected)


def test_inventor_moves_track_primary_company_across_gaps_and_returns(ask):
    owners = {"a": "xyy", "b": "y", "c": "x", "d": "xy", "e": "y"}
    result = ask(
        "inventor_moves",
        patents=granted(a=1980, b=2000, c=2001, d=2010, e=2010),
        inventors=inventor_rows(i=None),
        companies=company_rows("x", "y"),
        relationships=[
            (patent, "i", company) for patent in owners for company in owners[patent]
        ],
    )
    assert_same_rows(result, [("x", "y", 2, 1, 2010), ("y", "x", 1, 1, 2001)])


def test_collaboration_uses_jaccard_similarity_and_excludes_unknown_countries(ask):
    result = ask(
        "country_collaboration",
        inventors=inventor_rows(i="US", j="US", k="DE", u="UNKNOWN", v="Unknown"),
        relationships=invented(a="ijkuv", b="i", c="k", d="j"),
    )
    assert_same_rows(result, [("DE", "US", 1, 0.25)])


def test_specialization_counts_a_shared_patent_for_each_country(ask):
    result = ask(
        "country_specialization",
        inventors=inventor_rows(i="US", j="DE"),
        raw_cpc=cpc_rows(a="G06F", b="Z99Z"),
        relationships=invented(a="iij", b="i", unclassified="j"),
    )
    expected = [
        ("US", "Physics", 1, 0.75),
        ("US", "Other", 1, 1.5),
        ("DE", "Physics", 1, 1.5),
    ]
    assert_same_rows(result, expected)


def test_concentration_ratio_uses_exactly_four_companies_despite_ties(ask):
    result = ask(
        "category_concentration",
        patents=granted(a=2000, b=2009),
        companies=company_rows(*"stuvwxy"),
        raw_cpc=cpc_rows(a="G06F", b="G01N"),
        relationships=ownership_rows(a=[*"stuvwxy", "orphan"], b="ss"),
    )
    assert_same_rows(result, [("Physics", 2000, 7, 8, 10 / 64, 62.5)])


def test_forecast_clamps_to_zero_and_ignores_years_after_training_window(ask):
    result = ask(
        "forecast_subclass_counts",
        patents=granted(a=2010, b=2025),
        raw_cpc=cpc_rows(a="G06F", b="G06F"),
    )
    assert_same_rows(
        result, [("G06F", year, -0.025, 0.0) for year in (2025, 2026, 2027)]
    )


def test_coverage_excludes_blank_abstracts_and_orphans(ask):
    result = ask(
        "yearly_coverage",
        patents=[
            ("a", None, "Text", None, 2000),
            ("b", None, " ", None, 2000),
            ("undated",),
        ],
        inventors=inventor_rows(i=None),
        companies=company_rows("x"),
        raw_cpc=[*cpc_rows(a="G06F"), ("b", "G", None, None, "additional")],
        relationships=[("a", "i", "x"), ("a", "i", "x"), ("b", "orphan", "x")],
    )
    assert_same_rows(result, [(2000, 2, 1, 1, 1, 2), (None, 1, 0, 0, 0, 0)])


def test_name_variants_ignore_legal_suffixes_and_count_distinct_patents(ask):
    names = {
        "x": "Acme, Inc.",
        "y": "ACME Co. Ltd",
        "z": "Acme, Inc.",
        "w": "Acme Tools",
    }
    companies = [*names.items(), ("u", "Unknown"), ("v", "Unknown")]
    result = ask(
        "company_name_variants",
        companies=companies,
        relationships=ownership_rows(a="xy", b="yw"),
    )
    assert_same_rows(result, [("acme", 3, 2, 2)])


def test_search_weights_by_idf_and_document_length_and_lowercases_only_ascii(ask):
    titles = {
        "a": "Valve valve",
        "b": "valve",
        "c": "valve",
        "d": "É pump pump pump",
        "e": None,
    }
    queries = ["VALVE valve", "é", "?"]
    result = ask(
        partial(COMMANDS["patent_search"], searches=queries, n=2),
        patents=titles.items(),
    )
    actual = [
        (r.rank, r.patent_id, round(r.score, 4), r.matches) for r in result.collect()
    ]
    assert sorted(actual) == [(1, "a", 0.6924, 3), (2, "b", 0.6367, 3)]


def test_grant_gaps_count_only_full_calendar_weeks_between_grants(ask):
    # Grants on a Monday and the next week's Sunday fall in consecutive weeks, so there is no gap.
    grant_dates = [
        date(2019, 12, 9),
        *[date(2019, 12, 22)] * 2,
        *[date(2020, 1, 7)] * 3,
        date(2091, 1, 2),
    ]
    patents = [(str(n), None, None, day, day.year) for n, day in enumerate(grant_dates)]
    gaps = ask("grant_gaps", patents=[*patents, ("undated",)])
    assert_same_rows(gaps, [(date(2019, 12, 23), date(2020, 1, 5), 2, 4.0)])


def test_same_name_inventors_are_grouped_by_company_and_distinguished_by_shared_patents(
    ask,
):
    names = dict(
        a="J. Doe", b="j  doe", c="J Doe", d="Unknown", e="Unknown", f="Li", g="LI"
    )
    links = [
        "1ax",
        "1ax",
        "2bx",
        "3cy",
        "4dx",
        "5ex",
        "6fy",
        "6gy",
        "7gy",
        "8az",
        "9bz",
    ]
    result = ask(
        "inventor_namesakes",
        inventors=names.items(),
        companies=company_rows("x", "y"),
        relationships=map(tuple, links),
    )
    assert_same_rows(result, [("j doe", "x", 2, 2, 0), ("li", "y", 2, 2, 1)])


def test_portfolio_shifts_compare_shares_and_require_both_periods(ask):
    shifts = ask(
        "portfolio_shifts",
        patents=granted(a=2010, b=2016, c=2017, d=2025, e=2020, f=2020, g=2009),
        raw_cpc=cpc_rows(
            a="A01B", b="B01C", c="A01B", d="A01B", e="H04L", f="G06F", g="H04L"
        ),
        companies=company_rows("w", "x", "y", "z"),
        relationships=ownership_rows(
            a="wwx", b="wy", c="wx", d="wx", e="wyz", f="w", g="z"
        ),
    )
    expected = [
        ("w", "w", 2, 4, 50.0, "G06F", "B01C"),
        ("x", "x", 1, 2, 0.0, None, None),
        ("y", "y", 1, 1, 100.0, "H04L", "B01C"),
    ]
    assert_same_rows(shifts, expected)


def test_every_dashboard_view_is_evaluated_for_every_preset(ask):
    cells = ask(
        "dashboard_presets",
        patents=granted(a=1990, b=2000, c=2000, d=2001),
        inventors=inventor_rows(**dict.fromkeys("efghijklmnop", "US"), q="DE"),
        companies=company_rows("x", "y"),
        relationships=invented(a="efghijklmnopq", b="e", c="e")
        + ownership_rows(a="xy", b="x"),
    ).collect()
    actual = {
        tuple(c[:4]): c.number_value if c.text_value is None else c.text_value
        for c in cells
    }
    expected = {
        ("narrow", "warehouse_summary", "", "min_year"): 1990,
        ("default", "rolling_average", "2000", "is_peak"): 1,
        ("default", "rolling_average", "2000", "rolling5"): None,
        ("default", "period_stats", "", "growth_pct"): -50,
        ("wide", "period_stats", "", "direction"): "down",
        ("wide", "decade_average", "2000s", "avg_patents"): 1.5,
        ("default", "inventor_leaderboard", "12", "pct_of_leader"): 33,
        ("default", "inventor_leaderboard", "13", "pct_of_leader"): None,
        ("narrow", "top_inventor_countries", "US", "inventors"): 5,
        ("narrow", "company_shares", "2", "share"): 33.3,
        ("default", "country_shares", "2", "iso3"): "DEU",
        ("wide", "country_profile", "2", "share"): 25,
        ("narrow", "country_profile", "1", "country"): "US",
        ("default", "countries_with_other", "9", "patents"): 0,
        ("wide", "country_concentration", "", "active_countries"): 2,
    }
    assert {key: actual[key] for key in expected} == expected and len(actual) == len(
        cells
    )
    assert {view for _, view, *_ in expected} == set(dashboard.VIEW_KEYS)
    assert ("wide", "country_profile", "1", "country") not in actual
    empty_views = set(dashboard.VIEW_KEYS) - {
        view for preset, view, *_ in actual if preset == "narrow"
    }
    assert empty_views == {"rolling_average", "period_stats", "decade_average"}


def test_dashboard_view_raises_on_missing_datasets_or_out_of_range_setting(
    spark, tmp_path
):
    with pytest.raises(MissingInputError, match="dashboard_refresh"):
        dashboard.dashboard_view(spark, tmp_path)
    with pytest.raises(GrantloomError, match="n up to 30"):
        dashboard.dashboard_view(spark, tmp_path, n=31)
