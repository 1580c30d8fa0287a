"""Edge-case tests for column expressions."""

import sys
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from grantloom.functions import codes, dates, numbers, text


@pytest.fixture
def check(spark):
    """Return a function asserting that an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict):
        df = spark.createDataFrame(pa.table({"value": list(cases)}))
        assert dict(df.select("value", expression(col("value"))).collect()) == cases

    return assert_cases


def test_whitespace_matches_python_isspace():
    assert list(text.WHITE_SPACE) == [
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    ]


def test_strip_preserves_inner_whitespace_and_zero_width_characters(check):
    samples = [f"{c}a{c}b{c}{c}" for c in text.WHITE_SPACE] + [
        "\N{ZERO WIDTH SPACE}a",
        "",
        " ",
    ]
    check(text.strip, {sample: sample.strip() for sample in samples} | {None: None})


def test_null_if_missing_requires_exact_marker_match(check):
    unchanged_cases = {sample: sample for sample in (" NA", "na", "none", " ")}
    check(
        text.null_if_missing,
        dict.fromkeys(["", *text.MISSING_MARKERS]) | unchanged_cases,
    )


def test_title_case_matches_python_title(check):
    samples = [
        "UTILITY",
        "defensive publication",
        "re-issue 2b",
        " o'neil\n",
        "éCOLE",
        "",
        "x",
    ]
    check(text.title_case, {sample: sample.title() for sample in samples})


def test_company_name_key_lowercases_and_strips_punctuation_and_legal_suffixes(check):
    check(
        text.company_name_key,
        dict.fromkeys(
            ["Acme Works Co., Ltd.", " ACME-WORKS S.A.", "acme works"], "acme works"
        )
        | {"Co Op Cocoa": "co op cocoa", "Inc.": "inc", "...": "", None: None},
    )


def test_terms_match_whole_words(check):
    check(
        lambda value: text.find_matching_terms(value, ["battery", "drone"]),
        {
            "Battery,drone battery-driven": ["battery", "drone"],
            "batteries 3battery batteryé": [],
            "my_DRONE": ["drone"],
            "\N{MATHEMATICAL BOLD CAPITAL A}drone": [],
            "\N{GRINNING FACE}drone": ["drone"],
            "x " * 50_000 + "drone": ["drone"],
        },
    )


def test_valid_date_returns_null_for_malformed_or_out_of_range_dates(check):
    invalid = [
        "2019-02-30",
        "2016-08",
        "20120904",
        " 2019-01-01",
        "2019-01-01\n",
        "219-1-1",
        None,
    ]
    check(
        dates.valid_date,
        dict.fromkeys([*invalid, "1677-09-21", "2262-04-12"])
        | {
            "2016-2-9": date(2016, 2, 9),
            "2020-02-29": date(2020, 2, 29),
            "1677-09-22": date(1677, 9, 22),
            "2262-04-11": date(2262, 4, 11),
        },
    )


def test_valid_date_supports_custom_format(check):
    check(
        lambda value: dates.valid_date(value, "MM/dd/yyyy"),
        {"06/17/2014": date(2014, 6, 17), "2014-06-17": None, "06/17/9999": None},
    )


def test_year_number_parses_numeric_strings(check):
    invalid = dict.fromkeys(["junk", "NaN", "2018d", "99999999999"])
    check(dates.year_number, {"2018": 2018, "2018.0": 2018} | invalid)


def test_weeks_start_on_monday(check, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    monday = date(2024, 12, 30)
    check(dates.week_start, {monday: monday, date(2025, 1, 5): monday})


def test_half_up_and_half_even_rounding_differ_on_ties(check):
    check(
        lambda total: numbers.ratio_half_up(lit(100), total, 2),
        {32: 3.13, 3: 33.33, 0: None},
    )
    check(
        lambda total: numbers.round_half_even(numbers.percent(lit(1), total), 2),
        {32: 3.12, 3: 33.33, 0: None},
    )


def test_ratio_half_up_avoids_floating_point_error_on_ties(check):
    check(
        lambda numerator: numbers.ratio_half_up(numerator, lit(1000), 2),
        {1005: 1.01, 1004: 1.0},
    )


def test_growth_percent_divides_by_one_when_baseline_is_zero(check):
    check(
        lambda baseline: numbers.growth_percent(baseline, lit(5)), {0: 500.0, 10: -50.0}
    )


def test_cpc_section_and_country_code_lookups(check):
    check(codes.section_category, {"G": "Physics", "g": "Other", None: "Other"})
    check(codes.to_alpha3, {"DE": "DEU", "MX": "MX", "de": "de", None: None})
    check(codes.to_alpha2, {"DEU": "DE", "DE": "DE", "MEX": "MEX"})
