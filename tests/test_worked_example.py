"""End-to-end tests from raw files to each type of output, using hand-calculated expected values."""

import json
from datetime import date

import pytest

from grantloom import Warehouse
from grantloom.jobs import analysis, clean, dashboard, ingest, load, reports
from grantloom.jobs.charts import chart_datasets, country_decade_pivot
from grantloom.jobs.documents import patent_documents
from grantloom.jobs.validate import quarantine_raw_rows
from grantloom.plans import adhoc, rankings, shares, technology, trends
from tests.example import write_delivery
from tests.support import assert_same_rows, csv_rows, json_rows, collect_tuples


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("example")


@pytest.fixture(scope="module")
def ingested(spark, folder):
    return collect_tuples(
        ingest.ingest_delivery(spark, write_delivery(folder / "raw"), f"{folder}/clean")
    )


@pytest.fixture(scope="module")
def location(spark, folder, ingested):
    load.load_tables(spark, f"{folder}/clean", f"{folder}/warehouse")
    ingest.store_delivery(spark, f"{folder}/raw", f"{folder}/warehouse")
    return f"{folder}/warehouse"


def test_ingestion_reports_input_and_output_row_counts(ingested):
    assert ingested == [
        ("read", "raw_patent", 7),
        ("read", "raw_abstract", 2),
        ("read", "raw_inventor", 7),
        ("read", "raw_location", 5),
        ("read", "raw_assignee", 5),
        ("saved", "patents", 5),
        ("saved", "inventors", 4),
        ("saved", "companies", 4),
        ("saved", "relationships", 9),
    ]


def test_ingestion_writes_clean_csv_files(folder, ingested):
    def read_sorted_lines(table):
        header, *records = csv_rows(folder / "clean" / f"clean_{table}.csv")
        return [",".join(record) for record in (header, *sorted(records))]

    assert read_sorted_lines("patents") == [
        "patent_id,title,abstract,filing_date,year,type",
        "P1,Widget,First,2015-03-01,2015,utility",
        "P2,Unknown,,2018-07-04,2018,design",
        "P3,Gear,,2019-01-15,2019,utility",
        "P4,Bolt,,,,",
        "P5,Rose,,2019-11-05,2019,plant",
    ]
    assert read_sorted_lines("inventors") == [
        "inventor_id,name,country",
        "I1,Ada Lee,US",
        "I2,Mori,JP",
        "I3,Unknown,UNKNOWN",
        "I4,Ada Lee,Unknown",
    ]
    assert read_sorted_lines("companies") == [
        "company_id,name",
        "O1,Acme",
        "O2,Bø Ng",
        "O3,Acme",
        "O4,Unknown",
    ]
    assert read_sorted_lines("relationships") == [
        "patent_id,inventor_id,company_id",
        *"P1,I1,O1 P1,I1,O2 P1,I2,O1 P1,I2,O2 P2,I1,O3 P3,I1,O1 P3,I3,O1 P4,I4, P5,,O4".split(),
    ]


def test_cleaning_one_table_overwrites_its_file(spark, location, folder, tmp_path):
    for _ in range(2):
        clean.clean_inventors(spark, location, str(tmp_path))
    name = "clean_inventors.csv"
    assert sorted(csv_rows(tmp_path / name)) == sorted(
        csv_rows(folder / "clean" / name)
    )


def test_load_casts_columns_and_converts_empty_strings_to_null(spark, location):
    warehouse = Warehouse(spark, location)
    assert ("P2", "Unknown", None, date(2018, 7, 4), 2018, "design") in collect_tuples(
        warehouse["patents"]
    )
    links = collect_tuples(warehouse["relationships"])
    assert sorted(link[0] for link in links) == list(range(1, 10))
    assert ("P5", None, "O4") in [link[1:] for link in links]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (rankings.warehouse_summary, [(5, 4, 4, 3, 2015, 2019)]),
        (
            rankings.top_inventors,
            [
                (1, "I1", "Ada Lee", "US", 3),
                (2, "I2", "Mori", "JP", 1),
                (3, "I3", "Unknown", "UNKNOWN", 1),
                (4, "I4", "Ada Lee", "Unknown", 1),
            ],
        ),
        (
            rankings.top_companies,
            [
                (1, "O1", "Acme", 2),
                (2, "O2", "Bø Ng", 1),
                (3, "O3", "Acme", 1),
                (4, "O4", "Unknown", 1),
            ],
        ),
        (
            rankings.top_companies_by_name,
            [(1, "Acme", 3), (2, "Bø Ng", 1), (3, "Unknown", 1)],
        ),
        (
            rankings.top_countries,
            [(1, "US", 3, 75.0), (2, "JP", 1, 25.0), (3, "UNKNOWN", 1, 25.0)],
        ),
        (rankings.above_average_inventors, [("I1", "Ada Lee", "US", 3, 1.5)]),
        (trends.yearly_counts, [(2015, 1), (2018, 1), (2019, 2)]),
        (trends.period_stats, [(2019, 2, 1, 4, 100.0, "up")]),
        (
            shares.countries_with_other,
            [
                (1, "US", 3, 60.0, 60.0),
                (2, "JP", 1, 20.0, 80.0),
                (3, "UNKNOWN", 1, 20.0, 100.0),
                (9, "Other", 0, 0.0, 100.0),
            ],
        ),
        (
            shares.country_concentration,
            [("US", 3, 60.0, 100.0, "US · JP · UNKNOWN", 3)],
        ),
        (
            technology.category_summary,
            [
                ("G", "Physics", 3, 60.0, 60.0),
                ("H", "Electricity", 1, 20.0, 20.0),
                ("Z", "Other", 1, 20.0, 20.0),
            ],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "rows"),
)
def test_query_returns_expected_rows_in_order(spark, location, query, expected):
    assert collect_tuples(query(spark, location)) == expected


def test_patent_details_are_sorted_by_year_descending(spark, location):
    details = rankings.newest_patent_details(spark, location)
    assert [row.patent_id for row in details.collect()] == ["P3"] * 2 + ["P2"] + [
        "P1"
    ] * 4


def test_inventor_ranks_exclude_only_missing_countries(spark, location):
    assert_same_rows(
        rankings.inventor_ranks(spark, location),
        [
            ("I1", "US", "Ada Lee", 3, 1, 1, 1),
            ("I2", "JP", "Mori", 1, 1, 2, 2),
            ("I3", "UNKNOWN", "Unknown", 1, 1, 2, 3),
        ],
    )


def test_rankings_respect_row_limit(spark, location):
    ranks = rankings.inventor_ranks(spark, location, n=2)
    assert collect_tuples(ranks, "country") == [("JP",), ("UNKNOWN",)]
    assert collect_tuples(rankings.above_average_inventors(spark, location, n=0)) == []


def test_top_companies_by_category_counts_rows_and_patents(spark, location):
    assert_same_rows(
        technology.top_companies_by_category(spark, location),
        [
            ("Other", 1, "Unknown", 1, 1),
            ("Physics", 1, "Acme", 5, 3),
            ("Physics", 2, "Bø Ng", 2, 1),
        ],
    )


def test_parameterized_sql_prevents_injection(spark, location):
    def count_inventors(country):
        statement = "SELECT count(*) FROM inventors WHERE country = :country"
        return adhoc.warehouse_sql(
            spark, location, statement, {"country": country}
        ).first()[0]

    # The SQL injection string is synthetic test input.
    assert [count_inventors("US"), count_inventors("US' OR '1' = '1")] == [1, 0]
    assignees = adhoc.warehouse_sql(
        spark, location, parameters={"country": "US", "limit": 1}
    )
    assert collect_tuples(assignees) == [("O1", "Acme", 2, 1)]


def test_json_and_csv_reports_match_and_are_overwritten(spark, location, tmp_path):
    reports.patent_report(spark, location, str(tmp_path))
    reports.patent_report(spark, location, str(tmp_path), n=2)
    text = (tmp_path / "patent_report.json").read_text(encoding="utf-8")
    document = json.loads(text)
    assert list(document) == ["total_patents", *reports.REPORT_LISTS.values()]
    assert document["top_companies"] == [
        {"rank": 1, "name": "Acme", "patent_count": 2},
        {"rank": 2, "name": "Bø Ng", "patent_count": 1},
    ]
    assert "Bø Ng" in text
    for filename, section in reports.REPORT_LISTS.items():
        fields = [field for field in document[section][0] if field != "rank"]
        expected_rows = [
            [str(entry[field]) for field in fields] for entry in document[section]
        ]
        assert csv_rows(tmp_path / filename) == [fields, *expected_rows]


def test_chart_datasets_are_written_as_csv(spark, location, tmp_path):
    chart_datasets(spark, location, str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) == 6
    assert csv_rows(tmp_path / "per_year.csv")[-1] == ["2019", "2", "true"]
    assert csv_rows(tmp_path / "inventors.csv")[1] == ["1", "I1", "Ada Lee", "US", "3"]


def test_country_decade_pivot_is_written_as_csv(spark, location, tmp_path):
    country_decade_pivot(spark, location, str(tmp_path), n=2)
    pivot_rows = csv_rows(tmp_path / "country_decade_pivot.csv")
    assert pivot_rows == [["country", "2010"], ["JP", "1"], ["US", "3"]]


def test_category_analysis_reads_cpc_file(spark, location, folder, tmp_path):
    cpc_path = f"{folder}/raw/{ingest.RAW_FILES['raw_cpc']}"
    analysis.category_analysis(spark, location, str(tmp_path), cpc_path)
    assert csv_rows(tmp_path / "category_summary.csv") == [
        ["section", "category", "patent_count", "share_pct"],
        ["G", "Physics", "3", "60.0"],
        ["H", "Electricity", "1", "20.0"],
        ["Z", "Other", "1", "20.0"],
    ]
    assert csv_rows(tmp_path / "category_trends.csv") == [
        ["year", "category", "patent_count"],
        ["2015", "Physics", "1"],
        ["2018", "Physics", "1"],
        ["2019", "Other", "1"],
        ["2019", "Physics", "1"],
    ]
    assert csv_rows(tmp_path / "emerging_tech_growth.csv") == [
        ["category", "early_2010_2016", "recent_2017_2025", "growth_pct"],
        ["Other", "0", "1", "100.0"],
        ["Physics", "1", "2", "100.0"],
    ]


def test_category_analysis_falls_back_to_patent_types(
    spark, location, tmp_path, caplog
):
    result = analysis.category_analysis(
        spark, location, classes=f"{tmp_path}/absent.tsv"
    )
    assert_same_rows(
        result.filter("result = 'summary'").drop("result"),
        [
            ("Utility", "utility", 3, 60.0),
            ("Design", "design", 1, 20.0),
            ("Plant", "plant", 1, 20.0),
        ],
    )
    assert "no class input" in caplog.text


def test_dashboard_views_read_precomputed_datasets(spark, location, tmp_path):
    dashboard.dashboard_refresh(spark, location, str(tmp_path))

    def query_view(name, **filters):
        return collect_tuples(
            dashboard.dashboard_view(spark, str(tmp_path), view=name, **filters)
        )

    assert query_view("period_stats", years=(2015, 2018)) == [
        (2015, 1, 1, 2, 0.0, "down")
    ]
    assert query_view("company_shares", n=2) == [
        (1, "O1", "Acme", 2, 66.7),
        (2, "O2", "Bø Ng", 1, 33.3),
    ]
    assert query_view("country_profile", country="JPN") == [(2, "JP", 1, 20.0, 80.0)]
    assert query_view("country_shares") == collect_tuples(
        shares.country_shares(spark, location)
    )


def test_documents_are_partitioned_by_year(spark, location, tmp_path):
    patent_documents(spark, location, str(tmp_path))
    export_dir = tmp_path / "patent_documents"
    years = sorted(
        path.name.removeprefix("granted=") for path in export_dir.glob("granted=*")
    )
    assert years == ["2015", "2018", "2019", "undated"]
    assert json_rows(export_dir / "granted=undated") == [
        {
            "patent_id": "P4",
            "title": "Bolt",
            "year": None,
            "category": "Other",
            "inventors": [
                {"inventor_id": "I4", "name": "Ada Lee", "country": "Unknown"}
            ],
            "companies": [],
        }
    ]


def test_quarantine_keeps_records_unchanged(spark, location, tmp_path):
    quarantine_raw_rows(spark, location, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    assert_same_rows(
        warehouse["quarantine_raw_patent"],
        [
            (4, "P4", None, "2019-02-30", "Bolt", ["bad_date"]),
            (6, "P1", "utility", "2020-01-01", "Copy", ["repeated_patent"]),
            (7, None, "utility", "2018-01-01", "Keyless", ["no_patent_id"]),
        ],
    )
    assert_same_rows(
        warehouse["quarantine_counts"],
        [
            ("raw_patent", reason, 1)
            for reason in ("bad_date", "repeated_patent", "no_patent_id")
        ],
    )
