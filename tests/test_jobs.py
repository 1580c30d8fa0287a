"""Test job entry points with missing or invalid input, reruns and interruptions."""

import logging
from collections import Counter
from math import ceil

import pytest

from grantloom import Warehouse
from grantloom.errors import DuplicateKeyError, MissingColumnError, MissingInputError
from grantloom.jobs import refresh, trial
from grantloom.jobs.dashboard import dashboard_refresh
from grantloom.jobs.ingest import RAW_FILES, ingest_delivery
from grantloom.jobs.load import load_tables, load_warehouse
from grantloom.jobs.reports import status_report
from grantloom.model import WAREHOUSE_TABLES
from grantloom.operators.sampling import sample_patents_by_year
from tests.example import DELIVERY, write_delivery
from tests.support import assert_same_rows, read_rows, collect_tuples, write_tables


def test_ingestion_validates_input_before_writing(spark, tmp_path):
    with pytest.raises(MissingInputError, match=RAW_FILES["raw_patent"]):
        ingest_delivery(spark, str(tmp_path), f"{tmp_path}/clean")
    write_delivery(tmp_path)
    (tmp_path / RAW_FILES["raw_location"]).write_text("location_id\tcity\n")
    with pytest.raises(MissingColumnError, match="disambig_country"):
        ingest_delivery(spark, str(tmp_path), f"{tmp_path}/clean")
    assert not (tmp_path / "clean").exists()


def test_empty_delivery_returns_zero_row_counts(spark, tmp_path):
    raw_dir = write_delivery(tmp_path, **dict.fromkeys(DELIVERY, []))
    assert collect_tuples(ingest_delivery(spark, raw_dir), "row_count") == [(0,)] * 9


def test_load_replaces_tables_atomically(spark, tmp_path, caplog):
    clean_dir = str(tmp_path)
    location = f"{tmp_path}/warehouse"
    companies_csv = tmp_path / "clean_companies.csv"
    companies_csv.write_text("company_id,name\nold,Old\n")
    load_tables(spark, clean_dir, location)
    assert "'patents' will be empty" in caplog.text

    companies_csv.write_text("company_id,name\na,A\nNA,A\n,\n")
    profile_df = load_warehouse(spark, clean_dir, location)
    assert_same_rows(
        profile_df.filter("row_count > 0"),
        [("companies", "company_id", 3, 2, 1), ("companies", "name", 3, 1, 1)],
    )
    assert [profile_df.count(), spark.table("companies").count()] == [15, 3]

    companies_csv.write_text("company_id,name\nb,B\nb,C\n")
    (tmp_path / "clean_inventors.csv").write_text("inventor_id,name,country\ni,I,US\n")
    with pytest.raises(DuplicateKeyError, match="'b' \\(2 times\\)"):
        load_tables(spark, clean_dir, location)
    warehouse = Warehouse(spark, location)
    assert [warehouse["companies"].count(), warehouse["inventors"].count()] == [3, 0]


def test_capped_load_keeps_first_records_of_each_file(spark, tmp_path):
    (tmp_path / "clean_companies.csv").write_text("company_id,name\nz,Z\nm,M\na,A\n")
    loaded = load_tables(spark, str(tmp_path), f"{tmp_path}/warehouse", cap=2)
    assert_same_rows(loaded["companies"], [("z", "Z"), ("m", "M")])


def test_refresh_resumes_from_first_incomplete_stage(spark, tmp_path, monkeypatch):
    raw_dir = write_delivery(tmp_path / "raw")
    output_dir = f"{tmp_path}/out"
    stages = ["write_clean_files", "load_tables", "patent_report"]
    calls, stages_to_fail = [], {"load_tables"}

    def patch_stage(name):
        original_stage = getattr(refresh, name)

        def wrapped_stage(*args):
            calls.append(name)
            original_stage(*args)
            if name in stages_to_fail:
                stages_to_fail.remove(name)
                raise InterruptedError

        monkeypatch.setattr(refresh, name, wrapped_stage)

    for name in stages:
        patch_stage(name)
    with pytest.raises(InterruptedError):
        refresh.full_refresh(spark, raw_dir, output_dir)
    report = refresh.full_refresh(spark, raw_dir, output_dir).first()
    assert refresh.full_refresh(spark, raw_dir, output_dir).first() == report
    assert calls == ["write_clean_files", "load_tables", "load_tables", "patent_report"]
    assert (report.total_patents, tuple(report.top_inventors[0])) == (
        5,
        (1, "Ada Lee", "US", 3),
    )

    write_delivery(tmp_path / "raw", raw_patent=DELIVERY["raw_patent"][:2])
    assert refresh.full_refresh(spark, raw_dir, output_dir).first().total_patents == 2
    assert calls[4:] == stages


def test_refresh_skips_raw_counts_and_drops_duplicate_and_blank_rows(
    spark, tmp_path, monkeypatch
):
    def fail_on_count(_):
        raise AssertionError("A raw file was counted.")

    monkeypatch.setattr("grantloom.jobs.ingest.materialize_counted", fail_on_count)
    patents = [*DELIVERY["raw_patent"] * 2, "|||", ""]
    raw_dir = write_delivery(tmp_path / "raw", raw_patent=patents, raw_abstract=[])
    assert (
        refresh.full_refresh(spark, raw_dir, f"{tmp_path}/out").first().total_patents
        == 5
    )


def test_status_report_logs_success_or_read_error(spark, empty, tmp_path, caplog):
    caplog.set_level(logging.INFO, "grantloom")
    status_report(spark, empty)
    assert "read successfully" in caplog.text
    write_tables(tmp_path, patents=[], inventors=[], relationships=[])
    # Simulate a corrupt Parquet file.
    (tmp_path / "companies.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="companies.parquet"):
        status_report(spark, str(tmp_path))
    assert "cannot be read" in caplog.text


def test_dashboard_refresh_raises_on_missing_warehouse(spark, tmp_path):
    with pytest.raises(MissingInputError, match="Load it first"):
        dashboard_refresh(spark, f"{tmp_path}/absent")


def test_uncapped_load_keeps_all_rows(spark, awkward, tmp_path):
    assert (
        collect_tuples(trial.capped_load(spark, awkward, tmp_path, caps=()), "rows_cut")
        == [(0,)] * 4
    )
    warehouse = Warehouse(spark, tmp_path / "whole")
    for table in WAREHOUSE_TABLES:
        assert_same_rows(warehouse[table], read_rows(awkward, table))


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_sample_is_stratified_by_year_with_referential_integrity(
    spark, request, tmp_path, tables
):
    location = request.getfixturevalue(tables)
    patents, inventors, companies, links = (
        read_rows(location, t) for t in WAREHOUSE_TABLES
    )
    result = collect_tuples(trial.consistent_sample(spark, location, tmp_path))
    quotas = {
        year: ceil(n / 10) for year, n in Counter(row[4] for row in patents).items()
    }
    assert Counter(year for _, year, _ in result) == quotas

    sampled_ids = {patent_id for patent_id, _, _ in result}
    sampled_links = [link for link in links if link[1] in sampled_ids]
    link_counts = Counter(link[1] for link in sampled_links)
    assert_same_rows(
        result,
        [(p[0], p[4], link_counts[p[0]]) for p in patents if p[0] in sampled_ids],
    )
    sample = Warehouse(spark, tmp_path)
    assert_same_rows(
        sample["patents"], [row for row in patents if row[0] in sampled_ids]
    )
    assert_same_rows(sample["relationships"], sampled_links)
    for table, rows, key_index in (
        ("inventors", inventors, 2),
        ("companies", companies, 3),
    ):
        referenced_ids = {link[key_index] for link in sampled_links if link[key_index]}
        assert_same_rows(
            sample[table], [row for row in rows if row[0] in referenced_ids]
        )


def test_sample_depends_on_seed_but_not_on_row_order_or_id(spark):
    patents_df = spark.range(50_001).selectExpr(
        "string(id) AS patent_id", "2020 AS year"
    )

    def sample_ids(df, seed):
        return {
            int(row.patent_id) for row in sample_patents_by_year(df, 10, seed).collect()
        }

    baseline = sample_ids(patents_df, 0)
    assert len(baseline) == 5001
    assert sample_ids(patents_df.repartition(3), 0) == baseline
    assert 400 < len(baseline & sample_ids(patents_df, 1)) < 600
    assert all(
        400 < n < 600 for n in Counter(min(key // 5000, 9) for key in baseline).values()
    )
