"""Test that merges are idempotent, cumulative and atomic."""

from datetime import date
from pathlib import Path

import pytest

from grantloom import Warehouse
from grantloom.jobs import increment, merge
from grantloom.jobs.clean import CLEAN_RELATIONSHIPS_SQL
from grantloom.jobs.ingest import REQUIRED_TABLES
from grantloom.jobs.load import load_tables
from grantloom.operators import merges
from grantloom.plans.technology import category_summary
from grantloom.plans.trends import yearly_counts
from tests.support import (
    assert_same_rows,
    duckdb_rows,
    with_row_numbers,
    read_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def location(tmp_path):
    return write_tables(
        tmp_path / "warehouse",
        patents=[
            ("kept", "", None, None, 2000, None),
            ("same", "T", None, date(2000, 1, 1), 2000, None),
            ("moved", "T", "Stored text", date(2001, 1, 1), 2001, "utility"),
        ],
        raw_patent=with_row_numbers(
            [
                ("same", "", "2000-01-01", "T"),
                ("moved", "utility", "2002-01-01", "T"),
                (" new", None, "2002-01-01", "None"),
            ]
        ),
        raw_abstract=[],
        inventors=[("i", None, "US"), ("j", "Jo", "DE")],
        companies=[("c", "Acme")],
        raw_inventor=with_row_numbers(
            ("p", key, first_name, None, None)
            for key, first_name in [("i", " "), ("j", "Jon"), ("k", None)]
        ),
        raw_location=[],
        raw_assignee=with_row_numbers([("p", "c", "UNKNOWN", None, None, None)]),
        relationships=[(1, "p", "j", "c"), (2, "kept", "j", None)],
        raw_cpc=with_row_numbers(
            (patent_id, "A", "A01", "A01B", "inventional")
            for patent_id in ("kept", "same", "moved", "gone", None)
        ),
    )


def test_patent_upsert_replaces_full_rows_and_is_idempotent(spark, location, tmp_path):
    expected = [
        ("kept", "", None, None, 2000, None, "kept"),
        ("same", "T", None, date(2000, 1, 1), 2000, None, "unchanged"),
        ("moved", "T", None, date(2002, 1, 1), 2002, "utility", "updated"),
        ("new", "None", None, date(2002, 1, 1), 2002, None, "inserted"),
    ]
    assert_same_rows(merge.upsert_patents(spark, location, tmp_path), expected)
    rerun_df = merge.upsert_patents(spark, location, tmp_path)
    assert set(collect_tuples(rerun_df, "change")) == {("kept",), ("unchanged",)}
    assert_same_rows(
        Warehouse(spark, tmp_path)["patents"], [row[:-1] for row in expected]
    )
    assert Warehouse(spark, location)["patents"].count() == 3


def test_subsequent_upsert_rewrites_only_affected_year_partitions(
    spark, location, tmp_path
):
    merge.upsert_patents(spark, location, location)
    corrections = with_row_numbers(
        [("kept", None, "2003-1-1", "T"), ("same", None, "2000-1-1", "T")]
    )
    next_delivery = write_tables(
        tmp_path / "later", raw_patent=corrections, raw_abstract=[]
    )
    merged = collect_tuples(
        merge.upsert_patents(spark, location, location, next_delivery).drop("change")
    )
    assert (
        len(merged) == 4 and ("kept", "T", None, date(2003, 1, 1), 2003, None) in merged
    )
    _, latest_folder = Warehouse(spark, location).folders_in_use()["patents"]
    assert sorted(collect_tuples(spark.read.parquet(latest_folder), "year")) == [
        (2000,),
        (2003,),
    ]

    folders = dict(merge.compact_warehouse(spark, location).collect())
    stored_df = Warehouse(spark, location)["patents"]
    assert_same_rows(stored_df, merged)
    assert_same_rows(
        spark.read.parquet(folders["patents"]).select(stored_df.columns), merged
    )


def test_placeholders_never_overwrite_stored_values(spark, location, tmp_path):
    expected = [
        ("inventor", "i", None, "US", "unchanged"),
        ("inventor", "j", "Jon", "DE", "updated"),
        ("inventor", "k", "Unknown", "UNKNOWN", "inserted"),
        ("company", "c", "Acme", None, "unchanged"),
    ]
    assert_same_rows(merge.upsert_parties(spark, location, tmp_path), expected)
    rerun_df = merge.upsert_parties(spark, location, tmp_path)
    assert_same_rows(rerun_df, [(*row[:-1], "unchanged") for row in expected])


def test_merge_interrupted_after_write_leaves_table_unchanged(
    spark, location, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(merges, "label_changes", raise_interrupted)
    with pytest.raises(InterruptedError):
        merge.upsert_patents(spark, location, output=location)
    assert_same_rows(
        Warehouse(spark, location)["patents"], read_rows(location, "patents")
    )


def test_yearly_counts_update_incrementally_without_double_counting(
    spark, location, tmp_path
):
    def update_counts(delivery=None):
        return merge.update_yearly_counts(spark, location, location, delivery)

    assert_same_rows(
        update_counts(), [(2000, 2, 0, 0, 2), (2001, 1, 0, 1, 0), (2002, 0, 2, 0, 2)]
    )
    assert_same_rows(update_counts(), [(2000, 2, 0, 0, 2), (2002, 2, 0, 0, 2)])
    merge.upsert_patents(spark, location, location)

    corrections = with_row_numbers(
        [("new", None, "soon", "T"), ("kept", None, "2003-1-1", "T")]
    )
    next_delivery = write_tables(
        tmp_path / "later", raw_patent=corrections, raw_abstract=[]
    )
    merge.upsert_patents(spark, location, location, next_delivery)
    recomputed_counts = collect_tuples(yearly_counts(spark, location))
    assert_same_rows(Warehouse(spark, location)["yearly_counts"], recomputed_counts)
    assert_same_rows(
        update_counts(next_delivery),
        [(2000, 1, 0, 0, 1), (2002, 1, 0, 0, 1), (2003, 1, 0, 0, 1)],
    )

    load_tables(spark, f"{tmp_path}/no_clean_files", location)
    assert collect_tuples(Warehouse(spark, location)["yearly_counts"]) == []
    assert not list(Path(location, "patents").rglob("*.parquet"))
    assert_same_rows(update_counts(next_delivery), [(2003, 0, 1, 0, 1)])


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_links_of_delivered_patents_are_replaced(spark, request, tmp_path, tables):
    location = request.getfixturevalue(tables)
    existing_links = read_rows(location, "relationships")
    bridge_rows = duckdb_rows(location, CLEAN_RELATIONSHIPS_SQL)
    incoming_links = {tuple(value or None for value in link) for link in bridge_rows}
    incoming_patent_ids = {link[0] for link in incoming_links}
    max_existing_id = max((link[0] for link in existing_links), default=0)

    result = collect_tuples(merge.replace_patent_links(spark, location, tmp_path))
    assert len({link[0] for link in result}) == len(result)
    assert_same_rows(
        [link[1:] for link in result if link[0] > max_existing_id], incoming_links
    )
    retained_links = [
        link for link in existing_links if link[1] not in incoming_patent_ids
    ]
    assert_same_rows(
        [link for link in result if link[0] <= max_existing_id], retained_links
    )
    rerun_df = merge.replace_patent_links(spark, location, tmp_path)
    assert_same_rows(rerun_df.drop("id"), [link[1:] for link in result])


def test_classes_are_replaced_only_for_delivered_patents(spark, location, tmp_path):
    (tmp_path / "classes.tsv").write_text(
        "patent_id\tcpc_section\tcpc_class\tcpc_subclass\tcpc_type\n"
        "same\tA\tA01\tA01B\tINVENTIONAL\n"
        "moved\tA\tA01\t\tinventional\n"
        "gone\tA\tA01\tA01B\tadditional\n"
        "new\tG\tG06\tG06F\tinventional\n"
        "\tG\tG06\tG06F\tinventional\n"
    )

    def replace_classes():
        result_df = merge.replace_patent_classes(
            spark, location, location, f"{tmp_path}/classes.tsv"
        )
        return result_df.select("patent_id", "section", "previous_section", "change")

    expected_changes = [
        ("kept", "A", "A", "kept"),
        ("same", "A", "A", "unchanged"),
        ("moved", "A", "A", "updated"),
        ("gone", None, "A", "removed"),
        ("new", "G", None, "inserted"),
        (None, "G", "A", "updated"),
    ]
    assert_same_rows(replace_classes(), expected_changes)
    stored_rows = collect_tuples(Warehouse(spark, location)["raw_cpc"])
    assert set(collect_tuples(replace_classes(), "change")) == {
        ("kept",),
        ("unchanged",),
    }
    assert_same_rows(Warehouse(spark, location)["raw_cpc"], stored_rows)
    summary_df = category_summary(spark, location)
    assert collect_tuples(summary_df, "section", "patent_count") == [("A", 3), ("G", 2)]


def test_incremental_refresh_is_atomic_and_idempotent(spark, location, tmp_path):
    raw_tables = {table: read_rows(location, table) for table in REQUIRED_TABLES}
    classes = [(1, "new", "G", None, None, "inventional")]
    delivery = write_tables(tmp_path / "delivery", raw_cpc=classes, **raw_tables)

    def run_refresh():
        result_df = increment.incremental_refresh(spark, location, location, delivery)
        changed_df = result_df.filter("NOT value_before <=> value_after")
        return changed_df.select("panel", "item", "value_before", "value_after")

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merge, "primary_category", raise_interrupted)
        run_refresh()
    assert Warehouse(spark, location).folders_in_use() == {}

    expected_changes = [
        ("summary", "total_patents", 3, 4),
        ("summary", "total_inventors", 2, 3),
        ("summary", "total_countries", 2, 3),
        ("summary", "max_year", 2001, 2002),
        ("years", "2001", 1, None),
        ("years", "2002", None, 2),
        ("inventors", "i", None, 1),
        ("inventors", "k", None, 1),
        ("countries", "US", None, 1),
        ("countries", "UNKNOWN", None, 1),
        ("rows", "relationships", 2, 4),
        ("rows", "classes", 5, 6),
        ("sections", "G", None, 1),
    ]
    assert_same_rows(run_refresh(), expected_changes)
    assert run_refresh().collect() == []
    warehouse = Warehouse(spark, location)
    assert_same_rows(warehouse["yearly_counts"], [(2000, 2), (2002, 2)])
    assert_same_rows(
        warehouse["category_summary"], category_summary(spark, location).collect()
    )
