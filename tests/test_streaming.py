"""Streams reach the batch result whatever the order and batching, and across stops."""

import re
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from grantloom import Warehouse
from grantloom.errors import MissingInputError
from grantloom.streaming import counts, tables
from tests.support import (
    assert_matches_sql,
    with_row_numbers,
    read_rows,
    collect_tuples,
    write_rows,
)

STREAMING_CASES = [
    (tables.stream_clean_patents, tables.STREAM_CLEAN_PATENTS_SQL, ["raw_patent"]),
    (
        tables.stream_relationships,
        tables.STREAM_RELATIONSHIPS_SQL,
        ["raw_inventor", "raw_assignee"],
    ),
    (counts.stream_weekly_grants, counts.STREAM_WEEKLY_GRANTS_SQL, ["raw_patent"]),
    (counts.stream_company_counts, counts.STREAM_COMPANY_COUNTS_SQL, ["relationships"]),
    (counts.stream_country_shares, counts.STREAM_COUNTRY_SHARES_SQL, ["relationships"]),
    (counts.stream_category_summary, counts.STREAM_CATEGORY_SUMMARY_SQL, ["raw_cpc"]),
]
PARTS = 4


def inject_failure_on_next_update(patch, published: bool):
    """Make an update fail just before or just after it is published."""
    real = Warehouse.update

    @contextmanager
    def update(self):
        with real(self) as changes:
            yield changes
            if not published:
                raise InterruptedError
        raise InterruptedError

    patch.setattr(Warehouse, "update", update)


@pytest.mark.parametrize(
    ("job", "statement", "streamed"),
    STREAMING_CASES,
    ids=[job.__name__ for job, *_ in STREAMING_CASES],
)
def test_stream_survives_stops_and_any_order(
    spark, awkward, tmp_path, job, statement, streamed
):
    source = tmp_path / "source"
    shutil.copytree(
        awkward, source, ignore=lambda *_: [f"{table}.parquet" for table in streamed]
    )

    def deliver(part):
        for table in streamed:
            rows = read_rows(awkward, table)[part::PARTS]
            write_rows(source / f"{table}.parquet" / f"{part}.parquet", table, rows)

    def run():
        return job(spark, str(source), f"{tmp_path}/output", batch_bytes=1)

    deliver(0)
    assert_matches_sql(run(), source, statement)
    for part in range(1, PARTS):
        deliver(part)
    for published in (False, True):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            inject_failure_on_next_update(patch, published)
            run()
    assert_matches_sql(run(), awkward, statement)
    for checkpoint in (tmp_path / "output" / "checkpoints").iterdir():
        assert (checkpoint / "commits" / str(PARTS - 1)).exists()


def test_streams_can_take_turns_on_one_output_but_not_lose_their_checkpoint(
    spark, awkward, tmp_path
):
    output = tmp_path / "output"
    restored = tmp_path / "restored"
    counts.stream_weekly_grants(spark, awkward, output)
    summary = counts.stream_category_summary(spark, awkward, output)
    assert_matches_sql(summary, awkward, counts.STREAM_CATEGORY_SUMMARY_SQL)
    shutil.copytree(output, restored, ignore=shutil.ignore_patterns("checkpoints"))
    with pytest.raises(MissingInputError, match="is gone"):
        counts.stream_weekly_grants(spark, awkward, restored)


def test_only_a_lower_line_replaces_a_patent(spark, tmp_path):
    write_rows(tmp_path / "raw_abstract.parquet", "raw_abstract", [])
    for part, lines in enumerate([{"P1": 5, "P2": 6}, {"P1": 1, "P2": 9}]):
        rows = [
            (line, patent, None, None, f"line {line}") for patent, line in lines.items()
        ]
        write_rows(
            tmp_path / "raw_patent.parquet" / f"{part}.parquet", "raw_patent", rows
        )
        result = tables.stream_clean_patents(spark, tmp_path, tmp_path / "output")
    assert sorted(collect_tuples(result, "patent_id", "title")) == [
        ("P1", "line 1"),
        ("P2", "line 6"),
    ]


def test_a_repeated_link_counts_once_although_the_clock_steps_back(spark, tmp_path):
    write_rows(tmp_path / "companies.parquet", "companies", [("c", "C")])

    def deliver_and_run(link_id):
        path = tmp_path / "relationships.parquet" / f"{link_id}.parquet"
        write_rows(path, "relationships", [(link_id, "P1", None, "c")])
        return counts.stream_company_counts(spark, tmp_path, tmp_path / "output")

    deliver_and_run(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_on_next_update(patch, published=False)
        deliver_and_run(1 << 40)
    # The unfinished batch is made to look as if it had started in 1970.
    restored = tmp_path / "restored"
    shutil.copytree(
        tmp_path / "output", restored, ignore=shutil.ignore_patterns(".*.crc")
    )
    offsets = restored / "checkpoints" / "company_counts" / "offsets" / "1"
    offsets.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', "1000", offsets.read_text())
    )
    assert collect_tuples(counts.stream_company_counts(spark, tmp_path, restored)) == [
        ("c", "C", 1, 1)
    ]


def test_a_one_sided_row_is_withdrawn_when_the_other_side_arrives(spark, tmp_path):
    def run():
        return collect_tuples(
            tables.stream_relationships(spark, str(tmp_path), f"{tmp_path}/output")
        )

    for table in ("raw_inventor", "raw_assignee"):
        (tmp_path / f"{table}.parquet").mkdir()
    assert run() == []
    owners = with_row_numbers([("P1", "C1", None, None, None, None)])
    write_rows(tmp_path / "raw_assignee.parquet" / "1.parquet", "raw_assignee", owners)
    assert run() == [("P1", "", "C1")]
    inventors = with_row_numbers([("P1", "I1", None, None, None)])
    write_rows(
        tmp_path / "raw_inventor.parquet" / "1.parquet", "raw_inventor", inventors
    )
    assert run() == [("P1", "I1", "C1")]


def test_with_an_interval_the_job_follows_new_files_until_it_is_stopped(
    spark, tmp_path
):
    write_rows(tmp_path / "inventors.parquet", "inventors", [("i", "I", "US")])
    (tmp_path / "relationships.parquet").mkdir()

    def shares():
        store = Warehouse(spark, tmp_path / "output")
        return (
            collect_tuples(store["country_shares"])
            if "country_shares" in store
            else None
        )

    with ThreadPoolExecutor() as pool:
        arguments = (spark, str(tmp_path), f"{tmp_path}/output", "100 milliseconds")
        job = pool.submit(counts.stream_country_shares, *arguments)
        try:
            for link, share in [
                ((1, "P1", "i", None), 100.0),
                ((2, "P2", "orphan", None), 50.0),
            ]:
                write_rows(tmp_path / "arriving", "relationships", [link])
                (tmp_path / "arriving").rename(
                    tmp_path / "relationships.parquet" / link[1]
                )
                deadline = time.monotonic() + 120
                while shares() != [("US", 1, share)]:
                    assert time.monotonic() < deadline and not job.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_tuples(job.result()) == [("US", 1, 50.0)]


def test_a_missing_source_is_named(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw_cpc.parquet"):
        counts.stream_category_summary(spark, str(tmp_path))
