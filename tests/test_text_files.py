"""Tests for reading and writing delimited files, using Python's csv module as a reference.

The malformed records and invalid bytes here are synthetic test data.
"""

import csv
import gzip
import io
import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from grantloom.errors import GrantloomError, MissingColumnError, MissingInputError
from grantloom.functions.text import MISSING_MARKERS
from grantloom.jobs.clean import patents_csv_round_trip
from grantloom.jobs.load import load_tables
from grantloom.jobs.validate import PATENT_COLUMNS, patent_file_audit, read_patent_files
from grantloom.sources.delimited import read_clean_csv, read_tsv
from grantloom.sources.records import count_records, read_records
from tests.support import assert_same_rows, csv_rows, read_rows, collect_tuples


@pytest.fixture
def read(spark):
    """Return a function that reads columns of a tab-separated file in record order."""

    def read_columns(path, *columns, **options):
        df = read_tsv(spark, str(path), columns, **options)
        return collect_tuples(df.orderBy("line_no"), *columns)

    return read_columns


def test_parses_ragged_quoted_and_malformed_records(read, tmp_path):
    path = tmp_path / "with space.tsv"
    path.write_bytes(
        b'x.y\t"b"\ta\n'
        b'0\t"x ""q"" y"\t"two\nlines\t"\n'
        b"\n"
        b"0\tshort\n"
        b"0\tNA\t long \t1\t2\n"
        b"\t\t\n"
        b'0\tbad \xff\t3/4" pipe\\\n'
        b'#\t""\tno line end'
    )
    assert read(path, "a", "b") == [
        ("two\nlines\t", 'x "q" y'),
        (None, "short"),
        (" long ", None),
        (None, None),
        ('3/4" pipe\\', "bad \N{REPLACEMENT CHARACTER}"),
        ("no line end", None),
    ]


def test_handles_byte_order_mark_and_crlf_line_endings(read, tmp_path):
    (tmp_path / "f.tsv").write_bytes(b'\xef\xbb\xbfa\tb\r\n1\t2\r\n\r\n3\t"4"\r\n')
    assert read(tmp_path / "f.tsv", "a", "b") == [("1", "2"), ("3", "4")]


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"a\tb\r\n1\tx\n2\ty\n3\tz\r\n", [("1", "x"), ("2", "y"), ("3", "z")]),
        (b"a\tb\n" + b"1\tx\r\n" * 50 + b"1\tx\n" * 50, [("1", "x")] * 100),
        (b'a\tb\r\n1\t"x\r\ny"\r\n2\t"z\r"\r\n', [("1", "x\r\ny"), ("2", "z\r")]),
        (b'\n\r\na\tb\n1\t"Smart" and "Safe"\n', [("1", '"Smart" and "Safe"')]),
    ],
    ids=["mixed", "changing", "quoted", "stray quotes"],
)
def test_handles_mixed_line_endings_and_preserves_quoted_text(
    read, tmp_path, content, expected
):
    (tmp_path / "f.tsv").write_bytes(content)
    assert read(tmp_path / "f.tsv", "a", "b") == expected


def test_each_part_file_is_parsed_with_its_own_header(read, tmp_path):
    (tmp_path / "1.tsv").write_text("a\tb\n1\t2\n")
    (tmp_path / "2.tsv").write_text("b\ta\n4\t3\n")
    assert read(tmp_path, "a", "b") == [("1", "2"), ("3", "4")]


@pytest.mark.parametrize("split_bytes", ["5", "1m"])
@pytest.mark.parametrize("header", [b"a\tb", b"\n\r\n\n\n\n\na\tb", b'a\tb\t"c\n\nd"'])
def test_preserves_edge_case_records_regardless_of_header_position(
    read, configure, tmp_path, header, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    records = b'\n1\tx\n1\tx\n\n\t\nNA\t"y\n\na\tb\nz"\na\tb\n'
    for name, content in (
        ("1", b"a\tb" + records),
        ("2", b""),
        ("3", header + records),
    ):
        (tmp_path / f"{name}.tsv").write_bytes(content)
    expected = [
        ("1", "x"),
        ("1", "x"),
        (None, None),
        (None, "y\n\na\tb\nz"),
        ("a", "b"),
    ]
    assert read(tmp_path, "a", "b") == expected * 2


def test_load_preserves_embedded_newlines_from_csv_writer(spark, tmp_path):
    with (tmp_path / "clean_companies.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("company_id", "name"), ("c", "x\r\ny")])
    loaded = load_tables(spark, str(tmp_path), f"{tmp_path}/warehouse")
    assert collect_tuples(loaded["companies"]) == [("c", "x\r\ny")]


def test_only_multiline_records_are_shuffled(spark, configure, tmp_path, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    (tmp_path / "f.tsv").write_text("a\n1\n")
    read_tsv(spark, str(tmp_path / "f.tsv"), ["a"]).explain()
    (shuffle,) = (
        line for line in capsys.readouterr().out.splitlines() if "- Exchange" in line
    )
    assert "record#" in shuffle


def test_unterminated_quote_raises_past_record_size_limit(
    read, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    monkeypatch.setattr("grantloom.sources.records.LONGEST_RECORD", 1000)
    (tmp_path / "f.tsv").write_text('a\n"open\n' + "line\n" * 1000)
    with pytest.raises(GrantloomError, match="quote in f.tsv"):
        read(tmp_path / "f.tsv", "a")


def test_count_records_matches_number_of_rows_read(spark, read, configure, tmp_path):
    (tmp_path / "1.tsv").write_bytes(
        b'\n\r\na\tb\r\n1\t"x\n\n\ny"\n\n\t\r\n\r\n3/4"\tz'
    )
    (tmp_path / "2.tsv").write_bytes(b'a\n"""\n"""\n"never\nclosed\n\n')
    (tmp_path / "3.tsv").write_bytes(b"a\n")
    assert count_records(spark, str(tmp_path)) == len(read(tmp_path, "a")) == 5
    assert count_records(spark, f"{tmp_path}/3.tsv") == 0
    configure({"spark.sql.files.maxPartitionBytes": "7"})
    assert count_records(spark, str(tmp_path)) == 5


def test_reads_gzip_compressed_file(read, tmp_path):
    (tmp_path / "f.tsv.gz").write_bytes(gzip.compress(b'a\tb\n1\t"2\n2"\n'))
    assert read(tmp_path / "f.tsv.gz", "b") == [("2\n2",)]


def test_null_markers_are_configurable(read, tmp_path):
    (tmp_path / "f.tsv").write_text("country\nNA\n?\n")
    assert read(tmp_path / "f.tsv", "country", markers=["?"]) == [("NA",), (None,)]


def test_duplicate_header_names_resolve_to_first_occurrence(read, tmp_path):
    (tmp_path / "f.tsv").write_text("A\ta\ta\n1\t2\t3\n")
    assert read(tmp_path / "f.tsv", "a") == [("2",)]


def test_errors_identify_missing_file_and_columns(read, tmp_path):
    with pytest.raises(MissingInputError, match="absent.tsv"):
        read(tmp_path / "absent.tsv", "a")
    (tmp_path / "f.tsv").write_text("a\tB\n")
    assert read(tmp_path / "f.tsv", "a") == []
    with pytest.raises(MissingColumnError, match="lacks: b, c"):
        read(tmp_path / "f.tsv", "a", "b", "c")


def test_part_file_with_missing_column_raises(read, tmp_path):
    (tmp_path / "1.tsv").write_text("a\tb\n1\t2\n")
    (tmp_path / "2.tsv").write_text("a\tc\n3\t4\n")
    with pytest.raises(Exception, match="2.tsv"):
        read(tmp_path, "a", "b")


def test_long_values_are_not_truncated(read, tmp_path):
    value = 'word "x"\t' * 100_000 + "\nend"
    with (tmp_path / "f.tsv").open("w", newline="") as file:
        csv.writer(file, delimiter="\t", lineterminator="\n").writerows(
            [["a", "b"], [value, "1"]]
        )
    assert read(tmp_path / "f.tsv", "a", "b") == [(value, "1")]


def test_preserves_order_of_random_records_across_splits_and_files(
    read, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "257",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    configure({"spark.sql.files.maxPartitionNum": "8"})
    rng = random.Random(3)
    tokens = ["a", "é", " ", "\t", '"', "\n", "\n", "\r\n", "\\", "\0"]

    def generate_value():
        return "".join(
            rng.choices(tokens, k=rng.choice([0, 1, 2, 3, 6, 6, 6, 400]) // 2 * 2)
        )

    expected = []
    for name, count in (("1.tsv", 10), ("2.tsv", 60), ("3.tsv", 0), ("4.tsv", 30)):
        records = [(generate_value(), generate_value()) for _ in range(count)]
        with (tmp_path / name).open("w", newline="", encoding="utf-8") as file:
            csv.writer(file, delimiter="\t", lineterminator="\n").writerows(
                [("a", "b"), *records]
            )
        expected += [(a or None, b or None) for a, b in records]
    assert read(tmp_path, "a", "b") == expected


def test_single_file_is_split_into_multiple_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "f.tsv").write_text('1\t"a\nb"\n2\tc\n' * 500)
    records_df = read_records(spark, str(tmp_path / "f.tsv"))
    assert records_df.select(spark_partition_id()).distinct().count() > 4
    assert collect_tuples(records_df.orderBy("line_no"), "line_no", "content")[-2:] == [
        (1498, b'1\t"a\nb"'),
        (1500, b"2\tc"),
    ]


def test_clean_csv_casts_columns_and_nulls_invalid_values(spark, tmp_path):
    (tmp_path / "p.csv").write_text(
        "year,patent_id,title,abstract,filing_date\n2018.0,1,None, a ,2018-03-01\njunk,2,t,,soon\n"
    )
    assert collect_tuples(
        read_clean_csv(spark, str(tmp_path / "p.csv"), "patents")
    ) == [
        (1, "1", None, " a ", date(2018, 3, 1), 2018, None),
        (2, "2", "t", None, None, None, None),
    ]


def test_exported_text_round_trips_through_csv_reader(spark, awkward, tmp_path):
    patents_csv_round_trip(spark, awkward, str(tmp_path))
    expected = [
        ["" if v is None else str(v) for v in row]
        for row in read_rows(awkward, "patents")
    ]
    assert sorted(csv_rows(tmp_path / "clean_patents.csv")[1:]) == sorted(expected)


def parse_files(location):
    """Map each file name to (header, records), where a record is (fields, is_valid_utf8)."""
    files = defaultdict(list)
    for _, name, content in sorted(read_rows(location, "patent_file_lines")):
        text = content.decode(errors="replace")
        reader = csv.reader(io.StringIO(text, newline=""), delimiter="\t")
        files[name] += [(record, text.encode() == content) for record in reader]
    return {
        name: (rows[0][0] if rows else [], rows[1:]) for name, rows in files.items()
    }


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_patent_file_columns_are_resolved_by_header_name(spark, request, tables):
    location = request.getfixturevalue(tables)
    expected = []
    for name, (header, records) in parse_files(location).items():
        if set(PATENT_COLUMNS) <= set(header):
            for record_number, (fields, _) in enumerate(records, 1):
                values = [
                    (fields + [""] * len(header))[header.index(c)]
                    for c in PATENT_COLUMNS
                ]
                normalized = [
                    None if v in ("", *MISSING_MARKERS) else v for v in values
                ]
                expected.append((name, record_number, *normalized))
    assert_same_rows(read_patent_files(spark, location), expected)


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_audit_reports_missing_columns_and_malformed_record_counts(
    spark, request, tables
):
    location = request.getfixturevalue(tables)
    expected = []
    for name, (header, records) in parse_files(location).items():
        missing = ",".join(column for column in PATENT_COLUMNS if column not in header)
        n_short = sum(len(fields) < len(header) for fields, _ in records)
        n_long = sum(len(fields) > len(header) for fields, _ in records)
        n_invalid_utf8 = sum(not is_valid_utf8 for _, is_valid_utf8 in records)
        expected.append(
            (name, not missing, missing, len(records), n_short, n_long, n_invalid_utf8)
        )
    assert_same_rows(patent_file_audit(spark, location), expected)


def test_rejected_files_on_disk_are_reported(spark, tmp_path, caplog):
    input_dir = tmp_path / "loose"
    input_dir.mkdir()
    header = "patent_title\tpatent_id\tpatent_type\tpatent_date"
    (input_dir / "good.tsv").write_text(f'{header}\n"a\nb"\t7\n')
    (input_dir / "bad.tsv").write_text("patent_id\tpatent_title\n8\tc\n")
    df = read_patent_files(spark, str(input_dir), str(tmp_path))
    assert collect_tuples(df) == [("good.tsv", 1, "7", None, None, "a\nb")]
    assert csv_rows(tmp_path / "refused_files.csv")[1:] == [
        ["bad.tsv", "patent_type,patent_date"]
    ]
    assert "bad.tsv" in caplog.text
