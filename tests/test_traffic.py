"""Tests that expensive jobs limit scan and shuffle volume without changing their results.

All IDs are synthetic. They are hash digests, which compress as poorly as real IDs do.
"""

import random
import re
from datetime import date
from functools import partial
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from grantloom import Warehouse
from grantloom.graph import communities, influence, kernels
from grantloom.graph.network import Network
from grantloom.jobs.load import load_warehouse
from grantloom.model import SCHEMAS
from grantloom.operators import joins, leaders, merges, quality
from grantloom.operators.numbering import add_row_number
from grantloom.sources.delimited import read_tsv
from tests.support import (
    assert_same_rows,
    with_row_numbers,
    collect_tuples,
    write_tables,
)
from tests.test_graph import (
    brute_force_influence,
    inventor_network,
    random_teams,
    write_teams,
)


def generate_synthetic_id(value) -> str:
    return md5(str(value).encode()).hexdigest()


@pytest.fixture
def task_total(spark, configure, tmp_path_factory):
    """Return a function that sums a task metric from an action's event log, auto-broadcast off."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")

    def measure(metric: bytes, action) -> int:
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        values = re.findall(rb'"%b":(\d+)' % metric, (log_dir / "log").read_bytes())
        assert values
        return sum(map(int, values))

    return measure


@pytest.fixture
def shuffled(task_total):
    """Return a function that measures the shuffle bytes written by an action."""
    return partial(task_total, b"Shuffle Bytes Written")


@pytest.fixture
def rows_read(task_total):
    """Return a function that counts the rows an action reads from files."""
    return partial(task_total, b"Records Read")


@pytest.fixture(scope="module")
def labs(tmp_path_factory):
    """Write 200,000 inventor-patent edges: 10,000 labs of six, five 4-inventor patents each."""
    rng = random.Random(2)
    lab_members = [
        [generate_synthetic_id((lab, n)) for n in range(6)] for lab in range(10_000)
    ]
    teams = [rng.sample(members, 4) for members in lab_members for _ in range(5)]
    return write_teams(tmp_path_factory.mktemp("labs"), teams)


def test_network_shuffles_string_ids_once(spark, labs, shuffled):
    assert shuffled(lambda: inventor_network(spark, labs)) < 130 * 200_000


def test_community_detection_iterations_do_not_shuffle_edges(spark, labs, shuffled):
    network = inventor_network(spark, labs)
    assert (
        shuffled(lambda: communities.research_communities(network).collect())
        < 200 * 200_000
    )


def test_hot_key_handling_does_not_change_network(spark, monkeypatch):
    teams = [*enumerate(random_teams(2)), (None, ["m0", "m1", "x"])]
    links = with_row_numbers(
        [(patent, member) for patent, team in teams for member in team] * 2
    )
    links = spark.createDataFrame(links, "id long, patent_id string, party string")
    parties = links.select("party").filter("party != 'orphan'")
    baseline = Network(parties, links, "party")
    monkeypatch.setattr(joins, "HOT_ROWS", 12)
    assert all(joins.find_hot_keys(links, "party", "patent_id").values())
    with_hot_keys = Network(parties, links, "party")
    for table in ("pairs", "members", "led_seats"):
        assert_same_rows(
            getattr(with_hot_keys, table), getattr(baseline, table).collect()
        )


def test_communities_unchanged_by_small_blocks_and_high_degree_nodes(
    spark, tmp_path, monkeypatch
):
    network = inventor_network(spark, write_teams(tmp_path, random_teams(3)))
    expected = communities.research_communities(network).collect()
    for module in ("blocks", "communities"):
        monkeypatch.setattr(f"grantloom.graph.{module}.CROWD", 2)
    assert_same_rows(communities.research_communities(network, block_seats=5), expected)


def test_label_tiebreak_hash_matches_spark_xxhash64(spark):
    labels_df = spark.range(-50, 50).select(
        (col("id") * 123_456_789_012_345).alias("n")
    )
    labels, hashes = zip(*labels_df.select("n", xxhash64("n")).collect())
    assert tuple(kernels._xxhash64(np.array(labels))) == hashes


def test_merge_does_not_shuffle_unchanged_rows(spark, tmp_path, shuffled):
    target_df = spark.range(50_000).selectExpr(
        "string(id) AS key", "md5(string(id)) AS text"
    )
    target_df.write.parquet(f"{tmp_path}/t.parquet")
    source_df = spark.range(49_990, 50_010).selectExpr(
        "string(id) AS key", "'new' AS text"
    )
    assert shuffled(merges.diff_delivery(target_df, source_df, "key").collect) < 50_000
    with Warehouse(spark, tmp_path).update() as update:
        assert shuffled(lambda: update.upsert("t", source_df, "key")) < 50_000
    expected = [
        (str(n), generate_synthetic_id(n) if n < 49_990 else "new")
        for n in range(50_010)
    ]
    assert_same_rows(Warehouse(spark, tmp_path)["t"], expected)


@pytest.mark.parametrize("copies", [0, 25])
def test_rows_are_scanned_once_when_row_number_is_unused(spark, rows_read, copies):
    keys = [(None,), ("",), ("p",), ("p",)] * copies
    df = add_row_number(spark.createDataFrame(keys, "key string"), [], "id")
    assert (
        rows_read(df.count)
        == rows_read(df.select("key").distinct().collect)
        == len(keys)
    )
    assert_same_rows(df.select("key"), keys)
    assert_same_rows(df.select("id"), zip(range(1, len(keys) + 1)))


@pytest.mark.parametrize("words", [1, 8, 1 << 19])
@pytest.mark.parametrize("odd_key", [None, ""])
def test_filter_by_key_is_exact_for_any_bloom_filter_size(
    spark, monkeypatch, words, odd_key
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    keys = [(key,) for key in [None, "", *map(str, range(300))] * 2]
    filter_keys = [(key,) for key in [odd_key, *map(str, range(200, 400))] * 2]
    left_df, right_df = (
        spark.createDataFrame(side, "key string") for side in (keys, filter_keys)
    )
    for how, keep_matches in (("left_semi", True), ("left_anti", False)):
        expected = [key for key in keys if (key in filter_keys) == keep_matches]
        assert_same_rows(joins.filter_by_key(left_df, right_df, "key", how), expected)


def test_top_n_shuffles_only_candidate_links(spark, shuffled):
    company_id_expr = "md5(string(if(id < 1000, id % 3, id % 20000))) AS company_id"
    links = spark.range(0, 100_000, 1, 2).selectExpr(
        "string(id) AS patent_id", company_id_expr
    )
    companies = spark.range(20_000).selectExpr("md5(string(id)) AS company_id")
    top_df = leaders.top_companies(companies, links, 3)
    assert shuffled(top_df.collect) < 15 * 100_000
    assert collect_tuples(top_df, "patent_count") == [(338,), (337,), (337,)]


@pytest.mark.parametrize("decoys_known", [False, True])
def test_top_n_is_correct_despite_many_duplicate_links(spark, decoys_known):
    decoys = [f"decoy{n}" for n in range(15)]
    links = [(patent, decoy) for decoy in decoys for patent in "pq" * 3] + [
        ("p", "a"),
        ("q", "a"),
    ]
    links = spark.createDataFrame(links, "patent_id string, company_id string")
    companies = spark.createDataFrame(
        zip(["a", *decoys * decoys_known]), "company_id string"
    )
    assert collect_tuples(leaders.top_companies(companies, links, 1)) == [(1, "a", 2)]


def test_top_n_with_dominant_companies_scans_links_at_most_twice(
    spark, tmp_path, rows_read
):
    links = with_row_numbers(
        (str(n), None, str(n % 3 if n < 900 else n % 500)) for n in range(10_000)
    )
    companies = [(str(n), None) for n in range(500)]
    warehouse = Warehouse(
        spark, write_tables(tmp_path, companies=companies, relationships=links)
    )
    top_df = leaders.top_companies(
        warehouse["companies"], warehouse["relationships"], 3
    )
    assert rows_read(top_df.collect) <= 2 * (len(links) + len(companies))
    assert collect_tuples(top_df, "company_id", "patent_count") == [
        ("0", 318),
        ("1", 318),
        ("2", 318),
    ]


@pytest.mark.parametrize("buckets", [1, 64, 1 << 18])
def test_top_n_handles_ties_duplicates_and_nulls_across_buckets(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(leaders, "_BOUND_BUCKETS", buckets)
    tied_ids = [f"c{n:03d}" for n in range(200)]
    links = [(patent, company) for company in tied_ids for patent in "pq"] + [
        (None, "idle")
    ] * 9
    links += [
        (patent, company)
        for company in (None, "", "orphan", "twice")
        for patent in "pqrr"
    ]
    links = spark.createDataFrame(links, "patent_id string, company_id string")
    company_ids = [*tied_ids, None, "", "idle", "twice", "twice"]
    companies = spark.createDataFrame(zip(company_ids), "company_id string")
    expected = with_row_numbers(
        [("twice", 3)] * 2 + [(company, 2) for company in tied_ids] + [("idle", 0)]
    )
    for n in (5, 300):
        assert (
            collect_tuples(leaders.top_companies(companies, links, n)) == expected[:n]
        )
    assert (
        collect_tuples(
            leaders.top_companies(companies, links.filter("patent_id = 'absent'"))
        )
        == []
    )


@pytest.mark.parametrize("last", ["one line", "two\nlines"])
def test_headers_and_rare_multiline_records_need_no_extra_scan(
    spark, tmp_path, rows_read, last
):
    (tmp_path / "f.tsv").write_text("a\n" + "x\n" * 200_000 + f'"{last}"\n')

    def read_and_check_counts():
        counts_df = read_tsv(spark, str(tmp_path), ["a"]).groupBy("a").count()
        assert_same_rows(counts_df, [("x", 200_000), (last, 1)])

    assert rows_read(read_and_check_counts) < 3.5 * 200_000


def test_load_profile_scans_once_and_shuffles_no_keys(
    spark, tmp_path, rows_read, shuffled
):
    records = "".join(
        f"{generate_synthetic_id(n)},Name {n % 7},US\n" for n in range(10_000)
    )
    (tmp_path / "clean_inventors.csv").write_text(
        f"inventor_id,name,country\n{records},,\n,,JP\n"
    )
    profile_df = load_warehouse(spark, str(tmp_path), f"{tmp_path}/warehouse")
    assert rows_read(lambda: profile_df.select("*").collect()) == 10_002
    assert shuffled(lambda: profile_df.select("*").collect()) < 10_000
    assert_same_rows(
        profile_df.filter("row_count > 0").drop("table_name", "row_count"),
        [("inventor_id", 2, 10_000), ("name", 2, 7), ("country", 1, 2)],
    )


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_profile_counts_nulls_and_distinct_values_per_column(spark, copies):
    text = "long " * 20
    patents = [
        ("2001", "2001", f"{text}a", date(2001, 1, 1), 2001, "2001"),
        ("2001", f"{text}a", f"{text}b", date(2001, 1, 2), 2001, ""),
        ("", f"{text}b", "", None, -1, "null"),
        (None,) * 6,
    ] * copies
    expected = []
    for index, name in enumerate(SCHEMAS["patents"].names):
        cells = [patent[index] for patent in patents]
        expected.append(
            ("patents", name, len(cells), cells.count(None), len(set(cells) - {None}))
        )
    df = spark.createDataFrame(patents, SCHEMAS["patents"])
    assert_same_rows(quality.profile_columns("patents", df), expected)


def test_influence_iterations_shuffle_less_than_one_value_per_edge(
    spark, labs, shuffled
):
    network = inventor_network(spark, labs)
    assert (
        shuffled(lambda: influence.inventor_influence(network).collect())
        < 40 * 8 * 200_000
    )


def test_influence_matches_brute_force_with_high_degree_nodes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("grantloom.graph.blocks.CROWD", 2)
    location = write_teams(tmp_path, random_teams(3))
    result = influence.inventor_influence(
        inventor_network(spark, location), block_seats=5
    )
    assert_same_rows(result, brute_force_influence(location))
