"""Evaluate the ML models on held-out data and against simple baselines.

The patent texts built in these tests are synthetic.
"""

import logging
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from grantloom import Warehouse
from grantloom.errors import GrantloomError
from grantloom.functions.codes import SECTIONS
from grantloom.models import segments, topics
from grantloom.plans import fragments as sql
from grantloom.plans import learning
from grantloom.plans.technology import load_primary_categories
from tests.support import (
    assert_same_rows,
    csv_rows,
    data_folder,
    duckdb_rows,
    with_row_numbers,
    collect_tuples,
    write_tables,
)


def labelled_patents(location):
    rows = duckdb_rows(
        location,
        f"SELECT patent_id, section FROM patents LEFT JOIN {sql.PRIMARY_CLASSES} USING (patent_id)",
    )
    return {
        patent_id: section if section in SECTIONS else None
        for patent_id, section in rows
    }


def write_texts(folder, rows):
    """Write a test warehouse from (patent_id, text, section) tuples."""
    return write_tables(
        folder,
        patents=[
            (patent_id, None, text, None, 2020, None) for patent_id, text, _ in rows
        ],
        raw_cpc=with_row_numbers(
            (patent_id, section, None, None, "inventional")
            for patent_id, _, section in rows
        ),
    )


def test_section_classifier_outperforms_majority_class_baseline(
    spark, generated, caplog, tmp_path
):
    caplog.set_level(logging.INFO, "grantloom")
    labels = labelled_patents(generated)
    train_labels = {p: s for p, s in labels.items() if s and not p.endswith(("0", "5"))}
    result = collect_tuples(learning.predict_section(spark, generated, tmp_path))
    assert_same_rows([row[:2] for row in result], labels.items() - train_labels.items())

    majority_class = Counter(train_labels.values()).most_common(1)[0][0]
    held_out = [(actual, predicted) for _, actual, predicted in result if actual]
    accuracy = np.mean([actual == predicted for actual, predicted in held_out])
    assert (
        accuracy >= np.mean([actual == majority_class for actual, _ in held_out]) + 0.4
    )
    assert f"{accuracy:.4f}" in caplog.text
    assert float(csv_rows(tmp_path / "section_accuracy.csv")[1][-1]) == pytest.approx(
        accuracy
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        ("1", "Lens", "G"),
        ("2", "yarn", "D"),
        ("3", "yarn", "D"),
        ("4", "lens", "Z"),
    ]
    rows += [("10", "lens", "A"), ("15", "lens", "A"), ("6", None, None)]
    assert_same_rows(
        learning.predict_section(spark, write_texts(tmp_path, rows)),
        [("4", None, "G"), ("10", "A", "G"), ("15", "A", "G"), ("6", None, "D")],
    )


@pytest.mark.parametrize(
    "training", [[], [("1", None, "G")]], ids=["no label", "one label"]
)
def test_section_classifier_handles_zero_or_one_training_label(
    spark, tmp_path, training
):
    location = write_texts(tmp_path, [*training, ("5", "yarn", "D")])
    expected = [("5", "D", "G" if training else None)]
    assert collect_tuples(learning.predict_section(spark, location)) == expected


@pytest.mark.parametrize("tables", ["generated", "awkward"])
def test_segments_converge_and_match_or_beat_dominant_section_baseline(
    spark, request, tables
):
    location = request.getfixturevalue(tables)
    section_counts = defaultdict(lambda: np.zeros(len(SECTIONS)))
    company_sections_sql = f"""SELECT company_id, section
        FROM {sql.COMPANY_PATENTS} JOIN {sql.PRIMARY_CLASSES} USING (patent_id)"""
    for company, section in duckdb_rows(location, company_sections_sql):
        if section in SECTIONS:
            section_counts[company][SECTIONS.index(section)] += 1
    result = collect_tuples(learning.company_segments(spark, location))
    portfolio_sizes = [
        (company, int(row.sum()))
        for company, row in section_counts.items()
        if row.sum() >= 5
    ]
    assert_same_rows([row[:2] for row in result], portfolio_sizes)

    features = np.array(
        [section_counts[company] / patent_count for company, patent_count, _ in result]
    )
    segment_ids = np.array([segment for *_, segment in result])

    def compute_squared_distances(labels):
        centroids = {
            label: features[labels == label].mean(axis=0) for label in set(labels)
        }
        assigned_dist = (
            (features - np.array([centroids[label] for label in labels])) ** 2
        ).sum(axis=1)
        return assigned_dist, np.min(
            [
                ((features - centroid) ** 2).sum(axis=1)
                for centroid in centroids.values()
            ],
            axis=0,
        )

    assigned_dist, nearest_dist = compute_squared_distances(segment_ids)
    assert set(segment_ids) <= set(range(9))
    assert (
        assigned_dist.sum()
        <= compute_squared_distances(features.argmax(axis=1))[0].sum() + 1e-9
    )
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.99


def subclasses_per_company(location, start_year, end_year):
    subclasses = defaultdict(set)
    statement = f"""
        SELECT company_id, cpc_subclass FROM {sql.COMPANY_PATENTS}
        JOIN {sql.PRIMARY_CLASSES} USING (patent_id) JOIN patents USING (patent_id)
        WHERE cpc_subclass IS NOT NULL AND year BETWEEN {start_year} AND {end_year}"""
    for company, subclass in duckdb_rows(location, statement):
        subclasses[company].add(subclass)
    return subclasses


def suggestions(spark, location):
    recommendations = defaultdict(list)
    for company, rank, subclass in sorted(
        learning.recommend_subclasses(spark, location).collect()
    ):
        recommendations[company].append(subclass)
        assert rank == len(recommendations[company])
    return recommendations


@pytest.mark.parametrize("tables", ["generated", "awkward"])
def test_recommends_up_to_five_unseen_subclasses_per_company(spark, request, tables):
    location = request.getfixturevalue(tables)
    histories = subclasses_per_company(location, 1976, 2016)
    candidates = set().union(*histories.values())
    recommendations = suggestions(spark, location)
    assert set(recommendations) <= set(histories)
    for company, seen in histories.items():
        assert len(set(recommendations[company]) & (candidates - seen)) == len(
            recommendations[company]
        )
        assert len(recommendations[company]) == min(5, len(candidates - seen))


def test_recommendations_outperform_popularity_baseline_in_backtest(spark):
    location = data_folder("sf0.1")
    histories = subclasses_per_company(location, 1976, 2016)
    held_out = subclasses_per_company(location, 2017, 2025)
    company_counts = Counter(
        subclass for seen in histories.values() for subclass in seen
    )
    by_popularity = sorted(
        company_counts, key=lambda subclass: (-company_counts[subclass], subclass)
    )
    recommendations = suggestions(spark, location)
    entrants = model_hits = baseline_hits = 0
    for company, seen in histories.items():
        new_subclasses = (held_out[company] & company_counts.keys()) - seen
        entrants += bool(new_subclasses)
        model_hits += bool(new_subclasses.intersection(recommendations[company]))
        baseline_hits += bool(
            new_subclasses.intersection([s for s in by_popularity if s not in seen][:5])
        )
    assert model_hits > baseline_hits
    assert_same_rows(
        learning.recommendation_backtest(spark, location),
        [("model", entrants, model_hits), ("popularity", entrants, baseline_hits)],
    )


def test_topic_model_recovers_dominant_topic_per_year(spark, tmp_path):
    rng = random.Random(2)
    vocab_by_year = {
        2000: [f"loom{n}" for n in range(150)],
        2020: [f"qubit{n}" for n in range(150)],
    }
    patents = [
        (f"{year}-{n}", "The device", " ".join(rng.sample(words, 15)), None, year, None)
        for year, words in vocab_by_year.items()
        for n in range(300)
    ]
    patents.append(("bare", None, None, None, 2000, None))
    patents.append(("undated", "loom1", None, None, None, None))
    result = learning.abstract_topics(
        spark, write_tables(tmp_path, patents=patents), n=2
    ).collect()
    for year, words in vocab_by_year.items():
        rows = [row for row in result if row.year == year]
        top_topic = max(rows, key=lambda row: row.share_pct)
        assert sum(row.share_pct for row in rows) == pytest.approx(100)
        assert top_topic.share_pct > 90 and top_topic.patents == 300
        assert set(top_topic.top_terms.split(", ")) <= set(words)
    assert sum(row.patents for row in result) == len(patents)
    assert [(row.year, row.patents) for row in result if row.topic is None] == [
        (2000, 1)
    ]


def test_dominant_topic_share_is_independent_of_partitioning(spark, tmp_path):
    rng = random.Random(3)
    true_topics = ["cell"] * 300 + [name for name in "abcdefg" for _ in range(100)]
    texts = (
        " ".join(f"{topic}{n}" for n in rng.sample(range(12), 8))
        for topic in true_topics
    )
    rows = [
        (str(n), "A device", text, None, 1950, None) for n, text in enumerate(texts)
    ]
    patents_df = Warehouse(spark, write_tables(tmp_path, patents=rows))["patents"]
    result = topics.topic_trends(patents_df, topics=8).collect()
    top_topic = max(result, key=lambda row: row.share_pct)
    assert top_topic.top_terms.count("cell") == 8 and top_topic.patents == 300
    assert top_topic.share_pct == pytest.approx(30, abs=2)
    assert_same_rows(topics.topic_trends(patents_df.repartition(11), topics=8), result)


def test_segmentation_raises_when_not_converged(spark, generated):
    warehouse = Warehouse(spark, generated)
    inputs = (
        *warehouse.tables("companies", "relationships"),
        load_primary_categories(warehouse),
    )
    with pytest.raises(GrantloomError, match="not settled"):
        segments.company_segments(*inputs, tolerance=-1, max_iterations=2)


@pytest.mark.parametrize(
    "query",
    [
        learning.predict_section,
        learning.company_segments,
        learning.recommend_subclasses,
        learning.abstract_topics,
    ],
)
def test_models_handle_empty_and_dirty_tables(spark, empty, awkward, query):
    empty_result_df = query(spark, empty)
    dirty_result_df = query(spark, awkward)
    assert empty_result_df.dtypes == dirty_result_df.dtypes
    assert empty_result_df.collect() == [] and dirty_result_df.collect()
