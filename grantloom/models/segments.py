"""Cluster companies by their distribution of patents across technology sections."""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    from_json,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from grantloom.errors import GrantloomError
from grantloom.functions.codes import SECTIONS
from grantloom.operators.portfolios import portfolio_counts
from grantloom.sources.scratch import materialize


def section_distributions(
    companies: DataFrame,
    relationships: DataFrame,
    categories: DataFrame,
    min_patents: int,
) -> DataFrame:
    """Return each company's ``patents`` count and share of patents per section (``mix``).

    Companies with fewer than ``min_patents`` patents are excluded.
    """
    sections = categories.filter(col("section").isin(*SECTIONS)).select(
        "patent_id", "section"
    )
    total_patents = F.sum("patents")
    shares = (
        F.sum(when(col("section") == section, col("patents")).otherwise(0))
        / total_patents
        for section in SECTIONS
    )
    return (
        portfolio_counts(companies, relationships, sections)
        .groupBy("company_id")
        .agg(total_patents.alias("patents"), array(*shares).alias("mix"))
        .filter(col("patents") >= min_patents)
    )


def company_segments(
    companies: DataFrame,
    relationships: DataFrame,
    categories: DataFrame,
    min_patents: int = 5,
    tolerance: float = 0.005,
    max_iterations: int = 100,
) -> DataFrame:
    """Assign each company a ``segment`` from 0 to 8 using k-means.

    Companies are initially grouped by their largest section, which needs no random seed and gives
    a baseline that iterations can only improve. The algorithm converges when the fraction of
    companies that would be reassigned is at most ``tolerance``, and raises ``GrantloomError`` if
    that takes more than ``max_iterations``. Each iteration is a single aggregation that collects
    at most nine centroids to the driver.
    """
    distributions = materialize(
        section_distributions(companies, relationships, categories, min_patents)
    )
    mean_distribution = array(
        *(avg(col("mix")[index]) for index in range(len(SECTIONS)))
    )

    def collect_segment_stats(segment: Column, previous: Column) -> list[Row]:
        assigned = distributions.select(
            "mix", segment.alias("segment"), previous.alias("before")
        )
        return (
            assigned.groupBy("segment")
            .agg(
                mean_distribution.alias("centre"),
                count("*").alias("companies"),
                count_if(col("segment") != col("before")).alias("moved"),
            )
            .collect()
        )

    segment = (array_position("mix", array_max("mix")) - 1).cast("int")
    segments = collect_segment_stats(segment, segment)
    for _ in range(max_iterations):
        next_segment = _nearest_segment(segments)
        segments = collect_segment_stats(next_segment, segment)
        if sum(s.moved for s in segments) <= tolerance * sum(
            s.companies for s in segments
        ):
            return distributions.select(
                "company_id", "patents", segment.alias("segment")
            )
        segment = next_segment
    raise GrantloomError(
        f"The segments have not settled after {max_iterations} iterations."
    )


def _nearest_segment(segments: list[Row]) -> Column:
    """Return the segment whose centroid is nearest to ``mix``, breaking ties by lowest id."""

    def distance_to(centroid: Column) -> Column:
        squared_diffs = zip_with("mix", centroid.centre, lambda x, y: (x - y) * (x - y))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance, centroid.segment.alias("id"))

    centroids_json = json.dumps(
        [{"segment": s.segment, "centre": s.centre} for s in segments]
    )
    centroids = from_json(
        lit(centroids_json), "array<struct<segment:int,centre:array<double>>>"
    )
    return array_min(transform(centroids, distance_to))["id"]
