"""Inventor networks and corporate groups, computed as connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lower,
    monotonically_increasing_id,
)

from grantloom.functions.text import non_empty
from grantloom.graph.components import connected_components, star_edges
from grantloom.graph.network import Network
from grantloom.graph.overlap import CROWD, strong_tie_edges
from grantloom.model import UNKNOWN
from grantloom.operators.joins import skew_join
from grantloom.sources.scratch import materialize


def assign_group_ids(
    entities: DataFrame, labels: DataFrame, key: str, *extra_cols: str
) -> DataFrame:
    """Return ``key``, ``group_id`` and ``group_size``, using a group's minimum ``key`` as its ID.

    ``entities`` must contain ``key`` and ``member``. ``labels`` maps each member to a group label,
    which is the numeric ID of a labelled member. Unlabelled entities form singleton groups. The
    ``extra_cols`` of ``entities`` are appended to the output.
    """
    labelled = entities.join(labels.toDF("member", "label"), "member", "left").select(
        key, *extra_cols, coalesce("label", "member").alias("label")
    )
    groups = labelled.groupBy("label").agg(
        F.min(key).alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(labelled, groups, "label").select(
        key, "group_id", "group_size", *extra_cols
    )


def inventor_networks(network: Network) -> DataFrame:
    """Return the ID and size of each inventor's connected component in the co-inventor graph."""
    components = connected_components(star_edges(network.seats, "team", "member"))
    return assign_group_ids(network.members, components, "inventor_id").toDF(
        "inventor_id", "network_id", "network_size"
    )


def company_groups(
    companies: DataFrame,
    relationships: DataFrame,
    min_shared: int = 2,
    min_fraction: float = 0.25,
    crowd: int = CROWD,
) -> DataFrame:
    """Return the ID, size and distinct patent count of each company's corporate group.

    Companies are linked by a case-insensitive name match or by strong co-ownership, as defined by
    :func:`grantloom.graph.overlap.strong_tie_edges`.
    """
    network = Network(companies, relationships, "company_id")
    # Assign new node IDs to include unlinked companies, and materialize to keep the IDs stable.
    nodes = materialize(
        companies.filter(non_empty("company_id"))
        .join(network.members.select("company_id", "member"), "company_id", "left")
        .select(
            "company_id",
            lower("name").alias("name"),
            col("member").alias("owner"),
            monotonically_increasing_id().alias("member"),
        )
    )
    memberships = skew_join(
        network.seats.withColumnRenamed("member", "owner"),
        nodes.select("owner", "member"),
        "owner",
    )
    named_nodes = nodes.filter(~col("name").isin("", UNKNOWN.lower()))
    edges = star_edges(named_nodes, "name", "member").unionByName(
        strong_tie_edges(memberships, min_shared, min_fraction, crowd)
    )
    groups = assign_group_ids(nodes, connected_components(edges), "company_id")
    patent_counts = (
        skew_join(network.pairs, groups, "company_id")
        .groupBy("group_id")
        .agg(count_distinct("patent_id").alias("group_patents"))
    )
    return (
        skew_join(groups, patent_counts, "group_id", "left")
        .fillna(0, "group_patents")
        .select("company_id", "group_id", "group_size", "group_patents")
    )
