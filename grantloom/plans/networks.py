"""Graph queries for co-inventor networks and corporate groups."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from grantloom.graph import communities, distance, groups, influence
from grantloom.graph.network import Network
from grantloom.sources.scratch import Scratch
from grantloom.sources.warehouse import Warehouse


def _run_co_inventor_analysis(
    spark: SparkSession, location: str, analysis_fn: Callable[..., DataFrame], *args
) -> DataFrame:
    """Run an analysis on the co-inventor network and clean up its intermediate data."""
    warehouse = Warehouse(spark, location)
    with Scratch(spark) as scratch:
        network = Network(
            warehouse["inventors"], warehouse["relationships"], "inventor_id"
        )
        return scratch.keep(analysis_fn(network, *args))


def inventor_networks(spark: SparkSession, location: str) -> DataFrame:
    """Group inventors into connected components linked by shared patents."""
    return _run_co_inventor_analysis(spark, location, groups.inventor_networks)


def inventor_influence(
    spark: SparkSession, location: str, iterations: int = 20
) -> DataFrame:
    """Compute each inventor's influence score in the co-inventor network."""
    return _run_co_inventor_analysis(
        spark, location, influence.inventor_influence, iterations
    )


def collaboration_distance(spark: SparkSession, location: str) -> DataFrame:
    """Compute each inventor's shortest-path distance in hops from the most prolific inventor."""
    return _run_co_inventor_analysis(spark, location, distance.collaboration_distance)


def research_communities(spark: SparkSession, location: str) -> DataFrame:
    """Detect communities of close collaborators in the co-inventor network."""
    return _run_co_inventor_analysis(spark, location, communities.research_communities)


def company_groups(spark: SparkSession, location: str) -> DataFrame:
    """Resolve company ids into corporate groups by matching names and strong co-ownership."""
    warehouse = Warehouse(spark, location)
    with Scratch(spark) as scratch:
        return scratch.keep(
            groups.company_groups(warehouse["companies"], warehouse["relationships"])
        )
