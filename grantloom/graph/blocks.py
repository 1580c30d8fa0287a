"""Block-partitioned graph layout for iterative message passing over team memberships.

Members and teams are hash-partitioned into blocks once. A routing entry (``wire``) represents all
of one node's memberships between a member block and a team block. It is keyed by the member,
unless the team's size exceeds both ``CROWD`` and the member's degree. A high-degree member or a
very large team therefore needs only one entry per block. Teams with the same lead are co-located,
so frequent collaborators need few entries. Each step shuffles one packed array per pair of blocks
instead of one row per membership.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, pmod, when, xxhash64

from grantloom.graph import kernels
from grantloom.graph.network import Network
from grantloom.graph.overlap import CROWD
from grantloom.session import run_concurrently
from grantloom.sources.scratch import materialize

MEMBERSHIPS_PER_BLOCK = 2_000_000


def build_blocks(network: Network, block_size: int) -> tuple[DataFrame, DataFrame]:
    """Materialize the member and team blocks, each as one row with arrays of routing entries."""
    memberships = network.led_seats
    spark = memberships.sparkSession
    num_blocks = max(
        spark.sparkContext.defaultParallelism, ceil(memberships.count() / block_size)
    )
    sides = [("member", "team"), ("team", "member")]
    packed = run_concurrently(
        spark,
        lambda side: materialize(_pack_blocks(memberships, *side, num_blocks)),
        sides,
    )
    return tuple(packed.values())


def apply_block_kernel(
    messages: DataFrame,
    blocks: DataFrame,
    kernel: Callable,
    schema: str = kernels.MESSAGE_SCHEMA,
) -> DataFrame:
    """Cogroup each block with its incoming messages and apply the kernel."""
    return (
        blocks.groupBy("block")
        .cogroup(messages.groupBy("block"))
        .applyInArrow(kernel, schema)
    )


def _pack_blocks(
    memberships: DataFrame, side: str, peer_side: str, num_blocks: int
) -> DataFrame:
    partition_keys = {"member": "member", "team": coalesce("lead", "team")}
    keyed_by_member = col("size") <= greatest("patents", lit(CROWD))
    routes = memberships.select(
        pmod(xxhash64(partition_keys[side]), num_blocks).cast("int").alias("block"),
        pmod(xxhash64(partition_keys[peer_side]), num_blocks).cast("int").alias("peer"),
        keyed_by_member.alias("per_member"),
        when(keyed_by_member, col("member")).otherwise(col("team")).alias("wire"),
        col(side).alias("node"),
        col("patents" if side == "member" else "size").alias("degree"),
        (col("size") - 1).alias("strength"),
    )
    # A node can have multiple memberships on a routing entry only if it is that entry's key.
    is_route_key = col("per_member") == (side == "member")
    aggregated = (
        routes.filter(is_route_key)
        .groupBy(routes.columns[:-1])
        .agg(F.sum("strength").alias("strength"))
    )
    routes = aggregated.unionByName(routes.filter(~is_route_key))
    return routes.groupBy("block").applyInArrow(
        kernels.pack_block, kernels.BLOCK_SCHEMA
    )
