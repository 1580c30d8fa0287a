"""PageRank on the co-inventor network, weighted by shared patents.

A member's incoming rank is the sum of the contributions to all their teams, minus their own. Each
iteration is therefore linear in the number of memberships, regardless of team size.

Contributions are exchanged between the blocks of :mod:`grantloom.graph.blocks` as one double per
routing entry.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from grantloom.graph import kernels
from grantloom.graph.blocks import (
    MEMBERSHIPS_PER_BLOCK,
    apply_block_kernel,
    build_blocks,
)
from grantloom.graph.network import Network
from grantloom.graph.overlap import partner_counts
from grantloom.sources.scratch import Scratch, materialize

_ITERATIONS_PER_WRITE = 5


def inventor_influence(
    network: Network,
    iterations: int = 20,
    damping: float = 0.85,
    block_seats: int = MEMBERSHIPS_PER_BLOCK,
) -> DataFrame:
    """Return each inventor's ``neighbours`` count and ``influence`` (PageRank initialized to 1)."""
    scores = _compute_pagerank(network, iterations, damping, block_seats)
    isolated_score = round(1 - damping, 12) if iterations else 1.0
    connected = scores.join(partner_counts(network.seats), "member")
    return network.members.join(connected, "member", "left").select(
        "inventor_id",
        coalesce("partners", lit(0)).alias("neighbours"),
        coalesce("score", lit(isolated_score)).alias("influence"),
    )


def _compute_pagerank(
    network: Network, iterations: int, damping: float, block_seats: int
) -> DataFrame:
    spark = network.seats.sparkSession

    def send_contributions(block, messages):
        return kernels.send_shares(block, messages, damping)

    def compute_scores(block, messages):
        return kernels.member_scores(block, messages, damping)

    with Scratch(spark) as scratch:
        member_blocks, team_blocks = build_blocks(network, block_seats)
        messages = spark.createDataFrame([], kernels.MESSAGE_SCHEMA).limit(0)
        for iteration in range(1, iterations + 1):
            messages = apply_block_kernel(
                apply_block_kernel(messages, member_blocks, send_contributions),
                team_blocks,
                kernels.send_pools,
            )
            if iteration % _ITERATIONS_PER_WRITE == 0 and iteration < iterations:
                messages = materialize(messages)
        return scratch.keep(
            apply_block_kernel(
                messages, member_blocks, compute_scores, "member long, score double"
            )
        )
