"""Community detection for inventors who repeatedly patent together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from grantloom.graph import kernels
from grantloom.graph.blocks import (
    MEMBERSHIPS_PER_BLOCK,
    apply_block_kernel,
    build_blocks,
)
from grantloom.graph.groups import assign_group_ids
from grantloom.graph.network import Network
from grantloom.graph.overlap import CROWD
from grantloom.operators.joins import skew_join
from grantloom.sources.scratch import Scratch, materialize

# Degree (patents per inventor, or inventors per team) at which a node's vote weight is halved.
HALF_WEIGHT_DEGREE = 50
# Vote weights are integers so that their sums do not depend on row order.
_FULL_VOTE_WEIGHT = 1000
_ITERATIONS_PER_WRITE = 4


def research_communities(
    network: Network, block_seats: int = MEMBERSHIPS_PER_BLOCK
) -> DataFrame:
    """Return each inventor's ``community_id``, ``community_size`` and ``cohesion``.

    Label propagation alternates between patents and inventors until convergence. Each patent takes
    the label with the most votes from its inventors, and each inventor takes the label with the
    highest vote total across their patents, so repeated collaborations outweigh one-off ones.
    Experienced inventors carry more weight, but hubs and very large teams are down-weighted to
    keep a whole network from collapsing into one community.

    Every label change increases the patents' total vote weight or, on a tie, selects an earlier
    label in a fixed ordering. Labels therefore cannot oscillate, and the result is deterministic.

    Cohesion is the fraction of an inventor's collaborations that are within their community. It is
    null for inventors with no collaborators.
    """
    labels = _propagate_labels(network, block_seats)
    members = network.members.join(
        _compute_cohesion(network.seats, labels), "member", "left"
    )
    return assign_group_ids(members, labels, "inventor_id", "cohesion").toDF(
        "inventor_id", "community_id", "community_size", "cohesion"
    )


def _propagate_labels(network: Network, block_seats: int) -> DataFrame:
    """Return each team member's final ``label``. Iterations after convergence are no-ops."""
    spark = network.seats.sparkSession

    def send_member_votes(block, messages):
        return kernels.send_member_votes(
            block, messages, _FULL_VOTE_WEIGHT, HALF_WEIGHT_DEGREE
        )

    def send_team_votes(block, messages):
        return kernels.send_team_votes(block, messages, HALF_WEIGHT_DEGREE)

    with Scratch(spark) as scratch:
        member_blocks, team_blocks = build_blocks(network, block_seats)
        messages = spark.createDataFrame([], kernels.MESSAGE_SCHEMA).limit(0)
        converged = False
        while not converged:
            for _ in range(_ITERATIONS_PER_WRITE):
                messages = apply_block_kernel(
                    apply_block_kernel(messages, member_blocks, send_member_votes),
                    team_blocks,
                    send_team_votes,
                )
            messages = materialize(messages)
            converged = messages.filter(col("sender") == kernels.MOVED).isEmpty()
        labels = apply_block_kernel(
            messages, member_blocks, kernels.member_labels, "member long, label long"
        )
        return scratch.keep(labels)


def _compute_cohesion(memberships: DataFrame, labels: DataFrame) -> DataFrame:
    is_large_team = col("size") > CROWD
    group_keys = ["team", "label"]
    small_teams = skew_join(memberships.filter(~is_large_team), labels, "member")
    large_teams = skew_join(memberships.filter(is_large_team), labels, "member")
    label_counts = large_teams.groupBy(group_keys).agg(count("*").alias("faction"))
    cohesion = F.sum(col("faction") - 1) / F.sum(col("size") - 1)
    return (
        small_teams.withColumn(
            "faction", count("*").over(Window.partitionBy(group_keys))
        )
        .unionByName(skew_join(large_teams, label_counts, group_keys))
        .groupBy("member")
        .agg(cohesion.alias("cohesion"))
    )
