"""Breadth-first search over the member-team graph, with chains contracted into shortcut edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    reverse,
    struct,
    when,
)

from grantloom.graph.network import Network
from grantloom.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    skew_join,
    union_all,
)
from grantloom.sources.scratch import Scratch, materialize, materialize_counted

LEVELS_PER_TRIM = 4


def collaboration_distance(
    network: Network, broadcast_ids: int = BROADCAST_ROWS
) -> DataFrame:
    """Return each inventor's hop ``distance`` from the most prolific one, or null if unreachable.

    Networks have long peripheral chains that would take one BFS level per member. Each chain is
    contracted into a single edge, and its members' distances are derived from the endpoints
    afterwards. Levels with at most ``broadcast_ids`` patents are broadcast to avoid shuffling the
    memberships.
    """
    top_inventor = network.members.orderBy(desc("patents"), "inventor_id").limit(1)
    with Scratch(top_inventor.sparkSession) as scratch:
        source = materialize(
            top_inventor.select("member", "patents", lit(0).alias("distance"))
        )
        chain_endpoints = _find_chain_endpoints(network.seats, source)
        memberships = skew_join(
            network.seats, chain_endpoints.select("member"), "member", "left_anti"
        )
        shortcuts = _build_shortcut_edges(chain_endpoints).join(
            network.members.select("member", "patents"), "member"
        )
        visited = materialize(
            _compute_shortest_distances(
                materialize(memberships), materialize(shortcuts), source, broadcast_ids
            )
        )
        chain_distances = (
            skew_join(chain_endpoints, visited.toDF("end", "distance"), "end")
            .groupBy("member")
            .agg(F.min(col("distance") + col("steps")).alias("distance"))
        )
        distances = scratch.keep(visited.unionByName(chain_distances))
    return network.members.join(distances, "member", "left").select(
        "inventor_id", "distance"
    )


def _find_chain_endpoints(memberships: DataFrame, source: DataFrame) -> DataFrame:
    """Return both chain endpoints (``end``) and hop counts (``steps``) per interior ``member``.

    An interior member is any member other than the source who belongs only to two-person teams
    and has exactly two distinct partners. Endpoints are found by pointer jumping, which doubles
    the distance each pointer spans per iteration.
    """
    pairs = (
        memberships.filter("size = 2")
        .groupBy("team")
        .agg(F.min("member"), F.max("member"))
    )
    partner = when(col("member") == col("low"), col("high")).otherwise(col("low"))
    interior_members = (
        skew_join(memberships, pairs.toDF("team", "low", "high"), "team", "left")
        .select("member", partner.alias("partner"))
        .distinct()
        .groupBy("member")
        .agg(count("*"), count("partner"), array(F.min("partner"), F.max("partner")))
        .toDF("member", "kinds", "partners", "ends")
        .filter("kinds = 2 AND partners = 2")
        .join(source, "member", "left_anti")
    )
    # ``first`` is a pointer's first hop from its member, and ``last`` is the node before ``end``.
    initial_cols = {"end": col("first"), "last": col("member"), "steps": lit(1)}
    directed_edges = interior_members.select("member", explode("ends").alias("first"))
    pointers, num_pointers = materialize_counted(
        directed_edges.withColumns(initial_cols)
    )
    num_active, prev_num_active = num_pointers, None
    # Some chain pointers finish in every iteration, so an unchanged count means only cycles remain.
    while num_active and num_active != prev_num_active:
        successors = pointers.select(
            struct("member", "first", "end", "last", "steps").alias("on")
        )
        join_condition = (col("end") == col("on.member")) & (
            col("last") != col("on.first")
        )
        updated_cols = {
            "end": coalesce("on.end", "end"),
            "last": coalesce("on.last", "last"),
            "steps": col("steps") + coalesce("on.steps", lit(0)),
            "moved": col("on").isNotNull(),
        }
        joined = pointers.join(
            broadcast_if_small(successors, num_pointers), join_condition, "left"
        )
        pointers = materialize(joined.withColumns(updated_cols).drop("on"))
        num_active, prev_num_active = pointers.filter("moved").count(), num_active
    return pointers.select("member", "end", "steps")


def _build_shortcut_edges(chain_endpoints: DataFrame) -> DataFrame:
    """Build edges between chain endpoints (``start``, ``member``) with the minimum ``steps``."""
    endpoints = array(F.min("end"), F.max("end")).alias("ends")
    return (
        chain_endpoints.groupBy("member")
        .agg(endpoints, F.sum("steps").cast("int").alias("steps"))
        .select(
            inline(arrays_zip("ends", reverse("ends"))).alias("start", "member"),
            "steps",
        )
        .groupBy("start", "member")
        .agg(F.min("steps").alias("steps"))
    )


def _compute_shortest_distances(
    memberships: DataFrame, shortcuts: DataFrame, source: DataFrame, broadcast_ids: int
) -> DataFrame:
    """Return the ``distance`` to each reachable ``member``, visiting the nearest level first."""
    frontier = source
    visited_levels = [source.limit(0)]
    recent_levels = []
    while (
        level_stats := frontier.groupBy("distance")
        .sum("patents")
        .orderBy("distance")
        .first()
    ):
        distance, num_patents = level_stats
        level = frontier.filter(col("distance") == distance)
        use_broadcast = num_patents <= broadcast_ids
        starts = level.select(col("member").alias("start"))
        out_edges = shortcuts.join(
            broadcast(starts) if use_broadcast else starts, "start", "left_semi"
        )
        candidates = [
            _neighbours(memberships, level, use_broadcast).withColumn(
                "distance", lit(distance + 1)
            ),
            out_edges.select(
                "member", "patents", (col("steps") + distance).alias("distance")
            ),
        ]
        by_member = union_all([frontier, *candidates, *recent_levels]).groupBy(
            "member", "patents"
        )
        min_distances = by_member.agg(F.min("distance").alias("distance"))
        frontier = materialize(min_distances.filter(col("distance") > distance))
        visited_levels.append(level)
        recent_levels.append(level)
        # Members pruned from the graph cannot be revisited, so they no longer need to be tracked.
        if len(recent_levels) == LEVELS_PER_TRIM:
            visited_members = union_all(recent_levels).select("member")
            recent_levels = []
            memberships = materialize(
                skew_join(memberships, visited_members, "member", "left_anti")
            )
            shortcuts = materialize(
                skew_join(shortcuts, visited_members, "member", "left_anti")
            )
    return union_all(visited_levels).select("member", "distance")


def _neighbours(
    memberships: DataFrame, level: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Return the members of every team that has a member in ``level``, one row per membership."""
    for join_key in ("member", "team"):
        if use_broadcast:
            level = memberships.join(
                broadcast(level.select(join_key)), join_key, "left_semi"
            )
        else:
            level = skew_join(
                memberships, level.select(join_key).distinct(), join_key, "left_semi"
            )
    return level.select("member", "patents")
