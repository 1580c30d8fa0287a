"""Exact patent co-occurrence between members, without self-joining large teams.

Teams of at most ``max_small_team_size`` members are self-joined, which yields a bounded number of
rows per membership. Members of larger teams are never paired. Members with exactly the same set of
large teams form an equivalence class, a *circle*, and are processed as one. A circle's largest
team, its *anchor*, is accounted for by its size alone. Together, the two paths give the same
result as a full self-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from grantloom.operators.joins import skew_join, union_all
from grantloom.sources.scratch import materialize

CROWD = 100


def partner_counts(
    memberships: DataFrame, max_small_team_size: int = CROWD
) -> DataFrame:
    """Count the distinct ``partners`` of each ``member`` that belongs to a team."""
    pairs = _small_team_pairs(memberships, max_small_team_size)
    circles = _Circles.find(memberships, max_small_team_size)
    if circles:
        pairs = circles.add_crowds_shared(pairs).filter(col("crowds_shared") == 0)
    partial_counts = pairs.select(
        explode(array("member", "other")).alias("member"), lit(1).alias("partners")
    )
    if circles:
        partial_counts = partial_counts.unionByName(circles.partners())
    return partial_counts.groupBy("member").agg(F.sum("partners").alias("partners"))


def strong_tie_edges(
    memberships: DataFrame,
    min_shared: int,
    min_fraction: float,
    max_small_team_size: int = CROWD,
) -> DataFrame:
    """Return (``member``, ``other``) edges that preserve the connected components of strong ties.

    Two members have a strong tie if they share at least ``min_shared`` patents (two or more), and
    these make up at least ``min_fraction`` of the smaller of their two patent counts.
    """
    if min_shared < 2:
        raise ValueError("A close tie needs at least two shared patents.")
    shared = col("shared")
    is_strong_tie = (shared >= min_shared) & (shared >= col("patents") * min_fraction)
    memberships = memberships.filter(col("patents") >= min_shared)
    pairs = _small_team_pairs(memberships, max_small_team_size)
    circles = _Circles.find(memberships, max_small_team_size)
    if not circles:
        return pairs.filter(is_strong_tie).select("member", "other")
    pairs = circles.add_crowds_shared(pairs).withColumn(
        "shared", shared + col("crowds_shared")
    )
    return (
        pairs.filter(is_strong_tie)
        .select("member", "other")
        .unionByName(circles.ties(is_strong_tie))
    )


def _small_team_pairs(memberships: DataFrame, max_small_team_size: int) -> DataFrame:
    """Count ``shared`` small teams per pair ``member`` < ``other``, with the lower ``patents``."""
    small_teams = memberships.filter(col("size") <= max_small_team_size)
    others = small_teams.select(
        "team", col("member").alias("other"), col("patents").alias("theirs")
    )
    return (
        small_teams.join(others, "team")
        .filter(col("member") < col("other"))
        .groupBy("member", "other")
        .agg(
            count("*").alias("shared"),
            F.min(least("patents", "theirs")).alias("patents"),
        )
    )


class _Circles:
    """Members grouped by their set of large teams.

    Each circle is identified by its representative, the member with the fewest patents.
    """

    @classmethod
    def find(
        cls, memberships: DataFrame, max_small_team_size: int
    ) -> "_Circles | None":
        """Build the circles, or return None if there are no large teams."""
        large_teams = memberships.filter(col("size") > max_small_team_size)
        return None if large_teams.isEmpty() else cls(large_teams)

    def __init__(self, large_teams: DataFrame):
        # Identify each member's set of teams by a 128-bit fingerprint, to avoid collecting it.
        hashes = (bit_xor(xxhash64(lit(seed), "team")) for seed in (0, 1))
        fingerprints = large_teams.groupBy("member", "patents").agg(
            array(*hashes).alias("teams"),
            F.max(struct("size", "team")).alias("largest"),
        )
        representative = F.min(struct("patents", "member"))
        circles = fingerprints.groupBy("teams").agg(
            representative["member"].alias("circle"), count("*").alias("people")
        )
        self._members = materialize(
            skew_join(fingerprints, circles, "teams").select(
                "member",
                "patents",
                "circle",
                "people",
                col("largest.team").alias("anchor"),
                col("largest.size").alias("anchor_size"),
            )
        )
        representatives = self._members.filter(col("member") == col("circle"))
        self._seats = materialize(
            skew_join(large_teams.select("member", "team"), representatives, "member")
        )
        other_columns = {"other_circle": col("circle"), "other_people": col("people")}
        others = self._seats.withColumns(other_columns).select("team", *other_columns)
        overlaps = skew_join(
            self._seats.filter(col("team") != col("anchor")), others, "team"
        )
        # Count the teams shared by each pair of circles, excluding the first one's anchor. Each
        # circle is also paired with itself, so that every circle has a row.
        self._meetings = materialize(
            overlaps.unionByName(
                representatives.withColumns(other_columns), allowMissingColumns=True
            )
            .groupBy("circle", "patents", "anchor", *other_columns)
            .agg(count("team").alias("meetings"))
        )

    def add_crowds_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``crowds_shared``, the number of large teams shared by ``member`` and ``other``."""
        member_circles = self._members.select("member", "circle", "anchor")
        other_circles = self._members.select("member", "circle").toDF(
            "other", "other_circle"
        )
        with_circles = skew_join(
            skew_join(pairs, member_circles, "member", "left"),
            other_circles,
            "other",
            "left",
        )
        join_keys = ["circle", "other_circle"]
        overlaps = skew_join(
            with_circles,
            self._meetings.select(*join_keys, "meetings"),
            join_keys,
            "left",
        )
        shared = coalesce("meetings", lit(0)) + col("on_anchor")
        return self._check_anchor(overlaps).select(
            *pairs.columns, shared.alias("crowds_shared")
        )

    def partners(self) -> DataFrame:
        """Count each ``member``'s distinct ``partners`` on large teams."""
        non_anchor_partners = F.sum(col("other_people") * (1 - col("on_anchor")))
        overlaps = self._check_anchor(self._meetings)
        non_anchor_counts = overlaps.groupBy("circle").agg(
            non_anchor_partners.alias("beyond")
        )
        partners = col("anchor_size") - 1 + col("beyond")
        return skew_join(self._members, non_anchor_counts, "circle").select(
            "member", partners.alias("partners")
        )

    def ties(self, is_strong_tie: Column) -> DataFrame:
        """Return edges for the strong ties that hold on large teams alone.

        If any member of a circle has such a tie to another circle, then its representative has one
        to every member of that circle. One edge between the representatives and a star within the
        other circle therefore preserve connectivity.
        """
        strong_ties = (
            self._check_anchor(self._meetings)
            .withColumn("shared", col("meetings") + col("on_anchor"))
            .filter(is_strong_tie)
        )
        target_circles = strong_ties.select(
            col("other_circle").alias("circle")
        ).distinct()
        star_edges = skew_join(self._members, target_circles, "circle", "left_semi")
        edge_dfs = [
            strong_ties.select("circle", "other_circle"),
            star_edges.select("member", "circle"),
        ]
        return union_all(df.toDF("member", "other") for df in edge_dfs)

    def _check_anchor(self, df: DataFrame) -> DataFrame:
        """Add ``on_anchor``: 1 if ``other_circle`` belongs to the row's ``anchor`` team, else 0."""
        membership_flags = self._seats.select("team", "circle", lit(1)).toDF(
            "anchor", "other_circle", "on_anchor"
        )
        return skew_join(
            df, membership_flags, ["anchor", "other_circle"], "left"
        ).fillna(0, "on_anchor")
