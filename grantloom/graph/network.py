"""The bipartite graph of parties and shared patents, as a membership table with numeric ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, when

from grantloom.functions.text import non_empty
from grantloom.operators.joins import find_hot_keys, union_all
from grantloom.sources.scratch import materialize

# Members with more patents than this cannot be a team's lead, which caps the teams per lead.
_LEAD_PATENTS = 1000


class Network:
    """A bipartite graph of known parties (*members*) and the patents they share (*teams*).

    A team of n members takes n membership rows rather than n^2 edges. Members and teams are keyed
    by their lowest link id, which is unique, deterministic and far cheaper to shuffle than a
    string id.

    Attributes:
        pairs: one row per party and patent, with its lowest ``link`` id and ``patent_columns``.
        members: the party id, its numeric ``member`` id and its count of ``patents``.
        seats: one row per membership: ``member``, its ``patents``, ``team`` and the team ``size``.
        led_seats: ``seats`` plus the team's ``lead``, the non-hub member with the most patents,
            or null if there is none.
    """

    def __init__(
        self,
        parties: DataFrame,
        relationships: DataFrame,
        key: str,
        patent_columns: Sequence[str] = (),
    ):
        links = relationships.filter(non_empty(key)).select(
            "id", "patent_id", key, *patent_columns
        )
        hot_keys = find_hot_keys(links, key, "patent_id")
        pair_columns = ["patent_id", key, *patent_columns]

        def get_known_pairs(df: DataFrame, party_ids: DataFrame) -> DataFrame:
            return (
                df.join(party_ids, key, "left_semi")
                .groupBy(pair_columns)
                .agg(F.min("id").alias("link"))
            )

        # Repartition by party once, so the join, aggregation and window share one shuffle.
        regular_df, hot_df = _split_hot_keys(links, key, hot_keys[key])
        regular_df = get_known_pairs(regular_df.repartition(key), parties.select(key))
        if hot_df is not None:
            hot_df = get_known_pairs(
                hot_df,
                broadcast(_split_hot_keys(parties.select(key), key, hot_keys[key])[1]),
            )
        member_aggs = {
            "member": F.min("link"),
            "patents": count("*"),
            "first": F.min(struct("link", "patent_id", *patent_columns)),
        }
        is_first = col("first") == struct("link", "patent_id", *patent_columns)
        member_patents = materialize(
            _add_key_aggregates(regular_df, hot_df, key, member_aggs).withColumn(
                "first", is_first
            )
        )
        self.pairs = member_patents.select(*pair_columns, "link")
        self.members = member_patents.filter("first").select(key, "member", "patents")

        lead_candidate = when(
            col("patents") <= _LEAD_PATENTS, struct("patents", "member")
        )
        team_aggs = {
            "team": F.min("link"),
            "size": count("*"),
            "lead": F.max(lead_candidate),
        }
        splits = _split_hot_keys(
            member_patents.dropna(subset="patent_id"),
            "patent_id",
            hot_keys["patent_id"],
        )
        self.led_seats = materialize(
            _add_key_aggregates(*splits, "patent_id", team_aggs)
            .filter(col("size") > 1)
            .select(
                "member", "patents", "team", "size", col("lead.member").alias("lead")
            )
        )
        self.seats = self.led_seats.drop("lead")


def _split_hot_keys(
    df: DataFrame, key: str, hot_keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows. The latter is None if no key is hot."""
    is_hot = col(key).cast("string").isin(hot_keys)
    return (df.filter(~is_hot), df.filter(is_hot)) if hot_keys else (df, None)


def _add_key_aggregates(
    regular_df: DataFrame, hot_df: DataFrame | None, key: str, aggs: dict[str, Column]
) -> DataFrame:
    """Add per-key aggregates to every row. Hot keys use a broadcast join to avoid window skew."""
    window = Window.partitionBy(key)
    dfs = [
        regular_df.withColumns({name: agg.over(window) for name, agg in aggs.items()})
    ]
    if hot_df is not None:
        aggregated_df = hot_df.groupBy(key).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        dfs.append(hot_df.join(broadcast(aggregated_df), key))
    return union_all(dfs)
