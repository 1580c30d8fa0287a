"""Build nested documents: one per patent, and a single document for the full report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    sort_array,
    struct,
)

from grantloom.operators import leaders
from grantloom.operators.joins import skew_join
from grantloom.operators.links import party_links
from grantloom.operators.series import yearly_counts


def _collect_parties(
    parties: DataFrame, relationships: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Collect each patent's known parties in id order, deduplicating first to bound array size."""
    party_struct = struct(key, *parties.drop(key).columns)
    joined = skew_join(party_links(relationships, key).distinct(), parties, key)
    return joined.groupBy("patent_id").agg(
        sort_array(collect_list(party_struct)).alias(output_col)
    )


def patent_documents(
    patents: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
    relationships: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Return every patent with its category and separate arrays of its inventors and assignees."""
    patent_inventors = _collect_parties(
        inventors, relationships, "inventor_id", "inventors"
    )
    patent_companies = _collect_parties(
        companies, relationships, "company_id", "companies"
    )
    return (
        patents.select("patent_id", "title", "year")
        .join(categories.select("patent_id", "category"), "patent_id", "left")
        .join(patent_inventors, "patent_id", "left")
        .join(patent_companies, "patent_id", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("inventors", "companies")}
        )
    )


def _as_array_subquery(df: DataFrame, order_col: str, fields: Sequence[str]) -> Column:
    """Collect a small DataFrame into a sorted array of structs, as a scalar subquery."""
    entries = collect_list(struct(order_col, struct(*fields).alias("entry")))
    return df.agg(sort_array(entries)["entry"]).scalar()


def build_report_document(
    patents: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
    relationships: DataFrame,
    n: int = 20,
) -> DataFrame:
    """Build a single row with the patent total, three top-``n`` lists and the yearly counts."""
    return patents.agg(count("*").alias("total_patents")).select(
        "total_patents",
        _as_array_subquery(
            leaders.top_inventors(inventors, relationships, n),
            "rank",
            ["rank", "name", "country", "patent_count"],
        ).alias("top_inventors"),
        _as_array_subquery(
            leaders.top_companies(companies, relationships, n),
            "rank",
            ["rank", "name", "patent_count"],
        ).alias("top_companies"),
        _as_array_subquery(
            leaders.top_countries(inventors, relationships, n),
            "rank",
            ["country", "patent_count", "share_pct"],
        ).alias("top_countries"),
        _as_array_subquery(
            yearly_counts(patents), "year", ["year", "patent_count"]
        ).alias("yearly_trends"),
    )
