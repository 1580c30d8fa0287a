"""Transform the raw tables of a delivery into patents, inventors, companies and their links.

Missing text is ``''`` here, as in the clean files; it becomes null on load. Patent ids are
joined on their raw values and stripped afterwards. Other ids are never stripped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, every, lit, some, upper, when, year

from grantloom.functions.dates import valid_date
from grantloom.functions.text import full_name, non_empty, null_if_empty, strip
from grantloom.model import NO_LOCATION, UNKNOWN
from grantloom.operators.dedupe import dedupe_first
from grantloom.operators.joins import skew_join


def filter_valid_patent_ids(raw_df: DataFrame) -> DataFrame:
    """Keep records whose patent id is neither null nor blank."""
    return raw_df.filter(non_empty(strip("patent_id")))


def dedupe_patent_records(raw_patent: DataFrame) -> DataFrame:
    """Keep the first record per stripped ``patent_id``, with the raw id in ``delivered_id``."""
    id_cols = {"delivered_id": col("patent_id"), "patent_id": strip("patent_id")}
    return dedupe_first(
        filter_valid_patent_ids(raw_patent).withColumns(id_cols), ["patent_id"]
    )


def first_abstracts(raw_abstract: DataFrame) -> DataFrame:
    """Keep the first abstract record per raw patent id."""
    return dedupe_first(filter_valid_patent_ids(raw_abstract), ["patent_id"])


def build_clean_patents(
    records: DataFrame, abstracts: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Build clean patents from :func:`dedupe_patent_records` and :func:`first_abstracts`."""
    abstract_lookup = abstracts.select(
        col("patent_id").alias("delivered_id"), "patent_abstract"
    )
    return (
        records.join(abstract_lookup, "delivered_id", "left")
        .withColumn("filing_date", valid_date("patent_date", date_format))
        .select(
            "patent_id",
            coalesce(strip("patent_title"), lit(UNKNOWN)).alias("title"),
            coalesce(strip("patent_abstract"), lit("")).alias("abstract"),
            "filing_date",
            year("filing_date").alias("year"),
            col("patent_type").alias("type"),
        )
    )


def clean_patents(
    raw_patent: DataFrame, raw_abstract: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Return one row per patent, from its first record. Duplicates never fill missing values."""
    return build_clean_patents(
        dedupe_patent_records(raw_patent), first_abstracts(raw_abstract), date_format
    )


def clean_locations(raw_location: DataFrame) -> DataFrame:
    """Return each ``location_id`` with the raw ``country`` from its first record."""
    deduped = dedupe_first(
        raw_location.filter(col("location_id").isNotNull()), ["location_id"]
    )
    return deduped.select("location_id", col("disambig_country").alias("country"))


def location_countries(raw_location: DataFrame) -> DataFrame:
    """Return :func:`clean_locations` with the country stripped and uppercased."""
    return clean_locations(raw_location).withColumn("country", upper(strip("country")))


def clean_inventors(raw_inventor: DataFrame, raw_location: DataFrame) -> DataFrame:
    """Return one row per inventor, with the name and country from their first record."""
    deduped = dedupe_first(
        raw_inventor.filter(col("inventor_id").isNotNull()), ["inventor_id"]
    )
    name = full_name("disambig_inventor_name_first", "disambig_inventor_name_last")
    country = when(col("country") == "", UNKNOWN).otherwise(col("country"))
    return skew_join(
        deduped, location_countries(raw_location), "location_id", "left"
    ).select(
        "inventor_id",
        coalesce(name, lit(UNKNOWN)).alias("name"),
        coalesce(country, lit(NO_LOCATION)).alias("country"),
    )


def clean_companies(raw_assignee: DataFrame) -> DataFrame:
    """Keep each assignee's first record, using the organisation name or else the individual's."""
    deduped = dedupe_first(
        raw_assignee.filter(col("assignee_id").isNotNull()), ["assignee_id"]
    )
    organisation_name = null_if_empty(strip("disambig_assignee_organization"))
    individual_name = full_name(
        "disambig_assignee_individual_name_first",
        "disambig_assignee_individual_name_last",
    )
    return deduped.select(
        col("assignee_id").alias("company_id"),
        coalesce(organisation_name, individual_name, lit(UNKNOWN)).alias("name"),
    )


def inventor_links(raw_inventor: DataFrame) -> DataFrame:
    """Return the distinct raw (patent, inventor) pairs. Null inventor ids are kept."""
    return (
        filter_valid_patent_ids(raw_inventor)
        .select("patent_id", "inventor_id")
        .distinct()
    )


def company_links(raw_assignee: DataFrame) -> DataFrame:
    """Return the distinct raw (patent, assignee) pairs. Null assignee ids are kept."""
    company_id = col("assignee_id").alias("company_id")
    return (
        filter_valid_patent_ids(raw_assignee).select("patent_id", company_id).distinct()
    )


def bridge(inventors: DataFrame, assignees: DataFrame) -> DataFrame:
    """Full outer join inventor and assignee links on patent id, filling missing ids with ``''``.

    Spark cannot split a hot key in a full outer join. The few patents found on only one side get
    a placeholder row on the other, which allows an inner join that can be split on either side.
    """
    tagged_links = inventors.select(
        "patent_id", lit(True).alias("invented")
    ).unionByName(assignees.select("patent_id", lit(False).alias("invented")))
    patent_flags = tagged_links.groupBy("patent_id").agg(
        every("invented").alias("lacks_owner"), some("invented").alias("has_inventor")
    )
    unmatched = patent_flags.filter(col("lacks_owner") == col("has_inventor"))

    def add_placeholders(links: DataFrame, missing_patents: DataFrame) -> DataFrame:
        return links.unionByName(
            missing_patents.select("patent_id"), allowMissingColumns=True
        )

    return skew_join(
        add_placeholders(inventors, unmatched.filter(~col("has_inventor"))),
        add_placeholders(assignees, unmatched.filter("lacks_owner")),
        "patent_id",
    ).select(
        strip("patent_id").alias("patent_id"),
        coalesce("inventor_id", lit("")).alias("inventor_id"),
        coalesce("company_id", lit("")).alias("company_id"),
    )


def clean_relationships(raw_inventor: DataFrame, raw_assignee: DataFrame) -> DataFrame:
    """Build the bridge table linking a delivery's patents, inventors and assignees."""
    return bridge(inventor_links(raw_inventor), company_links(raw_assignee))
