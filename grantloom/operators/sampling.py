"""Build sample warehouses from a random subset of patents and all their related records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, shiftright, xxhash64

from grantloom.functions.numbers import integer_divide
from grantloom.model import Tables
from grantloom.operators.joins import skew_join
from grantloom.operators.links import party_links
from grantloom.operators.ranking import sum_preceding, total

_BUCKET_BITS = 12
# Represents a null year in join keys. No integer year is this large.
_NULL_YEAR_SENTINEL = 1 << 32


def sample_patents_by_year(
    patents: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of exactly one in ``one_in`` patents per year, rounded up.

    Returns ``patent_id`` and ``year`` for the patents with the lowest hashes of seed and id. To
    avoid sorting a whole year, hashes are counted in 4096 buckets. Buckets that fit within the
    quota are included in full, and only the boundary bucket is ranked. Null years form their own
    stratum.
    """
    hashed = patents.select(
        "patent_id",
        "year",
        coalesce(col("year").cast("long"), lit(_NULL_YEAR_SENTINEL)).alias("stratum"),
        xxhash64(lit(seed), "patent_id").alias("lot"),
    ).withColumn("slice", shiftright("lot", 64 - _BUCKET_BITS))
    keys = ["stratum", "slice"]
    quota = integer_divide(total("count", "stratum") + (one_in - 1), lit(one_in))
    offset = sum_preceding("count", Window.partitionBy("stratum").orderBy("slice"))
    selected_buckets = (
        hashed.groupBy(keys)
        .count()
        .withColumn("room", quota - offset)
        .filter(col("room") > 0)
    )
    candidates = hashed.join(selected_buckets, keys)
    fits_quota = col("count") <= col("room")
    rank = row_number().over(Window.partitionBy(keys).orderBy("lot", "patent_id"))
    ranked = (
        candidates.filter(~fits_quota)
        .withColumn("place", rank)
        .filter(col("place") <= col("room"))
    )
    return (
        candidates.filter(fits_quota)
        .unionByName(ranked.drop("place"))
        .select("patent_id", "year")
    )


def patent_subset(tables: Tables, selected_patents: DataFrame) -> dict[str, DataFrame]:
    """Filter the patents and relationships tables to the selected patents."""
    ids = selected_patents.select("patent_id")
    return {
        name: skew_join(tables[name], ids, "patent_id", "left_semi").select(
            tables[name].columns
        )
        for name in ("patents", "relationships")
    }


def linked_parties(tables: Tables, links: DataFrame) -> dict[str, DataFrame]:
    """Return only the inventors and companies referenced by ``links``."""
    return {
        name: tables[name].join(
            party_links(links, key).select(key).distinct(), key, "left_semi"
        )
        for name, key in (("inventors", "inventor_id"), ("companies", "company_id"))
    }
