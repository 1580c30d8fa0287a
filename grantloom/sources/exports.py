"""CSV and JSON exports for users and downstream tools."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from grantloom.sources import files
from grantloom.sources.delimited import write_csv
from grantloom.sources.scratch import Scratch

UNDATED = "undated"

# Match write_csv's format. Without charToEscapeQuoteEscaping, U+0000 is read as an escape.
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n"}


def _write_one_file(
    spark: SparkSession, path: str, write_part_file: Callable[[str], None]
) -> None:
    with Scratch(spark) as scratch:
        staging_dir = f"{scratch.folder.path}/export"
        write_part_file(staging_dir)
        files.copy_file(spark, files.last_match(spark, f"{staging_dir}/part-*"), path)


def export_csv(
    df: DataFrame, path: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Write a single CSV file, overwriting ``path``, and read it back as a DataFrame.

    Use only for results of bounded size, such as top-N lists. If ``order_by`` is empty, the
    existing row order is preserved.
    """
    spark = df.sparkSession
    output_df = (
        df.repartition(1).sortWithinPartitions(*order_by)
        if order_by
        else df.coalesce(1)
    )
    _write_one_file(spark, path, lambda staging_dir: write_csv(output_df, staging_dir))
    return spark.read.csv(path, df.schema, header=True, multiLine=True, **_CSV_OPTIONS)


def export_json(df: DataFrame, path: str) -> None:
    """Overwrite a JSON file with a single-row DataFrame, preserving nulls and field order."""
    writer = df.coalesce(1).write.options(ignoreNullFields=False, pretty=True)
    _write_one_file(df.sparkSession, path, writer.json)


def export_json_by_year(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with JSON Lines partitioned by grant year, and read the export back."""
    partition_value = coalesce(col("year").cast("string"), lit(UNDATED))
    (
        df.withColumn("granted", partition_value)
        .hint("rebalance", "granted")
        .write.partitionBy("granted")
        .option("partitionOverwriteMode", "static")
        .json(path, mode="overwrite", ignoreNullFields=False)
    )
    return df.sparkSession.read.json(
        path, df.schema, mode="FAILFAST", recursiveFileLookup=True
    )
