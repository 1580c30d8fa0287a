"""Test invariants that hold for any input, using Hypothesis-generated and fixture data."""

import csv
import io

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from grantloom.functions.fields import ends_inside_quotes, split_fields, unquote
from grantloom.plans import rankings, shares, technology, trends
from tests.support import collect_tuples

VALUES = st.text(st.sampled_from('ab,\t"\\\n\r\0é\N{GRINNING FACE}'), max_size=6)
RECORDS = st.lists(st.lists(VALUES, min_size=2, max_size=4), min_size=30, max_size=60)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    RECORDS,
    st.sampled_from(",\t|"),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_field_parsing_round_trips_csv_writer_output(
    spark, records, separator, quoting
):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    lines_df = spark.createDataFrame(
        pa.table({"line": [to_csv_line(record) for record in records]})
    )
    fields = transform(split_fields(col("line"), separator), unquote)
    parsed_df = lines_df.select(fields, ends_inside_quotes(col("line"), separator))
    assert collect_tuples(parsed_df) == [(record, False) for record in records]


def test_other_bucket_preserves_top_30_country_total(spark, generated):
    bucketed_counts = shares.countries_with_other(spark, generated).collect()
    country_counts = rankings.country_counts(spark, generated).collect()
    assert sum(row.patents for row in bucketed_counts) == sum(
        row.patents for row in country_counts
    )


def test_each_rollup_level_sums_to_classified_patent_count(spark, awkward):
    rollup_df = technology.classification_rollup(spark, awkward)
    classified_count = technology.primary_category(spark, awkward).count()
    level_totals_df = rollup_df.groupBy("depth").sum("patent_count")
    assert dict(level_totals_df.collect()) == dict.fromkeys(range(4), classified_count)


def test_fractional_counts_sum_to_integer_per_year(spark, generated):
    yearly_totals_df = (
        trends.country_yearly_trends(spark, generated)
        .groupBy("year")
        .sum("fractional_patents")
    )
    assert all(
        abs(total - round(total)) < 1e-9 for _, total in yearly_totals_df.collect()
    )
