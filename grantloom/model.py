"""Table schemas and constants shared by all jobs."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


class Tables(Protocol):
    """Protocol for looking up tables by name, such as in a dictionary or a warehouse."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


Years = tuple[int, int]
"""An inclusive (start, end) year range."""

REPORT_YEARS: Years = (1976, 2025)
DASHBOARD_YEARS: Years = (1995, 2024)

# Cleaning writes two placeholders. "Unknown" replaces a missing name or title, or a blank country.
# "UNKNOWN" is the country of an inventor with no location, and is ranked like any other country.
UNKNOWN = "Unknown"
NO_LOCATION = "UNKNOWN"
UNNAMED_COUNTRIES = ("", UNKNOWN)

# Required columns for each raw input file.
RAW_COLUMNS = {
    "raw_patent": ("patent_id", "patent_type", "patent_date", "patent_title"),
    "raw_abstract": ("patent_id", "patent_abstract"),
    "raw_inventor": (
        "patent_id",
        "inventor_id",
        "disambig_inventor_name_first",
        "disambig_inventor_name_last",
        "location_id",
    ),
    "raw_location": ("location_id", "disambig_country"),
    "raw_assignee": (
        "patent_id",
        "assignee_id",
        "disambig_assignee_organization",
        "disambig_assignee_individual_name_first",
        "disambig_assignee_individual_name_last",
        "assignee_type",
    ),
    "raw_cpc": ("patent_id", "cpc_section", "cpc_class", "cpc_subclass", "cpc_type"),
}

PRIMARY_KEYS = {
    "patents": "patent_id",
    "inventors": "inventor_id",
    "companies": "company_id",
    "relationships": "id",
}
WAREHOUSE_TABLES = tuple(PRIMARY_KEYS)
FOREIGN_KEYS = {
    "patent_id": "patents",
    "inventor_id": "inventors",
    "company_id": "companies",
}

_COLUMN_TYPES = {
    "line_no": LongType(),
    "id": LongType(),
    "filing_date": DateType(),
    "year": IntegerType(),
}


def _schema(*columns: str) -> StructType:
    return StructType(
        [StructField(c, _COLUMN_TYPES.get(c, StringType())) for c in columns]
    )


# line_no is a raw record's position in its source file. "First" always means the lowest line_no.
SCHEMAS = {
    **{table: _schema("line_no", *columns) for table, columns in RAW_COLUMNS.items()},
    "patent_file_lines": _schema("line_no", "file_name").add("content", "binary"),
    "patents": _schema("patent_id", "title", "abstract", "filing_date", "year", "type"),
    "inventors": _schema("inventor_id", "name", "country"),
    "companies": _schema("company_id", "name"),
    "relationships": _schema("id", "patent_id", "inventor_id", "company_id"),
}
