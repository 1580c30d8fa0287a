"""Export denormalised patent documents for search indexes and document stores."""

from pyspark.sql import DataFrame, SparkSession

from grantloom.model import WAREHOUSE_TABLES
from grantloom.operators import documents
from grantloom.plans import fragments as sql
from grantloom.plans.technology import load_primary_categories
from grantloom.sources.exports import export_json_by_year
from grantloom.sources.scratch import output_folder
from grantloom.sources.warehouse import Warehouse


def patent_documents(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export each patent as a nested JSON record, partitioned by year, and return the records."""
    warehouse = Warehouse(spark, location)
    records = documents.patent_documents(
        *warehouse.tables(*WAREHOUSE_TABLES), load_primary_categories(warehouse)
    )
    return export_json_by_year(
        records, f"{output_folder(spark, output)}/patent_documents"
    )


PATENT_DOCUMENTS_SQL = f"""
SELECT patent_id, title, year, category,
       (SELECT coalesce(list(struct_pack(inventor_id, name, country) ORDER BY inventor_id), [])
        FROM {sql.INVENTOR_PATENTS} i WHERE i.patent_id = patents.patent_id) AS inventors,
       (SELECT coalesce(list(struct_pack(company_id, name) ORDER BY company_id), [])
        FROM {sql.COMPANY_PATENTS} c WHERE c.patent_id = patents.patent_id) AS companies
FROM patents LEFT JOIN {sql.PRIMARY_CLASSES} USING (patent_id)
"""
