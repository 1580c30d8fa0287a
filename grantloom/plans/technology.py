"""Patent counts and growth by technology category and CPC subclass."""

from pyspark.sql import DataFrame, SparkSession

from grantloom.model import Years
from grantloom.operators import categories, cooccurrence
from grantloom.plans import fragments as sql
from grantloom.sources.scratch import keeps_only_result
from grantloom.sources.warehouse import Warehouse


def load_primary_categories(warehouse: Warehouse) -> DataFrame:
    """Load precomputed primary categories if available, otherwise derive them from CPC records."""
    if "patent_categories" in warehouse:
        return warehouse["patent_categories"]
    return categories.primary_category(warehouse["raw_cpc"])


def primary_category(spark: SparkSession, location: str) -> DataFrame:
    """Return each patent's primary category, based on its first inventional classification."""
    return load_primary_categories(Warehouse(spark, location))


PRIMARY_CATEGORY_SQL = f"SELECT * FROM {sql.PRIMARY_CLASSES}"


def type_category(spark: SparkSession, location: str) -> DataFrame:
    """Categorize patents by type, as a fallback when no classifications are available."""
    return categories.type_category(Warehouse(spark, location)["patents"])


TYPE_CATEGORY_SQL = r"""
SELECT patent_id, coalesce(nullif(type, ''), 'utility') AS section,
       array_to_string(
           [CASE WHEN regexp_matches(run, '\pL') THEN upper(run[1]) || lower(run[2:]) ELSE run END
            FOR run IN regexp_extract_all(section, '\pL+|\PL+')], '') AS category,
       section AS cpc_class, section AS cpc_subclass
FROM patents
"""


def category_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the count and share of classified patents per CPC section."""
    return categories.category_summary(primary_category(spark, location))


CATEGORY_SUMMARY_SQL = f"""
WITH sections AS (
    SELECT section, category, count(*) AS patent_count,
           CASE WHEN row_number() OVER (ORDER BY count(*) DESC, section) <= 9 THEN count(*) END
               AS slice
    FROM {sql.PRIMARY_CLASSES} WHERE section IS NOT NULL GROUP BY section, category)
SELECT section, category, patent_count,
       {sql.round_half_even("patent_count / sum(patent_count) OVER () * 100", 2)} AS share_pct,
       slice / sum(slice) OVER () * 100 AS pie_pct
FROM sections
"""


def category_trends(
    spark: SparkSession,
    location: str,
    years: Years = categories.TREND_YEARS,
    n: int = 6,
) -> DataFrame:
    """Return yearly patent counts for the ``n`` largest technology categories."""
    warehouse = Warehouse(spark, location)
    return categories.category_trends(
        load_primary_categories(warehouse), warehouse["patents"], years, n
    )


CATEGORY_TRENDS_SQL = f"""
WITH dated AS (
    SELECT year, category FROM {sql.PRIMARY_CLASSES} JOIN patents USING (patent_id)
    WHERE year BETWEEN 1990 AND 2025),
largest AS (SELECT category FROM dated GROUP BY category ORDER BY count(*) DESC, category LIMIT 6)
SELECT year, category, count(*) AS patent_count
FROM dated JOIN largest USING (category) GROUP BY ALL
"""


def top_companies_by_category(
    spark: SparkSession,
    location: str,
    busiest: int = 5,
    n: int = 4,
    distinct: bool = False,
) -> DataFrame:
    """Return the top ``n`` company names in each of the largest technology categories."""
    warehouse = Warehouse(spark, location)
    return categories.top_companies_by_category(
        load_primary_categories(warehouse),
        warehouse["companies"],
        warehouse["relationships"],
        busiest,
        n,
        distinct,
    )


TOP_COMPANIES_BY_CATEGORY_SQL = f"""
WITH links AS (
    SELECT * FROM relationships JOIN {sql.PRIMARY_CLASSES} USING (patent_id)
    WHERE company_id <> ''),
busiest AS (SELECT category FROM links GROUP BY category ORDER BY count(*) DESC, category LIMIT 5)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, name) AS rank,
       name, count(*) AS link_rows, count(DISTINCT patent_id) AS distinct_patents
FROM links JOIN busiest USING (category) JOIN companies USING (company_id)
WHERE name IS NOT NULL GROUP BY category, name QUALIFY rank <= 4
"""


def category_growth(
    spark: SparkSession,
    location: str,
    years: Years = categories.GROWTH_YEARS,
    split_year: int = categories.GROWTH_SPLIT_YEAR,
) -> DataFrame:
    """Return each category's growth in patent count between the early and recent periods."""
    warehouse = Warehouse(spark, location)
    return categories.category_growth(
        load_primary_categories(warehouse), warehouse["patents"], years, split_year
    )


CATEGORY_GROWTH_SQL = f"""
SELECT category, early AS early_2010_2016, recent AS recent_2017_2025,
       {sql.round_half_even("(recent - early) / greatest(early, 1) * 100", 1)} AS growth_pct
FROM (SELECT category, count(*) FILTER (year <= 2016) AS early,
             count(*) FILTER (year > 2016) AS recent
      FROM {sql.PRIMARY_CLASSES} JOIN patents USING (patent_id)
      WHERE year BETWEEN 2010 AND 2025 GROUP BY category)
"""


def classification_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up patent counts by CPC section, class and subclass, with percentage of parent."""
    return categories.classification_rollup(primary_category(spark, location))


CLASSIFICATION_ROLLUP_SQL = f"""
WITH paths AS (
    SELECT [coalesce(code, '(none)') FOR code IN [section, cpc_class, cpc_subclass]] AS path,
           unnest([0, 1, 2, 3]) AS depth
    FROM {sql.PRIMARY_CLASSES}),
nodes AS (SELECT depth, path[1:depth] AS node, count(*) AS patent_count FROM paths GROUP BY ALL)
SELECT this.depth, this.node[1] AS section, this.node[2] AS cpc_class, this.node[3] AS cpc_subclass,
       this.patent_count, this.patent_count / parent.patent_count * 100 AS pct_of_parent
FROM nodes this
LEFT JOIN nodes parent
    ON parent.depth = this.depth - 1 AND parent.node = this.node[1:this.depth - 1]
"""


def emerging_subclasses(
    spark: SparkSession,
    location: str,
    years: Years = categories.GROWTH_YEARS,
    split_year: int = categories.GROWTH_SPLIT_YEAR,
) -> DataFrame:
    """Return each subclass's growth between two periods and its number of new companies."""
    warehouse = Warehouse(spark, location)
    return categories.emerging_subclasses(
        load_primary_categories(warehouse),
        warehouse["patents"],
        warehouse["relationships"],
        years,
        split_year,
    )


EMERGING_SUBCLASSES_SQL = f"""
WITH dated AS (
    SELECT patent_id, cpc_subclass, year FROM {sql.PRIMARY_CLASSES} JOIN patents USING (patent_id)
    WHERE year BETWEEN 2010 AND 2025 AND cpc_subclass IS NOT NULL),
owned AS (SELECT * FROM dated JOIN relationships USING (patent_id) WHERE company_id <> ''),
entrants AS (
    SELECT cpc_subclass, company_id FROM owned WHERE year > 2016
    EXCEPT SELECT cpc_subclass, company_id FROM owned WHERE year <= 2016)
SELECT cpc_subclass,
       count(*) FILTER (year <= 2016) AS early, count(*) FILTER (year > 2016) AS recent,
       (recent - early) / greatest(early, 1) * 100 AS growth_pct,
       (SELECT count(*) FROM entrants e WHERE e.cpc_subclass = dated.cpc_subclass) AS new_companies
FROM dated GROUP BY cpc_subclass
"""


@keeps_only_result
def subclass_cooccurrence(spark: SparkSession, location: str) -> DataFrame:
    """Return the co-occurrence count and lift for pairs of CPC subclasses on the same patent."""
    return cooccurrence.subclass_cooccurrence(Warehouse(spark, location)["raw_cpc"])


SUBCLASS_COOCCURRENCE_SQL = """
WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY cpc_subclass) AS own
    FROM (SELECT DISTINCT patent_id, cpc_subclass FROM raw_cpc
          WHERE patent_id IS NOT NULL AND cpc_subclass IS NOT NULL))
SELECT a.cpc_subclass AS subclass_a, b.cpc_subclass AS subclass_b, count(*) AS joint_patents,
       count(*) * (SELECT count(DISTINCT patent_id) FROM tagged) / any_value(a.own * b.own) AS lift
FROM tagged a JOIN tagged b ON a.patent_id = b.patent_id AND a.cpc_subclass < b.cpc_subclass
GROUP BY subclass_a, subclass_b
"""
