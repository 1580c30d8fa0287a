"""Full-text search over patent titles and abstracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantloom.operators.search import search_patents
from grantloom.sources.scratch import keeps_only_result
from grantloom.sources.warehouse import Warehouse

EXAMPLE_SEARCHES = ("wireless battery charging", "Neural SENSOR", "valve for a drone")


@keeps_only_result
def patent_search(
    spark: SparkSession,
    location: str,
    searches: Sequence[str] = EXAMPLE_SEARCHES,
    n: int = 20,
) -> DataFrame:
    """Return the top ``n`` patents for each search query, ranked by BM25 on title and abstract."""
    return search_patents(Warehouse(spark, location)["patents"], searches, n)


def _words(expr: str) -> str:
    lowered = (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return rf"regexp_extract_all({lowered}, '[\p{{L}}\p{{Nd}}]+')"


PATENT_SEARCH_SQL = f"""
WITH texts AS (
    SELECT patent_id, {_words("concat_ws(' ', title, abstract)")} AS words, len(words) AS length,
           count(*) OVER () AS total, avg(length) OVER () AS mean
    FROM patents),
counts AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT *, count(*) AS f FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM texts)
          GROUP BY ALL)),
terms AS (
    SELECT DISTINCT search, unnest({_words("search")}) AS word
    FROM (SELECT unnest({list(EXAMPLE_SEARCHES)}) AS search)),
scores AS (
    SELECT search, patent_id, sum(ln(1 + (total - holders + 0.5) / (holders + 0.5))
                                  * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))) AS score
    FROM counts JOIN terms USING (word) GROUP BY ALL)
SELECT search,
       row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, patent_id) AS rank,
       patent_id, title, year, score, count(*) OVER (PARTITION BY search) AS matches
FROM scores JOIN patents USING (patent_id) QUALIFY rank <= 20
"""
