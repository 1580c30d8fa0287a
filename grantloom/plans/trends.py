"""Patent grant time series: overall and by country, company, team size and keyword."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantloom.model import DASHBOARD_YEARS, REPORT_YEARS, Years
from grantloom.operators import series, trends
from grantloom.plans import fragments as sql
from grantloom.sources.scratch import keeps_only_result
from grantloom.sources.warehouse import Warehouse


def _load_yearly_counts(spark: SparkSession, location: str, years: Years) -> DataFrame:
    return series.yearly_counts(Warehouse(spark, location)["patents"], years)


def yearly_counts(
    spark: SparkSession, location: str, years: Years = REPORT_YEARS
) -> DataFrame:
    """Count patents granted per year."""
    return _load_yearly_counts(spark, location, years).orderBy("year")


YEARLY_COUNTS_SQL = f"SELECT * FROM {sql.yearly(1976, 2025)}"


def rolling_average(
    spark: SparkSession,
    location: str,
    years: Years = DASHBOARD_YEARS,
    window_size: int = 5,
) -> DataFrame:
    """Return yearly counts with a centred rolling average and a peak-year flag."""
    return series.mark_peak(
        series.rolling_average(_load_yearly_counts(spark, location, years), window_size)
    )


ROLLING_AVERAGE_SQL = f"""
SELECT *, CASE WHEN count(*) OVER around = 5 THEN avg(patent_count) OVER around END AS rolling5,
       row_number() OVER (ORDER BY patent_count DESC, year) = 1 AS is_peak
FROM {sql.yearly(1995, 2024)}
WINDOW around AS (ORDER BY year ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
"""


def peak_year(
    spark: SparkSession, location: str, years: Years = REPORT_YEARS
) -> DataFrame:
    """Return the year with the most grants."""
    return series.peak_year(_load_yearly_counts(spark, location, years))


PEAK_YEAR_SQL = (
    f"SELECT * FROM {sql.yearly(1976, 2025)} ORDER BY patent_count DESC, year LIMIT 1"
)


def recent_peak(spark: SparkSession, location: str, since: int = 2015) -> DataFrame:
    """Return the peak grant year from ``since`` onwards and the latest year in the data."""
    return series.recent_peak(_load_yearly_counts(spark, location, REPORT_YEARS), since)


RECENT_PEAK_SQL = f"""
SELECT year AS peak_year, patent_count AS peak_count, max(year) OVER () AS latest_year
FROM {sql.yearly(2015, 2025)} ORDER BY patent_count DESC, year LIMIT 1
"""


def period_stats(
    spark: SparkSession, location: str, years: Years = DASHBOARD_YEARS
) -> DataFrame:
    """Return the peak, average, total and growth of yearly grants over a period."""
    return series.period_stats(_load_yearly_counts(spark, location, years))


PERIOD_STATS_SQL = f"""
WITH period AS (
    SELECT first(year ORDER BY patent_count DESC, year) AS peak_year,
           max(patent_count) AS peak_count,
           floor(avg(patent_count))::BIGINT AS annual_average,
           sum(patent_count)::BIGINT AS period_total,
           first(patent_count ORDER BY year) AS opening, last(patent_count ORDER BY year) AS closing
    FROM {sql.yearly(1995, 2024)} HAVING count(*) > 0)
SELECT * EXCLUDE (opening, closing),
       {sql.round_half_even("(closing - opening) / opening * 100", 1)} AS growth_pct,
       CASE WHEN closing > opening THEN 'up' ELSE 'down' END AS direction
FROM period
"""


def decade_average(
    spark: SparkSession, location: str, years: Years = DASHBOARD_YEARS
) -> DataFrame:
    """Return average yearly grants per decade within a period."""
    return series.decade_average(_load_yearly_counts(spark, location, years))


DECADE_AVERAGE_SQL = f"""
SELECT {sql.decade_of("year")} || 's' AS decade, avg(patent_count) AS avg_patents
FROM {sql.yearly(1995, 2024)} GROUP BY ALL
"""


def country_decade_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count patents per inventor country and decade."""
    tables = Warehouse(spark, location).tables("patents", "inventors", "relationships")
    return trends.country_decade_counts(*tables)


COUNTRY_DECADE_COUNTS_SQL = f"""
SELECT country, {sql.decade_of("year")} AS decade, count(DISTINCT patent_id) AS patents
FROM {sql.LOCATED_PATENTS} JOIN patents USING (patent_id) WHERE year IS NOT NULL GROUP BY ALL
"""


def country_yearly_trends(
    spark: SparkSession, location: str, years: Years = REPORT_YEARS
) -> DataFrame:
    """Return whole and fractional patent counts by country and year, with year-over-year growth."""
    tables = Warehouse(spark, location).tables("patents", "inventors", "relationships")
    return trends.country_yearly_trends(*tables, years)


COUNTRY_YEARLY_TRENDS_SQL = f"""
WITH pieces AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY patent_id) AS piece
    FROM {sql.LOCATED_PATENTS} JOIN {sql.REPORTED_PATENTS} USING (patent_id)),
counts AS (
    SELECT country, year, count(DISTINCT patent_id) AS patents, sum(piece) AS fractional_patents
    FROM pieces GROUP BY ALL)
SELECT this.*, (this.patents - earlier.patents) / earlier.patents * 100 AS growth_pct
FROM counts this
LEFT JOIN counts earlier ON earlier.country = this.country AND earlier.year = this.year - 1
"""


@keeps_only_result
def company_yearly_ranks(
    spark: SparkSession, location: str, n: int = 10, years: Years = REPORT_YEARS
) -> DataFrame:
    """Return each year's top companies by patent count, with their previous year's rank."""
    tables = Warehouse(spark, location).tables("patents", "companies", "relationships")
    return trends.company_yearly_ranks(*tables, n, years)


COMPANY_YEARLY_RANKS_SQL = f"""
WITH ranks AS (
    SELECT year, company_id, name, count(*) AS patents,
           rank() OVER (PARTITION BY year ORDER BY count(*) DESC) AS rank
    FROM {sql.COMPANY_PATENTS} JOIN {sql.REPORTED_PATENTS} USING (patent_id)
    GROUP BY year, company_id, name)
SELECT this.*, earlier.rank AS previous_rank
FROM ranks this
LEFT JOIN ranks earlier ON earlier.company_id = this.company_id AND earlier.year = this.year - 1
WHERE this.rank <= 10
"""


def team_size_trends(
    spark: SparkSession, location: str, years: Years = REPORT_YEARS
) -> DataFrame:
    """Return inventor team size statistics per year."""
    warehouse = Warehouse(spark, location)
    return trends.team_size_trends(
        warehouse["patents"], warehouse["relationships"], years
    )


TEAM_SIZE_TRENDS_SQL = f"""
WITH teams AS (
    SELECT year, count(DISTINCT inventor_id) AS size
    FROM relationships JOIN {sql.REPORTED_PATENTS} USING (patent_id)
    WHERE inventor_id <> '' GROUP BY year, patent_id)
SELECT year, count(*) AS patents, avg(size) AS mean_size, median(size)::DOUBLE AS median_size,
       max(size) AS max_size, count(*) FILTER (size = 1) / count(*) * 100 AS solo_pct
FROM teams GROUP BY year
"""


def keyword_trends(
    spark: SparkSession,
    location: str,
    terms: Sequence[str] = trends.TRACKED_TERMS,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Return the yearly count and share of patents whose title or abstract contains each term."""
    return trends.keyword_trends(Warehouse(spark, location)["patents"], terms, years)


KEYWORD_TRENDS_SQL = rf"""
WITH words AS (
    SELECT patent_id, year,
           unnest(regexp_extract_all(concat_ws(' ', title, abstract), '[\pL\p{{Nd}}]+')) AS word
    FROM patents)
SELECT lower(word) AS term, year, count(DISTINCT patent_id) AS patents,
       count(DISTINCT patent_id) / any_value(patent_count) * 100 AS share_pct
FROM words JOIN {sql.yearly(1976, 2025)} USING (year)
WHERE lower(word) IN {trends.TRACKED_TERMS} AND regexp_full_match(word, '[A-Za-z]+')
GROUP BY ALL
"""
