"""Small precomputed datasets that serve the dashboard without querying the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from grantloom.errors import GrantloomError, MissingInputError
from grantloom.model import DASHBOARD_YEARS, REPORT_YEARS, WAREHOUSE_TABLES, Years
from grantloom.operators import estimates, leaders, series, shares
from grantloom.operators.cube import build_filter_cube
from grantloom.operators.joins import union_all
from grantloom.plans import fragments as sql
from grantloom.plans.rankings import WAREHOUSE_SUMMARY_SQL
from grantloom.plans.technology import load_primary_categories
from grantloom.session import run_concurrently
from grantloom.sources.scratch import Scratch, output_folder
from grantloom.sources.warehouse import Warehouse

MAX_TOP_N = 30
# Number of top inventors for which pct_of_leader is reported.
MEASURED_INVENTORS = 12

# The key column of each view, or None for single-row views.
VIEW_KEYS = {
    "warehouse_summary": None,
    "rolling_average": "year",
    "period_stats": None,
    "decade_average": "decade",
    "inventor_leaderboard": "rank",
    "top_inventor_countries": "country",
    "company_shares": "rank",
    "country_shares": "rank",
    "country_profile": "rank",
    "countries_with_other": "rank",
    "country_concentration": None,
}
# Filter presets: (year range, top N, selected country).
PRESETS = {
    "default": (DASHBOARD_YEARS, 15, ""),
    "wide": (REPORT_YEARS, 30, "DEU"),
    "narrow": ((1998, 1998), 5, "ZZ"),
}


def dashboard_datasets(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the five dashboard datasets, keyed by output table name."""
    patents, inventors, companies, links = warehouse.tables(*WAREHOUSE_TABLES)
    return {
        "dashboard_summary": leaders.summary(patents, inventors, companies),
        "dashboard_years": series.yearly_counts(patents),
        "dashboard_inventors": leaders.top_inventors(inventors, links, MAX_TOP_N),
        "dashboard_companies": leaders.top_companies(companies, links, MAX_TOP_N),
        "dashboard_countries": leaders.country_counts(inventors, links, MAX_TOP_N),
    }


def dashboard_metrics(datasets: dict[str, DataFrame]) -> DataFrame:
    """Union the five datasets into rows of ``panel``, ``item``, ``rank`` and ``value``."""
    panels = {name.removeprefix("dashboard_"): df for name, df in datasets.items()}
    panels["summary"] = panels["summary"].unpivot([], None, "item", "value")
    columns = {
        "summary": ("item", lit(None), "value"),
        "years": (col("year").cast("string"), lit(None), "patent_count"),
        "inventors": ("inventor_id", "rank", "patent_count"),
        "companies": ("company_id", "rank", "patent_count"),
        "countries": ("country", "rank", "patents"),
    }
    return union_all(
        df.select(lit(panel), *columns[panel]).toDF("panel", "item", "rank", "value")
        for panel, df in panels.items()
    )


def dashboard_refresh(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Overwrite the five dashboard datasets in a single update, and return the stored rows."""
    datasets = dashboard_datasets(Warehouse(spark, location))
    with Warehouse(spark, output_folder(spark, output)).update() as update:
        return dashboard_metrics(update.replace_all(datasets))


DASHBOARD_REFRESH_SQL = f"""
SELECT 'summary' AS panel, item, NULL::BIGINT AS rank, value
FROM (SELECT COLUMNS(*)::BIGINT FROM ({WAREHOUSE_SUMMARY_SQL}))
UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(*)))
UNION ALL SELECT 'years', year::TEXT, NULL, patent_count FROM {sql.yearly(1976, 2025)}
UNION ALL SELECT 'inventors', inventor_id, rank, patent_count FROM {sql.leading_inventors(30)}
UNION ALL SELECT 'companies', company_id, rank, patent_count FROM {sql.leading_companies(30)}
UNION ALL SELECT 'countries', country, rank, patents FROM {sql.leading_countries(30)}
"""


def build_views(
    store: Warehouse, years: Years, n: int, country: str = ""
) -> dict[str, DataFrame]:
    """Build one DataFrame per dashboard view for the given filters."""
    if (
        not 1 <= n <= MAX_TOP_N
        or not REPORT_YEARS[0] <= years[0] <= years[1] <= REPORT_YEARS[1]
    ):
        raise GrantloomError(
            f"Choose years within {REPORT_YEARS}, and n up to {MAX_TOP_N}."
        )
    if "dashboard_summary" not in store:
        raise MissingInputError(
            f"{store.location} has no datasets. Run dashboard_refresh first."
        )
    # The datasets have only a few dozen rows, so coalesce to one partition to avoid shuffles.
    summary, yearly, inventors, companies, countries = (
        store[f"dashboard_{panel}"].coalesce(1)
        for panel in ("summary", "years", "inventors", "companies", "countries")
    )
    yearly = yearly.filter(col("year").between(*years))
    inventors, companies = (
        df.filter(col("rank") <= n) for df in (inventors, companies)
    )
    countries = shares.country_shares(countries)
    is_top_ranked = col("rank") <= MEASURED_INVENTORS
    leaderboard_columns = {"pct_of_leader": when(is_top_ranked, col("pct_of_leader"))}
    concentration_columns = {
        "active_countries": summary.select("total_countries").scalar()
    }
    return {
        "warehouse_summary": summary,
        "rolling_average": series.mark_peak(series.rolling_average(yearly)),
        "period_stats": series.period_stats(yearly),
        "decade_average": series.decade_average(yearly),
        "inventor_leaderboard": shares.inventor_leaderboard(inventors).withColumns(
            leaderboard_columns
        ),
        "top_inventor_countries": shares.top_inventor_countries(inventors),
        "company_shares": shares.company_shares(companies),
        "country_shares": shares.add_country_iso(countries),
        "country_profile": shares.country_profile(countries, [country]).drop(
            "selection"
        ),
        "countries_with_other": shares.countries_with_other(countries),
        "country_concentration": shares.country_concentration(countries).withColumns(
            concentration_columns
        ),
    }


def dashboard_view(
    spark: SparkSession,
    location: str,
    years: Years = DASHBOARD_YEARS,
    n: int = 15,
    country: str = "",
    view: str | None = None,
) -> DataFrame:
    """Query the dashboard views for the given filters, using only the precomputed datasets.

    ``location`` is the output of :func:`dashboard_refresh`. The result has one row per cell of
    all views: ``view``, ``item`` (the row's key), ``field``, and ``number_value`` or
    ``text_value``. If ``view`` is given, only that view is returned, without unpivoting.
    """
    views = build_views(Warehouse(spark, location), years, n, country)
    if view is None:
        return union_all(
            df.select(_unpivot_view(name, df)) for name, df in views.items()
        )
    if view not in views:
        raise GrantloomError(
            f"There is no view '{view}'. Choose from: {', '.join(views)}."
        )
    return views[view]


def _unpivot_view(view: str, df: DataFrame) -> Column:
    key = VIEW_KEYS[view]
    cells = (
        struct(
            lit(view).alias("view"),
            (col(key).cast("string") if key else lit("")).alias("item"),
            lit(name).alias("field"),
            lit(None if dtype == "string" else col(name))
            .cast("double")
            .alias("number_value"),
            lit(col(name) if dtype == "string" else None)
            .cast("string")
            .alias("text_value"),
        )
        for name, dtype in df.dtypes
        if name != key
    )
    return inline(array(*cells))


def dashboard_presets(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Refresh the dashboard datasets, and query them with each filter preset."""
    output_dir = output_folder(spark, output)
    dashboard_refresh(spark, location, output_dir)

    def query_preset(preset: str) -> DataFrame:
        cells = dashboard_view(spark, output_dir, *PRESETS[preset])
        return cells.select(lit(preset).alias("setting"), "*")

    return union_all(run_concurrently(spark, query_preset, PRESETS).values())


def dashboard_cube(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Overwrite and return the cube of exact counts by year, country and category."""
    warehouse = Warehouse(spark, location)
    inputs = [
        *warehouse.tables("patents", "inventors", "relationships"),
        load_primary_categories(warehouse),
    ]
    with Scratch(spark), Warehouse(
        spark, output_folder(spark, output)
    ).update() as update:
        return update.replace("dashboard_cube", build_filter_cube(*inputs))


DASHBOARD_CUBE_SQL = f"""
WITH links AS (
    SELECT patent_id, inventor_id, year, country, coalesce(category, 'Unclassified') AS category
    FROM {sql.LOCATED_PATENTS} JOIN {sql.REPORTED_PATENTS} USING (patent_id)
    LEFT JOIN {sql.PRIMARY_CLASSES} USING (patent_id))
SELECT year, country, category,
       count(DISTINCT patent_id) AS patents, count(DISTINCT inventor_id) AS inventors
FROM links GROUP BY CUBE (year, country, category) HAVING count(*) > 0
"""


def approx_active_parties(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Store one sketch per year and party type, and estimate active parties per year range."""
    tables = Warehouse(spark, location).tables("patents", "relationships")
    with Warehouse(spark, output_folder(spark, output)).update() as update:
        sketches = update.replace(
            "party_sketches", estimates.yearly_party_sketches(*tables)
        )
    return estimates.active_parties(sketches)
