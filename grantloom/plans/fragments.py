"""DuckDB SQL fragments shared by the ``_SQL`` reference queries."""

from grantloom.functions.codes import ALPHA3_CODES, OTHER_CATEGORY, SECTION_CATEGORIES
from grantloom.functions.dates import EARLIEST_DATE, LATEST_DATE
from grantloom.functions.text import MISSING_MARKERS


def stripped(expr: str) -> str:
    """Build an expression that trims leading and trailing whitespace."""
    whitespace = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def parsed_date(expr: str) -> str:
    """Build an expression that parses a date, returning null if invalid or out of range."""
    date_expr = f"try_cast({expr} AS DATE)"
    matches_format = (
        f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')"
    )
    in_range = f"{date_expr} BETWEEN DATE '{EARLIEST_DATE}' AND DATE '{LATEST_DATE}'"
    return f"(CASE WHEN {matches_format} AND {in_range} THEN {date_expr} END)"


def as_loaded(expr: str) -> str:
    """Build an expression that nulls empty strings and missing-value markers, as file reads do."""
    markers = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))
    return f"(CASE WHEN {expr} NOT IN ({markers}) THEN {expr} END)"


def round_half_even(expr: str, decimals: int) -> str:
    """Build an expression that applies half-even rounding to a double."""
    return f"(round_even(({expr}) * {10**decimals}, 0) / {10**decimals})"


def round_half_up(numerator: str, denominator: str) -> str:
    """Build an expression that rounds an exact ratio half up to two decimal places."""
    return f"(((200 * ({numerator}) + {denominator}) // (2 * {denominator}))::DOUBLE / 100)"


def decade_of(year: str) -> str:
    """Build an expression that truncates a year to its decade."""
    return f"({year} - {year} % 10)::INT"


def _case_when(expr: str, mapping: dict[str, str], default: str) -> str:
    branches = " ".join(
        f"WHEN '{key}' THEN '{value}'" for key, value in mapping.items()
    )
    return f"(CASE {expr} {branches} ELSE {default} END)"


def alpha3(country: str) -> str:
    """Build an expression that maps a country code to alpha-3, leaving unmapped values as is."""
    return _case_when(country, ALPHA3_CODES, country)


def yearly(first_year: int, last_year: int) -> str:
    """Build a subquery of ``patent_count`` per ``year``."""
    return f"""(
    SELECT year, count(*) AS patent_count FROM patents
    WHERE year BETWEEN {first_year} AND {last_year} GROUP BY year)"""


def ranked(relation: str, order_by: str, n: int) -> str:
    """Build a subquery of the top ``n`` rows, with ``rank`` as the first column."""
    return f"""(
    SELECT row_number() OVER (ORDER BY {order_by}) AS rank, * FROM {relation} QUALIFY rank <= {n})"""


PRIMARY_CLASSES = f"""(
    SELECT patent_id, cpc_section AS section,
           {_case_when("cpc_section", SECTION_CATEGORIES, f"'{OTHER_CATEGORY}'")} AS category,
           cpc_class, cpc_subclass
    FROM raw_cpc WHERE lower(cpc_type) = 'inventional'
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1)"""

FIRST_PATENT_RECORDS = f"""(
    SELECT *, {stripped("patent_id")} AS stripped_id FROM raw_patent WHERE stripped_id <> ''
    QUALIFY row_number() OVER (PARTITION BY stripped_id ORDER BY line_no) = 1)"""

FIRST_LOCATIONS = """(
    SELECT location_id, disambig_country AS country FROM raw_location WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no) = 1)"""

REPORTED_PATENTS = (
    "(SELECT patent_id, year FROM patents WHERE year BETWEEN 1976 AND 2025)"
)

INVENTOR_PATENTS = """(
    SELECT DISTINCT patent_id, inventor_id, name, country
    FROM relationships JOIN inventors USING (inventor_id) WHERE inventor_id <> '')"""

LOCATED_PATENTS = (
    f"(SELECT * FROM {INVENTOR_PATENTS} WHERE country NOT IN ('', 'Unknown'))"
)

COMPANY_PATENTS = """(
    SELECT DISTINCT patent_id, company_id, name
    FROM relationships JOIN companies USING (company_id) WHERE company_id <> '')"""

INVENTOR_COUNTS = f"""(
    SELECT inventor_id, name, country, count(patent_id) AS patent_count
    FROM {INVENTOR_PATENTS} GROUP BY ALL)"""

COMPANY_COUNTS = f"""(
    SELECT company_id, name, count(patent_id) AS patent_count
    FROM {COMPANY_PATENTS} GROUP BY ALL)"""

COUNTRY_COUNTS = f"""(
    SELECT country, count(DISTINCT patent_id) AS patents FROM {LOCATED_PATENTS} GROUP BY country)"""

_LINKED_PATENT_COUNT = (
    "(SELECT count(DISTINCT patent_id) FROM relationships WHERE inventor_id <> '')"
)

COUNTRY_WORLD_SHARES = f"""(
    SELECT country, count(DISTINCT patent_id) AS patent_count,
           {round_half_up("100 * count(DISTINCT patent_id)", _LINKED_PATENT_COUNT)} AS share_pct
    FROM {INVENTOR_PATENTS} WHERE country <> 'Unknown' GROUP BY country)"""


def leading_inventors(n: int) -> str:
    """Build a subquery of the top ``n`` inventors by patent count."""
    return ranked(INVENTOR_COUNTS, "patent_count DESC, inventor_id", n)


def leading_companies(n: int) -> str:
    """Build a subquery of the top ``n`` companies by patent count."""
    return ranked(COMPANY_COUNTS, "patent_count DESC, company_id", n)


def leading_countries(n: int) -> str:
    """Build a subquery of the top ``n`` known countries by patent count."""
    return ranked(COUNTRY_COUNTS, "patents DESC, country", n)
