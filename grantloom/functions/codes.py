"""Code lookups, implemented as map literals to avoid joins."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at

# Cooperative Patent Classification (CPC) sections and their display names in reports.
SECTION_CATEGORIES = {
    "A": "Human Necessities",
    "B": "Performing Operations / Transporting",
    "C": "Chemistry / Metallurgy",
    "D": "Textiles / Paper",
    "E": "Fixed Constructions",
    "F": "Mechanical Engineering",
    "G": "Physics",
    "H": "Electricity",
    "Y": "New Tech / Cross-Sectional",
}
SECTIONS = tuple(SECTION_CATEGORIES)
OTHER_CATEGORY = "Other"
UNCLASSIFIED = "Unclassified"

# ISO 3166 alpha-2 to alpha-3 codes for the countries shown on the map.
ALPHA3_CODES = {
    "AT": "AUT",
    "AU": "AUS",
    "BE": "BEL",
    "BR": "BRA",
    "CA": "CAN",
    "CH": "CHE",
    "CN": "CHN",
    "CZ": "CZE",
    "DE": "DEU",
    "DK": "DNK",
    "ES": "ESP",
    "FI": "FIN",
    "FR": "FRA",
    "GB": "GBR",
    "IE": "IRL",
    "IL": "ISR",
    "IN": "IND",
    "IT": "ITA",
    "JP": "JPN",
    "KR": "KOR",
    "NL": "NLD",
    "NO": "NOR",
    "NZ": "NZL",
    "PL": "POL",
    "RU": "RUS",
    "SE": "SWE",
    "SG": "SGP",
    "TR": "TUR",
    "TW": "TWN",
    "US": "USA",
}


def _map_code(
    code: Column | str, mapping: Mapping[str, str], default: Column | str
) -> Column:
    lookup = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(lookup, code), default)


def section_category(section: Column | str) -> Column:
    """Map an exact CPC section letter to its category, and other values or null to ``Other``."""
    return _map_code(section, SECTION_CATEGORIES, lit(OTHER_CATEGORY))


def to_alpha3(country: Column | str) -> Column:
    """Convert an alpha-2 country code to alpha-3. Unmapped values are returned unchanged."""
    return _map_code(country, ALPHA3_CODES, country)


def to_alpha2(country: Column | str) -> Column:
    """Convert an alpha-3 country code to alpha-2. Unmapped values are returned unchanged."""
    return _map_code(
        country, {alpha3: alpha2 for alpha2, alpha3 in ALPHA3_CODES.items()}, country
    )
