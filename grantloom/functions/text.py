"""Text cleaning and matching."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    initcap,
    left,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    substr,
    transform,
    trim,
    upper,
    when,
)

# Unicode whitespace, plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that spreadsheets and DataFrame libraries write for missing values.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

WORD_CHARACTERS = r"\p{L}\p{Nd}"

# Legal suffixes of company names, lowercased and with periods removed.
LEGAL_FORMS = (
    "ab ag bv co company corp corporation gmbh inc kk limited llc ltd nv plc sa".split()
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor ``''``. Supports Parquet predicate pushdown."""
    return as_column(text) != ""


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return coalesce(strip(text), lit("")) == ""


def null_if_missing(
    text: Column | str, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace empty strings and exact matches of ``markers`` with null."""
    text = as_column(text)
    return when(~text.isin("", *markers), text)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return null_if_missing(text, markers=())


def compact_text_key(text: Column | str) -> Column:
    """Build a comparison key, hashing long strings with SHA-256 to reduce shuffle size."""
    return when(octet_length(text) < 64, as_column(text)).otherwise(sha2(text, 256))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the trimmed first and last names with a space, returning null if both are blank."""
    return null_if_empty(trim(concat_ws(" ", strip(first_name), strip(last_name))))


def name_key(name: Column | str) -> Column:
    """Normalize a name for matching by lowercasing it and removing punctuation."""
    without_periods = replace(lower(name), lit("."))
    return trim(regexp_replace(without_periods, f"[^{WORD_CHARACTERS}]+", " "))


def company_name_key(name: Column | str) -> Column:
    """Normalize a company name with :func:`name_key` and strip trailing legal suffixes."""
    return regexp_replace(
        name_key(name), rf"(?: (?:{'|'.join(LEGAL_FORMS)})\b)++\z", ""
    )


def title_case(text: Column | str) -> Column:
    """Title-case each sequence of letters, including those after hyphens and digits."""

    def capitalize(token: Column) -> Column:
        word = concat(initcap(left(token, lit(1))), lower(substr(token, lit(2))))
        return when(token.rlike(r"^\p{L}"), word).otherwise(token)

    text = as_column(text)
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    capitalized_word = concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))
    return when(text.rlike(r"^[A-Za-z]*\z"), capitalized_word).otherwise(
        array_join(transform(tokens, capitalize), "")
    )


def find_matching_terms(text: Column | str, terms: Sequence[str]) -> Column:
    """Return the distinct terms found in the text as whole words, ignoring ASCII case."""
    alternation = "|".join(re.escape(term) for term in terms)
    # Consume the left boundary because a lookbehind would see only half of a surrogate pair.
    pattern = rf"(?i)(?:^|[^{WORD_CHARACTERS}])({alternation})(?![{WORD_CHARACTERS}])"
    return array_distinct(transform(regexp_extract_all(text, lit(pattern), 1), lower))
