"""Field parsing for delimited records.

A field that starts with a double quote extends to the closing quote and may contain separators,
line breaks and escaped (doubled) quotes. Quotes elsewhere and all backslashes are literal text.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Atomic groups and a possessive quantifier avoid backtracking and stack overflow on long values.
_QUOTED_TEXT = r'(?>[^"]*)(?:""(?>[^"]*))*+'


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    sep_pattern = re.escape(separator)
    field = rf'{sep_pattern}((?:"{_QUOTED_TEXT}")?[^{sep_pattern}]*)'
    matches = regexp_extract_all(concat(lit(separator), record), lit(field), 1)
    return when(record.contains('"'), matches).otherwise(split(record, sep_pattern))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Fields with text after the closing quote are left unchanged."""
    raw = field.cast("binary")
    inner = raw.substr(lit(2), length(raw) - 2).cast("string")
    has_unescaped_quote = replace(inner, lit('""')).contains('"')
    is_quoted = (
        field.startswith('"')
        & field.endswith('"')
        & ~has_unescaped_quote
        & (field != '"')
    )
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def ends_inside_quotes(text: Column, separator: str) -> Column:
    """Check whether text starting at a field boundary ends inside an unterminated quoted field."""
    sep_pattern = re.escape(separator)
    complete_field = rf'(?:"{_QUOTED_TEXT}"|(?!"))(?>[^{sep_pattern}]*)'
    return ~text.rlike(rf"\A{complete_field}(?:{sep_pattern}{complete_field})*+\z")
