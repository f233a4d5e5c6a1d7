"""Parse CSV lines whose header, and therefore field count, varies by row.

``from_csv`` requires a single schema for all rows and does not report how many fields a line had.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Tokens that upstream sources use for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Commas inside quotes are not treated as delimiters."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def null_if_missing(field: Column) -> Column:
    """Return the field, or null if it is one of ``NULL_TOKENS``."""
    return when(~field.isin(*NULL_TOKENS), field)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
