"""CSV field splitting as Spark column expressions.

A line is split on commas outside double quotes. A field wrapped in double
quotes loses them and each doubled quote inside becomes one; any other field
is kept exactly, spaces included. The whole line is processed, however long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field followed by its comma: plain characters and quoted stretches in any
# order, or, where a quote is never closed, a run of non-comma characters. A
# comma is appended to the line so that every field, the last included, matches
# once. Possessive repeats never step back, so a field may be of any length.
FIELD_PATTERN = r'((?:[^,"]*+"[^"]*+")*+[^,"]*+|[^,]*+),'
QUOTED_FIELD = r'^"(?:[^"]*+"")*+[^"]*+"$'


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and undouble inner quotes of a quoted field."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(QUOTED_FIELD), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """The fields of a CSV line as an array of strings."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def field_at(fields: Column, position: Column) -> Column:
    """The field at 1-based ``position``; null when absent or position is 0."""
    return F.when(position > 0, F.try_element_at(fields, position.cast("int")))
