"""Parsing one CSV line held in a string column, with built-in expressions only.

Fields are comma-separated; a field in double quotes may hold commas, and ``""``
inside it stands for one quote. The field pattern uses possessive quantifiers so that
long quoted names cannot exhaust the regex engine's stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def csv_fields(line: Column) -> Column:
    """The line's fields as an array of strings, quotes removed; an empty line has one empty field."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1), _unquote)
