"""Numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_decimal(col: Column | str, trim: bool = True) -> Column:
    """Text to DOUBLE when it is a plain decimal, else NULL; never fails the job.

    ``N/A``, ``-``, ``(X)``, ``250,000+``, ``NaN`` and empty strings all become NULL.
    """
    text = F.col(col) if isinstance(col, str) else col
    if trim:
        text = F.trim(text)
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))
