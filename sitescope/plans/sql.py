"""Building blocks for the SQL statements that state what a query returns."""

from __future__ import annotations


def plain_decimal(col: str) -> str:
    """SQL for: trimmed text as DOUBLE when it is a plain decimal, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN CAST(trim({col}) AS DOUBLE) END"
    )


GROUPS = ["Hispanic", "White", "Black", "Native", "Asian", "Pacific"]

CENSUS_TYPED = (
    "SELECT State, County, "
    + ", ".join(f"{plain_decimal(c)} AS {c}" for c in ["Income"] + GROUPS)
    + " FROM census_county"
)

LARGEST_GROUP = (
    "SELECT *, CASE "
    + " ".join(f"WHEN {c} = max_value THEN '{c}'" for c in GROUPS)
    + " END AS MAX_Racial FROM (SELECT *, greatest("
    + ", ".join(GROUPS)
    + f") AS max_value FROM ({CENSUS_TYPED}))"
)

ZIPCODE_INCOME = f"""
SELECT z.zip_code AS zipcode, z.state AS state_code, c.State, z.county AS County, z.city AS City,
       c.Income, c.max_value, c.MAX_Racial
FROM ({LARGEST_GROUP}) c
JOIN state_names s ON s.State = c.State
JOIN zip_county z ON z.county = c.County AND z.state = s.state_code
"""

BUSINESS_CATEGORIES = """
SELECT DISTINCT business_id, category, postal_code FROM (
  SELECT business_id, postal_code, trim(unnest(string_split(categories, ','))) AS category
  FROM businesses WHERE categories IS NOT NULL
) WHERE category <> ''
"""
