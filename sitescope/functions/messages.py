"""Decoding review messages: UTF-8 JSON objects with typed members.

A message decodes when its value is non-NULL, valid UTF-8 and one JSON object. String
members are taken only when they are JSON strings, ``star`` only when it is written as
a JSON integer, and ``date`` only in the form ``YYYY-MM-DD HH:MM:SS`` (read as UTC).
JSON is parsed once into a VARIANT and inspected with built-in functions, so decoding
stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
EVENT_TIME_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def message_text(value: Column) -> Column:
    """The value as text when it is valid UTF-8, else NULL."""
    return F.try_validate_utf8(value.cast("string"))


def parsed_object(text: Column) -> Column:
    """The text as a VARIANT when it holds one JSON object, else NULL."""
    v = F.try_parse_json(text)
    # The parser stops after the first value; as a member and as an element, only a whole text parses.
    alone = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull() & F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    is_object = F.schema_of_variant(v).startswith("OBJECT") & text.rlike(r"\}\s*$") & alone
    return F.when(is_object, v)


def _member_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def string_member(v: Column, name: str) -> Column:
    return F.when(_member_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def integer_member(v: Column, name: str) -> Column:
    return F.when(_member_type(v, name).isin(INTEGER_TYPES), F.try_variant_get(v, f"$.{name}", "int"))


def utc_time_member(v: Column, name: str) -> Column:
    s = string_member(v, name)
    parsed = F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(s.rlike(EVENT_TIME_FORM), parsed)
