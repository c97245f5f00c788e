"""Servicing event payloads (JSON text).

A payload is parsed once, into a variant that keeps JSON numbers and text apart.
It is parsed as the only element of an array, so that anything before or after
the object makes it malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(payload: Column) -> Column:
    """The payload as a variant; NULL unless it is exactly one JSON object.

    A payload with a closing bracket could end the array early and hide what
    follows, so a second element behind it must be found as well.
    """
    array = lambda items: F.try_parse_json(F.concat(F.lit("["), items, F.lit("]")))
    second = lambda found: F.try_variant_get(found, "$[1]", "variant")
    found = array(payload)
    alone = second(found).isNull() & (
        ~F.contains(payload, F.lit("]")) | second(array(F.concat(payload, F.lit(",{}")))).isNotNull())
    return F.when(alone & F.startswith(F.schema_of_variant(found), F.lit("ARRAY<OBJECT<")),
                  F.try_variant_get(found, "$[0]", "variant"))


def is_object(parsed: Column) -> Column:
    """True when the payload is a JSON object (NULL payloads are not)."""
    return parsed.isNotNull()


def _kind(parsed: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))


def text_field(parsed: Column, name: str) -> Column:
    """The value under ``name`` as text, whatever its JSON type."""
    return F.try_variant_get(parsed, f"$.{name}", "string")


def has_text(parsed: Column, name: str) -> Column:
    """Whether the value under ``name`` is JSON text."""
    return F.coalesce(_kind(parsed, name) == "STRING", F.lit(False))


def integer_field(parsed: Column, name: str, sql_type: str = "bigint") -> Column:
    """A JSON integer under ``name``; NULL when absent, of another type or out of range."""
    return F.when(_kind(parsed, name) == "BIGINT", F.try_variant_get(parsed, f"$.{name}", sql_type))
