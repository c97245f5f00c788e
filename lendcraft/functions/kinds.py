"""Servicing event kinds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendcraft.functions import numeric

# Event type names (trimmed, lower case) and the kind each one routes to.
KIND_OF_TYPE = {
    "loan_application": "application",
    "repayment_update": "repayment",
    "customer_interaction": "interaction",
}
UNKNOWN = "unknown"
KINDS = ["application", "repayment", "interaction", UNKNOWN]


def normalized_type(event_type: Column) -> Column:
    return F.lower(numeric.trim_whitespace(event_type))


def event_kind(event_type: Column) -> Column:
    """Kind of an event; case and surrounding white space never matter."""
    # a lookup, so that the type is normalized once for each event
    kinds = F.create_map(*[F.lit(text) for pair in KIND_OF_TYPE.items() for text in pair])
    return F.coalesce(F.try_element_at(kinds, normalized_type(event_type)), F.lit(UNKNOWN))
