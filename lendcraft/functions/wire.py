"""The application message wire format.

A message body is UTF-8 JSON. Two key spellings are in use (see
``schemas.WIRE_KEYS``): the consumer's, with every value as text, and the
producer's, with numbers as JSON numbers. A field takes the consumer key's value
when it is present and not null, else the producer key's. Keys are
case-sensitive. A body that is not exactly one JSON object in UTF-8 parses to
NULLs and is marked corrupt.

The parse runs once per message inside the JVM (``from_json``); both spellings
come out of that single parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendcraft import schemas
from lendcraft.functions import numeric

# Every key of both spellings, read as raw text.
RAW_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for pair in schemas.WIRE_KEYS for k in pair]
)
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# How a non-finite JSON number token reads back as text.
_NAN = ["NaN", '"NaN"']
_POS_INF = ["Infinity", '"Infinity"', "+Infinity", '"+Infinity"']
_NEG_INF = ["-Infinity", '"-Infinity"']


def decode_body(body: Column) -> Column:
    """Message bytes as text; NULL where they are not UTF-8."""
    return F.try_validate_utf8(body.cast("string"))


def _elements(items: Column) -> Column:
    """The elements of a JSON array as structs of every wire key; reading stops where the array ends."""
    return F.from_json(F.concat(F.lit("["), items, F.lit("]")), T.ArrayType(RAW_SCHEMA), _PARSE_OPTIONS)


def parse_raw(text: Column) -> Column:
    """Struct of every wire key as text; NULL unless the text is one JSON object.

    The text is parsed as the only element of an array, so that anything before
    or after the object makes it malformed. A text with a closing bracket could end
    that array early and hide what follows; it must also leave room for a second element.
    """
    found = _elements(text)
    to_the_end = ~F.contains(text, F.lit("]")) | (F.size(_elements(F.concat(text, F.lit(",null")))) == 2)
    return F.when((F.size(found) == 1) & to_the_end, found[0])


def is_json_object(parsed: Column) -> Column:
    """True when the parse found a JSON object."""
    return parsed.isNotNull()


def wire_int(raw: Column) -> Column:
    """A JSON number or numeric text, truncated toward zero to int."""
    return numeric.text_to_int(F.trim(raw))


def wire_double(raw: Column) -> Column:
    """A JSON number or numeric text as a double; NaN and infinities kept."""
    t = F.trim(raw)
    return (
        F.when(t.isin(_NAN), F.lit(float("nan")))
        .when(t.isin(_POS_INF), F.lit(float("inf")))
        .when(t.isin(_NEG_INF), F.lit(float("-inf")))
        .otherwise(numeric.text_to_double(t))
    )


def field(parsed: Column, consumer_key: str, producer_key: str) -> Column:
    """The consumer key's raw value if present and not null, else the producer's."""
    ok = is_json_object(parsed)
    return F.when(ok, F.coalesce(parsed[consumer_key], parsed[producer_key]))


def typed_fields(parsed: Column, more_ints: tuple[str, ...] | list[str] = ()) -> list[Column]:
    """The five fields the fraud rules read, typed as the alert table holds them.

    Income, amount and score are int, like all fields named in ``more_ints``; the ratio is a double.
    """
    pairs = dict(schemas.WIRE_KEYS)

    def raw(name: str) -> Column:
        return field(parsed, name, pairs[name])

    return [
        raw("Loan_ID").alias("Loan_ID"),
        wire_int(raw("Applicant_Income")).alias("Applicant_Income"),
        wire_int(raw("Loan_Amount")).alias("Loan_Amount"),
        wire_int(raw("CIBIL_Score")).alias("CIBIL_Score"),
        wire_double(raw("Debt_to_Income_Ratio")).alias("Debt_to_Income_Ratio"),
        *[wire_int(raw(name)).alias(name) for name in more_ints],
    ]
