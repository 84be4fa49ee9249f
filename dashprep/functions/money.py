"""Parsing of typed money amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FARE_TYPE = "decimal(10,2)"

# What remains after removing white space and currency marks must be digits,
# optionally followed by a point and one or two digits.
_AMOUNT = r"^[0-9]+(\.[0-9]{1,2})?$"


def parse_fare(c, out_type: str = FARE_TYPE) -> Column:
    """Fare text to an amount in euros.

    White space, every '€' and every 'EUR' (any case) are removed and a comma
    becomes a point; 'FREE' (any case) is 0.00; anything else that is not a
    plain amount, including null and empty text, is null.
    """
    col = F.col(c) if isinstance(c, str) else c
    rest = F.regexp_replace(col, r"(?U)\s+", "")
    rest = F.regexp_replace(rest, "€", "")
    rest = F.regexp_replace(rest, "(?i)EUR", "")
    rest = F.regexp_replace(rest, ",", ".")
    return (F.when(rest.rlike(_AMOUNT), rest.try_cast(out_type))
             .when(F.upper(rest) == F.lit("FREE"), F.lit(0).cast(out_type))
             .otherwise(F.lit(None).cast(out_type)))
