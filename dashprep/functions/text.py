"""Text normalization expressions.

Everything except Unicode normalization runs as JVM expressions.  Spark has
no NFC/NFD function, so those two are vectorized pandas UDFs (one Arrow
batch per call, not one Python call per row).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Unicode-aware white space (Java's UNICODE_CHARACTER_CLASS), so that
# no-break and other Unicode spaces count as white space too.
_WS_RUN = r"(?U)\s+"
_EDGE_WS = r"(?U)^\s+|\s+$"


@pandas_udf(StringType())
def _nfc_udf(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC")


@pandas_udf(StringType())
def _nfd_udf(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFD")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nfc(c) -> Column:
    """Unicode NFC (canonical composition)."""
    return _nfc_udf(_col(c))


def nfd(c) -> Column:
    """Unicode NFD (canonical decomposition)."""
    return _nfd_udf(_col(c))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def squish(c) -> Column:
    """Trim and replace every run of white space (new lines included) by one space."""
    return strip_ws(F.regexp_replace(_col(c), _WS_RUN, " "))


def norm_category(c) -> Column:
    """Category text: trimmed, lower-cased, empty as null."""
    return F.nullif(F.lower(strip_ws(c)), F.lit(""))


def clean_label(c, lower: bool = True) -> Column:
    """Display label: NFC, trimmed, white-space runs collapsed, optionally
    lower-cased; an empty result is null."""
    out = squish(nfc(c))
    if lower:
        out = F.lower(out)
    return F.nullif(out, F.lit(""))


def fold_accents(c) -> Column:
    """Text for accent- and case-insensitive matching: NFD, combining marks
    removed, lower-cased."""
    return F.lower(F.regexp_replace(nfd(c), r"\p{M}+", ""))
