"""Text folding for names and free text.

Spark has no built-in Unicode normaliser, so normalisation is the one step done
in Python, as an Arrow-batched pandas UDF; accent stripping, case folding,
white-space squeezing and word splitting stay JVM-side expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC")


@F.pandas_udf(StringType())
def _nfd(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFD")


def nfc(col: Column) -> Column:
    """Canonical composition (NFC): both spellings of 'ã' become one."""
    return _nfc(col)


def strip_accents(col: Column) -> Column:
    """Decompose to canonical form (NFD) and drop the combining marks."""
    return F.regexp_replace(_nfd(col), r"\p{M}+", "")


def squeeze_spaces(col: Column) -> Column:
    """Runs of white space (line breaks included) become one space; ends trimmed."""
    return F.trim(F.regexp_replace(col, r"\s+", " "))


def canonical_name(col: Column) -> Column:
    """Accent-free, lower-case, single-spaced, trimmed spelling of a name."""
    return squeeze_spaces(F.lower(strip_accents(col)))


def single_line(col: Column) -> Column:
    """CR, LF and CRLF line breaks and other white-space runs become one space."""
    return squeeze_spaces(col)


def words(col: Column) -> Column:
    """The words of a text: maximal runs of Unicode letters, NFC, lower-cased."""
    return F.regexp_extract_all(F.lower(nfc(col)), F.lit(r"\p{L}+"), 0)
