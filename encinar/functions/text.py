"""Scalar column expressions over spreadsheet-style text.

All functions take and return ``Column`` objects and stay inside Spark's
native expression engine.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# One function below runs in Python workers; shipped by value, it needs no
# installed package there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. Decimal commas, units and degree signs do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Runs of letters (accented ones included) or digits.
WORD_RUN_PATTERN = r"[\p{L}\p{N}]+"

# Leading year-month-day digits with one- or two-digit month and day.
YMD_PREFIX_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trimmed text, with empty text read as NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def text_columns(df: DataFrame) -> DataFrame:
    """Trim every string column of ``df`` and turn empty cells into NULL."""
    return df.select(*[
        clean_text(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def to_number(c) -> Column:
    """Text (or a number) as a double; anything that is not a decimal number is NULL."""
    c = _col(c)
    t = F.trim(c.cast("string"))
    value = F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
    return F.when(~F.isnan(value), value)


def is_decimal_text(c) -> Column:
    """True when trimmed text reads as a decimal number, false otherwise (NULL stays NULL)."""
    return F.trim(_col(c)).rlike(DECIMAL_PATTERN)


def paste(*cols, sep: str = " ") -> Column:
    """Join values with ``sep``, printing NULL parts as ``NA``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("NA")) for c in cols])


def word_run(c, index: int) -> Column:
    """The ``index``-th (0-based) run of letters or digits, NULL when absent."""
    runs = F.regexp_extract_all(_col(c), F.lit(WORD_RUN_PATTERN), 0)
    return F.get(runs, index)


def respell(c, rules) -> Column:
    """Apply (pattern, replacement) respellings in order."""
    out = _col(c)
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def scrub_partial_dates(c) -> Column:
    """NULL for date text that contains ``NA`` (a missing part), else unchanged."""
    c = _col(c)
    return F.when(~c.contains("NA"), c)


def number_to_text(c) -> Column:
    """A double as text, whole numbers without a trailing ``.0``."""
    c = _col(c)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(whole, c.cast("long").cast("string")).otherwise(c.cast("string"))


def date_to_text(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def parse_ymd(c) -> Column:
    """A date from leading ``y-m-d`` digits; trailing text is ignored, impossible dates are NULL."""
    t = F.trim(_col(c).cast("string"))
    y = F.regexp_extract(t, YMD_PREFIX_PATTERN, 1)
    m = F.regexp_extract(t, YMD_PREFIX_PATTERN, 2)
    d = F.regexp_extract(t, YMD_PREFIX_PATTERN, 3)
    text = F.concat_ws("-", y, m, d)
    return F.when(t.rlike(YMD_PREFIX_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def is_whole_number_text(c) -> Column:
    return F.trim(_col(c)).rlike(r"^[+-]?[0-9]+$")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def day_start_utc(d) -> Column:
    """Midnight UTC at the start of a date, as seconds since the epoch."""
    return F.unix_date(_col(d)).cast("long") * 86400


@cache
def _accented_letters() -> tuple[str, str]:
    """Letters that decompose into a base letter and marks, and their base letters."""
    pairs = [(chr(c), unicodedata.normalize("NFD", chr(c))) for c in range(0xC0, 0xD800)]
    pairs = [(c, d[0]) for c, d in pairs if len(d) > 1 and all(unicodedata.category(m) == "Mn" for m in d[1:])]
    return "".join(c for c, _ in pairs), "".join(d for _, d in pairs)


def match_key(c) -> Column:
    """Text to compare names by: no case, no accents (composed or not), single blanks; empty is NULL."""
    accented, plain = _accented_letters()
    bare = F.regexp_replace(F.translate(F.lower(_col(c)), accented, plain), r"\p{Mn}+", "")
    return clean_text(F.regexp_replace(bare, r"[\s\p{Z}]+", " "))


@F.pandas_udf(StringType())
def compose_accents(texts: pd.Series) -> pd.Series:
    """Letters and their accents as single characters. Runs in Python: use it on distinct texts."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")
