"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
They encode NULL rules that differ between Spark and dataframe libraries:
comparisons with NULL are NULL (so flags are coalesced to false), division
by zero raises under ANSI mode (so ``try_divide`` is used) and ``trim`` keeps
tabs and line breaks (so stripping uses a regular expression).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: ASCII and Unicode space characters, plus
# the information separators that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# A trimmed signed decimal: optional sign, then digits with an optional
# fractional part, or a point followed by digits.  No exponents, no words.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space, tabs and line breaks."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def parse_decimal(c) -> Column:
    """Parse text as a trimmed signed decimal; anything else gives NULL."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN),
                  F.regexp_replace(s, r"^\+", "").try_cast("double"))


def unparseable(c) -> Column:
    """True when text is present but is not a trimmed signed decimal."""
    return F.coalesce(col(c).isNotNull() & ~strip(c).rlike(DECIMAL_PATTERN),
                      F.lit(False))


def flag(cond: Column) -> Column:
    """A predicate as 0/1, with NULL counting as 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def is_true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def mean_of_present(a, b) -> Column:
    """Mean of two values when both are present, else the one present."""
    a, b = col(a), col(b)
    return F.coalesce((a + b) / 2, a, b)


def safe_div(a, b) -> Column:
    """``a / b`` that is NULL instead of raising when ``b`` is 0."""
    return F.try_divide(col(a), col(b))


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both are present.

    NULL with fewer than two rows or zero variance, where ``corr`` would
    raise or give NaN.
    """
    x, y = col(x), col(y)
    sxx, syy = F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0),
                  F.regr_sxy(y, x) / F.sqrt(sxx * syy))


def clamp_low(c, low: float) -> Column:
    """``max(low, c)`` that keeps NULL as NULL (``greatest`` would not)."""
    c = col(c)
    return F.when(c.isNotNull(), F.greatest(c, F.lit(low)))


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(col(c), digits)


# A number as text: optional sign, digits with optional fraction, optional
# exponent (the forms a CSV writer produces).
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c) -> Column:
    """Text to double; anything that is not a plain number gives NULL."""
    s = strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def to_flag(c) -> Column:
    """Text flag as 0/1: true/false in any case, else the truncated number,
    else 0."""
    s = F.lower(strip(c))
    number = to_number(c)
    whole = F.when(number < 0, F.ceil(number)).otherwise(F.floor(number))
    return (F.when(s == "true", 1).when(s == "false", 0)
            .otherwise(F.coalesce(whole.cast("int"), F.lit(0))))
