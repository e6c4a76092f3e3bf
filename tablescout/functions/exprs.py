"""Column-expression helpers shared by the operators.

All helpers return native Spark expressions so that every operator stays
inside whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescout.functions import rules

#: All characters that Unicode calls white space.
_SPACES = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"
_INNER_SPACE = r"(?U)\s+"
_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
_US_DATE = r"^\d{2}/\d{2}/\d{4}$"


def col(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space, including no-break spaces and tabs."""
    return F.btrim(c, F.lit(_SPACES))


def squeeze_space(c: Column) -> Column:
    """Trim, then collapse every inner run of white space to one space."""
    return F.regexp_replace(trim_space(c), _INNER_SPACE, " ")


def folded_label(c: Column) -> Column:
    """The form in which labels are equal that differ only in case or white space."""
    return F.lower(squeeze_space(c))


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_datetime_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType))


def name_has_any(name: str, parts: Iterable[str]) -> bool:
    lowered = name.lower()
    return any(p in lowered for p in parts)


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson r over rows where both sides are present; null when either side is constant."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def adjusted_skew(c: Column, zero_when_constant: bool = True) -> Column:
    """Adjusted sample skewness G1: null under 3 values; 0 (or null) for a constant."""
    n = F.count(c).cast("double")
    g1 = F.skewness(c)
    constant = F.stddev_pop(c) == 0
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(constant, F.lit(0.0) if zero_when_constant else F.lit(None).cast("double"))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def number_from_text(c: Column) -> Column:
    """Money or percent text to a double: drop currency signs, commas and %, then read a decimal."""
    stripped = trim_space(F.translate(c, "$€£,%", ""))
    return F.when(stripped.rlike(_DECIMAL_TEXT), stripped.try_cast("double"))


def date_from_text(c: Column) -> Column:
    """Midnight of the calendar date a text denotes: yyyy-MM-dd first, then MM/dd/yyyy."""
    v = trim_space(c)
    us = F.concat(F.substring(v, 7, 4), F.lit("-"), F.substring(v, 1, 2), F.lit("-"), F.substring(v, 4, 2))
    return F.when(v.rlike(_ISO_DATE), v).when(v.rlike(_US_DATE), us).try_cast("date").cast("timestamp_ntz")


def is_date_text(trimmed: Column) -> Column:
    """Whether a text is a valid date, alone or, as yyyy-MM-dd, with a time of day."""
    time = F.when(trimmed.rlike(_ISO_DATETIME),
                  F.try_to_timestamp(F.regexp_replace(trimmed, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")))
    return date_from_text(trimmed).isNotNull() | time.isNotNull()


def is_number_text(trimmed: Column) -> Column:
    return trimmed.rlike(rules.NUMBER_LIKE_PATTERN)


def null_nan(c: Column, dt: T.DataType) -> Column:
    """NaN is not a value here: floating columns turn NaN into null."""
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c
