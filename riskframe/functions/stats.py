"""Rates, correlations and number formatting as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_rate(num: Column | str, den: Column | str) -> Column:
    """num / den as double, 0.0 when the denominator is zero or null."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))


def pearson(y: Column | str, x: Column | str) -> Column:
    """Aggregate: Pearson correlation over rows where both sides are non-null.

    Null with fewer than two such rows or when either side is constant, where the built-in
    ``corr`` would divide by zero.
    """
    y, x = _col(y).cast("double"), _col(x).cast("double")
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def format_decimal(x: Column | str, scale: int = 3) -> Column:
    """Shortest plain decimal text of a number already rounded to ``scale`` places,
    keeping at least one digit after the point: 10 -> '10.0', -0.001 -> '-0.001'."""
    s = _col(x).cast(f"decimal(38,{scale})").cast("string")
    s = F.regexp_replace(s, r"0+$", "")
    s = F.regexp_replace(s, r"\.$", ".0")
    return F.when(s == "-0.0", F.lit("0.0")).otherwise(s)
