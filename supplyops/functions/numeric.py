"""Exact rounding rules.

Reports round half away from zero on the exact ratio of two integers
(``ratio_half_up``): money is carried in hundredths or thousandths and counts
are integers, so the rounding never sees a binary floating-point value. Two
computations follow NumPy instead and round a double half to even
(``half_even``). The DuckDB spellings beside them let tests state each query in
plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INT = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unscaled(c: str | Column, scale: int) -> Column:
    """A decimal with ``scale`` places as the integer count of its smallest unit."""
    return (_col(c) * F.lit(10**scale)).cast(WIDE_INT)


def ratio_half_up(num: str | Column, den: str | Column, places: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` as a double.

    Both arguments must hold whole numbers (counts, or money in its smallest
    unit). Uses the whole part of ``(2|a|·10^p + |b|) / (2|b|)`` in decimals, because
    SQL ``div`` returns a 64-bit integer and wraps beyond it.
    NULL when either side is NULL or the denominator is 0.
    """
    a = _col(num).cast(WIDE_INT)
    b = _col(den).cast(WIDE_INT)
    scale = 10**places
    x = (F.abs(a) * F.lit(2 * scale) + F.abs(b)).cast(WIDE_INT)
    y = (F.abs(b) * F.lit(2)).cast(WIDE_INT)
    q = F.when(y != 0, ((x - x % y) / y).cast(WIDE_INT))
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    return F.when(b != 0, signed.cast("double") / F.lit(float(scale)))


def money_in(c: str | Column, unit_power: int, places: int = 2, scale: int = 2) -> Column:
    """A money value (decimal with ``scale`` places) in units of 10^unit_power, rounded half up."""
    return ratio_half_up(unscaled(c, scale), F.lit(10 ** (unit_power + scale)), places)


def half_even(c: str | Column, places: int = 0) -> Column:
    """NumPy-style rounding of a double: ``rint(x·10^p) / 10^p``."""
    if places == 0:
        return F.rint(_col(c))
    return F.rint(_col(c) * F.lit(float(10**places))) / F.lit(float(10**places))


def clip(c: str | Column, low: float, high: float) -> Column:
    """Clamp into [low, high]; NULL stays NULL (unlike ``greatest``/``least``)."""
    x = _col(c)
    return F.when(x < low, F.lit(low)).when(x > high, F.lit(high)).otherwise(x)


def sql_ratio_half_up(num: str, den: str, places: int = 0) -> str:
    scale = 10**places
    a = f"CAST({num} AS HUGEINT)"
    b = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {b} <> 0 THEN CAST((2 * abs({a}) * {scale} + abs({b})) // (2 * abs({b})) "
        f"* (CASE WHEN ({a} < 0) <> ({b} < 0) THEN -1 ELSE 1 END) AS DOUBLE) / {float(scale)} END)"
    )


def sql_unscaled(expr: str, scale: int) -> str:
    return f"CAST(({expr}) * {10**scale} AS HUGEINT)"


def sql_money_in(expr: str, unit_power: int, places: int = 2, scale: int = 2) -> str:
    return sql_ratio_half_up(sql_unscaled(expr, scale), str(10 ** (unit_power + scale)), places)
