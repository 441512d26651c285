"""Column expressions: names, revenue, exact rounding.

Money is decimal throughout, so sums do not depend on partitioning.  Ratios and means are
rounded once, half up, with exact integer arithmetic: a decimal division first rounds to six
places, and rounding that again to one or two places can land on the wrong side of a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(22,2)"
PCT = "decimal(4,1)"
_BIG = "decimal(38,0)"


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def line_revenue(price: str = "unit_price", qty: str = "quantity") -> Column:
    """unit_price * quantity; NULL (so adding nothing to a sum) when quantity is NULL."""
    return F.col(price) * F.col(qty)


def money(c: Column) -> Column:
    """Round half up to cents and type as decimal(22,2)."""
    return F.round(c, 2).cast(MONEY_SUM)


def yr_mo(ts: str | Column) -> Column:
    """Zero-padded calendar month label yyyy-MM."""
    return F.date_format(_col(ts), "yyyy-MM")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for decimal(38,0) a and positive b."""
    return ((a - F.pmod(a, b)) / b).cast(_BIG)


def _scaled_ratio_half_up(num: Column, den: Column, scale: int) -> Column:
    """round(num * scale / den) half away from zero, exactly, as decimal(38,0); NULL when den is 0."""
    n = num.cast(_BIG)
    d = F.when(den.cast(_BIG) != 0, den.cast(_BIG))
    n_abs = F.abs(n) * F.lit(scale).cast(_BIG)
    d_abs = F.abs(d)
    q = _floor_div(n_abs * F.lit(2).cast(_BIG) + d_abs, d_abs * F.lit(2).cast(_BIG))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1)).cast(_BIG)
    return q * sign


def pct_half_up(num: Column, den: Column, cents: bool = False) -> Column:
    """100 * num / den rounded half up to one place, exactly, as decimal(4,1).

    ``num`` and ``den`` are integer counts, or money when ``cents`` is set (then both are
    scaled to whole cents first, which is exact for two-place decimals).
    """
    if cents:
        num = num * F.lit(100)
        den = den * F.lit(100)
    tenths = _scaled_ratio_half_up(num, den, 1000)
    return (tenths.cast("decimal(38,1)") / F.lit(10)).cast(PCT)


def mean_half_up(total: Column, count: Column, places: int = 2, precision: int = 16) -> Column:
    """Mean of a two-place money sum over a row count, rounded half up to ``places``, exactly."""
    if places < 2:
        raise ValueError("places must be at least 2")
    units = _scaled_ratio_half_up(total * F.lit(100), count, 10 ** (places - 2))
    return (units.cast(f"decimal(38,{places})") / F.lit(10 ** places)).cast(f"decimal({precision},{places})")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
