"""Exact rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio_half_away(num: Column, den: Column, digits: int, precision: int = 10) -> Column:
    """num / den rounded half away from zero to ``digits`` places, computed exactly.

    ``num`` and ``den`` are integer sums and counts. Long integer arithmetic
    avoids the double rounding of ``round(avg(x), d)`` over a decimal average
    that was already cut to a fixed scale. Null when ``den`` is zero or null.
    """
    scale = 10 ** digits
    n = num.cast("long")
    d = den.cast("long")
    a = F.abs(n) * (2 * scale) + d
    b = d * 2
    units = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)") * F.signum(n).cast("decimal(1,0)")
    value = units / F.lit(scale).cast("decimal(38,0)")
    return F.when(d > 0, value.cast(f"decimal({precision},{digits})"))
