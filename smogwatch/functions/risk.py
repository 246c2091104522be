"""Risk classes of an 8-hour CO average (mg/m3).

Bounds are right-closed: a value equal to a bound belongs to the lower class.
A missing value has no class (null), so a gap is never reported as Very High.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds of classes 0 (Low), 1 (Moderate) and 2 (High); above the last is 3 (Very High).
RISK_BOUNDS = (0.2, 0.4, 0.6)
# Display names of classes 0 to 3.
RISK_NAMES = ("Low", "Moderate", "High", "Very High")


def risk_class(c: Column | str, bounds: tuple[float, ...] = RISK_BOUNDS) -> Column:
    """Integer class 0..len(bounds) of a value; null for null or NaN."""
    v = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, bound in enumerate(bounds):
        expr = F.when(v <= bound, F.lit(i)) if expr is None else expr.when(v <= bound, F.lit(i))
    expr = expr.when(v > bounds[-1], F.lit(len(bounds)))
    return F.when(~F.isnan(v), expr).cast("int")


def risk_name(c: Column | str, names: tuple[str, ...] = RISK_NAMES) -> Column:
    """Display name of an integer risk class; null for null."""
    r = F.col(c) if isinstance(c, str) else c
    expr = F.when(r == 0, F.lit(names[0]))
    for i, name in enumerate(names[1:], start=1):
        expr = expr.when(r == i, F.lit(name))
    return expr
