"""Conditional fills: every helper changes only NULL cells.

``fill_where(cohort, col, value)`` is ``coalesce(col, CASE WHEN cohort THEN
value END)``, so the column is mentioned once and stays inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _v(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def fill_where(cohort: Column | None, col, value) -> Column:
    """Fill NULL cells of ``col`` with ``value`` on rows where ``cohort`` is true."""
    c = _c(col)
    v = _v(value)
    if cohort is None:
        return F.coalesce(c, v)
    return F.coalesce(c, F.when(cohort, v))


def threshold_label(x, threshold: float, above: str = "C", at_or_below: str = "P") -> Column:
    """``above`` when x > threshold, ``at_or_below`` when x <= threshold,
    NULL when x is NULL."""
    xc = _c(x)
    return F.when(xc > threshold, F.lit(above)).when(xc <= threshold, F.lit(at_or_below))


def tiered_value(by, tiers: Sequence[tuple[Iterable[str], object]], default=None) -> Column:
    """A value chosen by membership of ``by`` in successive tiers.

    ``tiers`` is a list of (values, result); ``default`` applies otherwise
    (NULL ``by`` included). With no default the result is NULL outside the
    tiers."""
    b = _c(by)
    expr = None
    for values, result in tiers:
        cond = b.isin(*list(values))
        expr = F.when(cond, _v(result)) if expr is None else expr.when(cond, _v(result))
    if expr is None:
        return _v(default) if default is not None else F.lit(None)
    if default is not None:
        expr = expr.otherwise(_v(default))
    return expr


def value_by_key(by, mapping: Mapping[str, object]) -> Column:
    """A value looked up by exact key; NULL for any other key."""
    return tiered_value(by, [([k], v) for k, v in mapping.items()])
