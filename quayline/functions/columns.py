"""Column helpers shared by the cleaning jobs and analyses.

Every helper returns a native Spark ``Column`` so the expressions stay inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Decimal or exponent literal, optionally signed: "14.5", "12", ".5", "1e1", "-2.5E-3".
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Whitespace at either end, Unicode-aware so tabs, newlines and no-break spaces go too.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: ColumnOrName, places: int = 0) -> Column:
    """Round to ``places`` decimals with ties to even, by scaling, ``rint`` and scaling back.

    This is the float rounding of NumPy and pandas; Spark's ``round`` rounds ties away
    from zero and ``bround`` rounds the decimal expansion, which differ on many ties.
    Adding 0.0 turns a negative zero into zero.
    """
    x = col(c).cast("double")
    if places == 0:
        return F.rint(x) + F.lit(0.0)
    scale = F.lit(float(10**places))
    return F.rint(x * scale) / scale + F.lit(0.0)


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN means missing: make it NULL so comparisons and aggregates skip it."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def clamp(c: ColumnOrName, lo: float, hi: float) -> Column:
    """Limit to [lo, hi]; NULL stays NULL (``least``/``greatest`` would turn it into a bound)."""
    x = col(c)
    return F.when(x < lo, F.lit(float(lo))).when(x > hi, F.lit(float(hi))).otherwise(x)


def bin_right_closed(c: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``(edges[i], edges[i+1]]`` with ``labels[i]``; NULL outside every interval."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    x = col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(float(lo))) & (x <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bin_left_closed(c: ColumnOrName, thresholds: Sequence[float], labels: Sequence[str]) -> Column:
    """``labels[i]`` for the first ``x < thresholds[i]``; the last label catches the rest, NULL included."""
    if len(labels) != len(thresholds) + 1:
        raise ValueError("need one more label than thresholds")
    x = col(c)
    expr = None
    for t, label in zip(thresholds, labels[:-1]):
        cond = x < F.lit(float(t))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def indicator(predicate: Column) -> Column:
    """0/1 BIGINT from a predicate; a NULL predicate counts as false."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def strip_whitespace(c: ColumnOrName) -> Column:
    """Trim all leading and trailing whitespace; ``trim`` removes only spaces."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def to_number(c: ColumnOrName) -> Column:
    """Parse text as a double when, trimmed, it is a decimal or exponent literal; else NULL.

    Units ("12m"), words, "NaN", "inf" and Java suffixes ("1d") are all rejected.
    """
    s = strip_whitespace(col(c).cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_date(c: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Strictly parse trimmed text as a date and return a TIMESTAMP_NTZ at midnight; NULL if invalid."""
    d = F.try_to_date(strip_whitespace(col(c)), fmt)
    return d.cast("timestamp_ntz")


def yes_flag(c: ColumnOrName, yes: str = "Yes") -> Column:
    """1 when the trimmed text is exactly ``yes`` (case matters), else 0, NULL included."""
    return indicator(strip_whitespace(col(c)) == F.lit(yes))


def not_equal_or_missing(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Inequality in which a missing side counts as different (never NULL)."""
    return ~F.coalesce(col(a) == col(b), F.lit(False))


def remove_text(c: ColumnOrName, text: str) -> Column:
    """Remove every occurrence of ``text``."""
    return F.replace(col(c), F.lit(text), F.lit(""))


def map_values(c: ColumnOrName, mapping: dict, default=None) -> Column:
    """Look a value up in a small literal dictionary; unknown or NULL values give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), col(c))
    return looked if default is None else F.coalesce(looked, F.lit(default))
