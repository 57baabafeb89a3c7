"""Report measures, exact rounding helpers, grades, bands and display formats.

The measures are aggregate ``Column`` expressions, so any of them can be evaluated per group
and under any filter with ``df.where(...).groupBy(...).agg(...)`` (see
:func:`evaluate_measures`). Rounded percentages are computed with integer arithmetic on
counts, so they are exact half-up at any table size, not subject to floating-point error.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxclaims.functions.rules import is_flagged, is_labelled_error
from rxclaims.schema import MONEY_SUM

# Executive grade: the highest percentage each letter allows; above the last one is D.
GRADE_LIMITS = [("A", 5), ("B", 10), ("C", 20)]
# Traffic-light band of the error-rate card: the highest fraction each colour allows.
BAND_LIMITS = [("green", 0.05), ("yellow", 0.10)]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _div(a: Column, b: Column) -> Column:
    """Integral division of exact numbers (SQL ``div``); NULL when ``b`` is 0 or NULL."""
    return F.call_function("div", a, F.nullif(b, F.lit(0)))


def ratio_half_up(
    num: str | Column, den: str | Column, places: int = 2, factor: int = 100,
    precision: int = 5,
) -> Column:
    """``factor * num / den`` for non-negative counts, rounded half up to ``places``.

    Computed as ``(2 * factor * 10^places * num + den) div (2 * den)``, which is exact for any
    count a ``bigint`` holds. NULL when ``den`` is 0. Returns ``decimal(precision, places)``;
    a value that does not fit becomes NULL rather than failing the job.
    """
    n, d = _c(num).cast("long"), _c(den).cast("long")
    scaled = _div(n * F.lit(2 * factor * 10**places) + d, d * F.lit(2))
    value = scaled.cast(T.DecimalType(20, 0)) * F.lit(Decimal(1).scaleb(-places))
    return value.try_cast(T.DecimalType(precision, places))


def quotient_half_away(
    total: str | Column, count: str | Column, places: int = 2, precision: int = 10
) -> Column:
    """``total / count`` rounded half away from zero to ``places``, from the exact quotient.

    ``total`` is a decimal with at most ``places`` decimal places (a money sum), ``count`` a
    row count. NULL when either is NULL or ``count`` is 0.
    """
    t, n = _c(total), _c(count).cast("long")
    # The total as an integer number of units of 10^-places.
    units = (t * F.lit(Decimal(10) ** places)).cast(T.DecimalType(36, 0))
    magnitude = _div(F.abs(units) * F.lit(2) + n, n * F.lit(2))
    signed = F.when(units < 0, -magnitude).otherwise(magnitude)
    value = signed.cast(T.DecimalType(20, 0)) * F.lit(Decimal(1).scaleb(-places))
    return value.try_cast(T.DecimalType(precision, places))


def money_share_half_away(
    part: str | Column, whole: str | Column, places: int = 2, precision: int = 5,
    factor: int = 100, scale: int = 2,
) -> Column:
    """``factor * part / whole`` for two money sums, rounded half away from zero.

    Both are decimals with ``scale`` places; the ratio is formed from their exact integer
    units. NULL when either is NULL or ``whole`` is 0.
    """
    unit = F.lit(Decimal(10) ** scale)
    a = (_c(part) * unit).cast(T.DecimalType(36, 0))
    b = (_c(whole) * unit).cast(T.DecimalType(36, 0))
    num = F.abs(a) * F.lit(2 * factor * 10**places) + F.abs(b)
    magnitude = _div(num, F.abs(b) * F.lit(2))
    negative = (a < 0) != (b < 0)
    signed = F.when(negative & (a != 0), -magnitude).otherwise(magnitude)
    value = signed.cast(T.DecimalType(20, 0)) * F.lit(Decimal(1).scaleb(-places))
    return value.try_cast(T.DecimalType(precision, places))


def quality_grade(pct: str | Column) -> Column:
    """Letter grade of a rounded error percentage; a NULL percentage grades D."""
    p = _c(pct)
    expr = F.when(p.isNull(), F.lit("D"))
    for letter, limit in GRADE_LIMITS:
        expr = expr.when(p <= F.lit(limit), F.lit(letter))
    return expr.otherwise(F.lit("D"))


def error_rate_band(rate: str | Column) -> Column:
    """Traffic-light band of an unrounded error-rate fraction."""
    r = _c(rate)
    expr = None
    for colour, limit in BAND_LIMITS:
        cond = r <= F.lit(limit)
        expr = F.when(cond, F.lit(colour)) if expr is None else expr.when(cond, F.lit(colour))
    return expr.otherwise(F.lit("red"))


# --- measures (aggregate expressions) -------------------------------------------------


def is_error(label: str | Column = "data_quality_flag") -> Column:
    """Per-row 1/0 error indicator: 0 only for a label of exactly CLEAN."""
    return is_flagged(label).cast("int")


def total_claims() -> Column:
    """Number of rows, NULL claim IDs and repeats included."""
    return F.count(F.lit(1))


def claim_count(col: str = "claim_id") -> Column:
    """Number of rows with a non-NULL claim ID (count of the column)."""
    return F.count(F.col(col))


def flagged_claims_count(label: str | Column = "data_quality_flag") -> Column:
    """Rows whose label is not exactly CLEAN; NULL labels count."""
    return F.count_if(is_flagged(label))


def labelled_errors(label: str | Column = "data_quality_flag") -> Column:
    """Rows with a non-NULL label other than CLEAN (audit semantics)."""
    return F.count_if(is_labelled_error(label))


def error_rate(label: str | Column = "data_quality_flag") -> Column:
    """Flagged rows as a fraction of all rows; 0 for no rows."""
    return F.coalesce(
        F.try_divide(flagged_claims_count(label).cast("double"), total_claims().cast("double")),
        F.lit(0.0),
    )


def total_paid(col: str = "paid_amount") -> Column:
    """Exact sum of the paid amount; NULL when no amount is present."""
    return F.sum(F.col(col)).cast(MONEY_SUM)


def total_plan_paid(col: str = "plan_paid_amount") -> Column:
    """Exact sum of the plan's share; NULL when no amount is present."""
    return F.sum(F.col(col)).cast(MONEY_SUM)


def avg_paid_per_claim(col: str = "paid_amount") -> Column:
    """Sum of the paid amount over all rows (NULL amounts count in the denominator); 0 if none."""
    return F.coalesce(
        F.try_divide(F.sum(F.col(col)).cast("double"), total_claims().cast("double")),
        F.lit(0.0),
    )


def total_members(col: str = "member_id") -> Column:
    """Exact number of distinct non-NULL member IDs."""
    return F.count_distinct(F.col(col))


def report_measures() -> dict[str, Column]:
    """The report's named measures, ready for :func:`evaluate_measures`."""
    return {
        "total_claims": total_claims(),
        "flagged_claims": flagged_claims_count(),
        "error_rate": error_rate(),
        "total_paid": total_paid(),
        "total_plan_paid": total_plan_paid(),
        "avg_paid_per_claim": avg_paid_per_claim(),
        "total_members": total_members(),
    }


def evaluate_measures(
    df: DataFrame,
    measures: Mapping[str, Column],
    by: Iterable[str | Column] = (),
    filters: Column | None = None,
) -> DataFrame:
    """Evaluate named measures per group under an optional filter, as a report visual does."""
    if filters is not None:
        df = df.where(filters)
    return df.groupBy(*by).agg(*[m.alias(name) for name, m in measures.items()])


# --- display formats ---------------------------------------------------------------


def format_percent(rounded: str | Column) -> Column:
    """A rounded percentage as text followed by '%', e.g. ``15.1%``."""
    return F.concat(_c(rounded).cast("string"), F.lit("%"))


def format_currency(rounded: str | Column) -> Column:
    """A two-place amount as ``$1,234.50``; negative values start with ``-$``."""
    v = _c(rounded)
    text = F.format_number(F.abs(v), 2)
    return F.when(v < 0, F.concat(F.lit("-$"), text)).otherwise(F.concat(F.lit("$"), text))


def format_measure(col: str | Column, kind: str) -> Column:
    """Display text of a measure: ``kind`` 'percent' takes a fraction and shows one place,
    'currency' takes an amount and shows two, both rounded half away from zero."""
    c = _c(col)
    if kind == "percent":
        return format_percent(F.round((c * F.lit(100)).cast("decimal(38,10)"), 1).cast("decimal(38,1)"))
    if kind == "currency":
        return format_currency(F.round(c.cast("decimal(38,10)"), 2).cast("decimal(38,2)"))
    raise ValueError(f"unknown measure format {kind!r}; use 'percent' or 'currency'")
