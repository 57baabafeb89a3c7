"""Row-level validation rules and label predicates as Spark ``Column`` expressions.

Each rule is defined once here and reused by the checks, the violation register, the
quarantine split, the recall reports and the streaming alerts, so every job agrees on what a
violation is. A comparison with a NULL never fails a rule: the predicates below evaluate to
``false`` (not NULL) in that case, so they can be summed, negated and combined safely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxclaims.schema import CLEAN

NDC_LENGTH = 11


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ndc_status(col: str | Column = "ndc_code", length: int = NDC_LENGTH) -> Column:
    """Drug-code status, first match wins: MISSING, INVALID_LENGTH, NON_NUMERIC or VALID.

    The length ignores trailing U+0020 spaces only (``rtrim``); the digit test looks at the
    raw value, so a trailing space, a dash, a letter or a full-width digit is NON_NUMERIC.
    An all-zero code is well formed and therefore VALID.
    """
    c = _c(col)
    return (
        F.when(c.isNull(), F.lit("MISSING"))
        .when(F.length(F.rtrim(c)) != length, F.lit("INVALID_LENGTH"))
        .when(c.rlike("[^0-9]"), F.lit("NON_NUMERIC"))
        .otherwise(F.lit("VALID"))
    )


def ndc_invalid(col: str | Column = "ndc_code", length: int = NDC_LENGTH) -> Column:
    """True when the drug code is missing, of the wrong length or not all ASCII digits."""
    c = _c(col)
    return c.isNull() | (F.length(F.rtrim(c)) != length) | c.rlike("[^0-9]")


def npi_missing(col: str | Column = "prescriber_npi") -> Column:
    """True when the prescriber ID is NULL, empty or made only of U+0020 spaces."""
    c = _c(col)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def submitted_before_dispensed(
    earlier: str | Column = "dispensing_date", later: str | Column = "claim_submission_date"
) -> Column:
    """True when the claim was submitted strictly before it was dispensed."""
    return F.coalesce(_c(later) < _c(earlier), F.lit(False))


def copay_exceeds_paid(
    part: str | Column = "copay_amount", total: str | Column = "paid_amount"
) -> Column:
    """True when the member copay is strictly greater than the total paid amount."""
    return F.coalesce(_c(part) > _c(total), F.lit(False))


def formulary_conflict(
    formulary: str | Column = "formulary_status",
    prior_auth: str | Column = "prior_auth_flag",
    status: str | Column = "claim_status",
    as_filter: bool = False,
) -> Column:
    """True for an off-formulary drug paid without prior authorization (exact spellings).

    With ``as_filter`` the plain comparisons are returned (NULL where a field is NULL), which
    a ``where`` treats the same and which Spark pushes down to the Parquet scan.
    """
    cond = (
        (_c(formulary) == F.lit("Off-Formulary"))
        & (_c(prior_auth) == F.lit("N"))
        & (_c(status) == F.lit("Paid"))
    )
    return cond if as_filter else F.coalesce(cond, F.lit(False))


def row_check_predicates() -> dict[str, Column]:
    """The five row-level rules by check name, in report order."""
    return {
        "ndc_format": ndc_invalid(),
        "missing_npi": npi_missing(),
        "date_integrity": submitted_before_dispensed(),
        "copay_logic": copay_exceeds_paid(),
        "formulary_conflict": formulary_conflict(),
    }


def is_flagged(col: str | Column = "data_quality_flag") -> Column:
    """Report semantics: any label other than exactly CLEAN, NULL included, is an error."""
    return ~_c(col).eqNullSafe(F.lit(CLEAN))


def is_labelled_error(col: str | Column = "data_quality_flag") -> Column:
    """Audit semantics: a non-NULL label other than exactly CLEAN; a NULL label is not an error."""
    return F.coalesce(_c(col) != F.lit(CLEAN), F.lit(False))
