"""Standard spellings for drug codes, drug names and category values, with a record of changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxclaims.schema import (
    CLAIM_STATUSES, CLAIMS_COLUMNS, DRUG_TIERS, FORMULARY_STATUSES, PLAN_TYPES, REJECTION_CODES,
)

SPELLINGS = {
    "plan_type": PLAN_TYPES,
    "drug_tier": DRUG_TIERS,
    "formulary_status": FORMULARY_STATUSES,
    "prior_auth_flag": ["Y", "N"],
    "claim_status": CLAIM_STATUSES,
    "rejection_code": REJECTION_CODES,
}
CHANGED_COLUMNS = ["ndc_code", "drug_name", *SPELLINGS]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_IGNORED = "  -_"


def _folded(c: Column) -> Column:
    """Without ASCII case, spaces, no-break spaces, dashes and underscores."""
    return F.translate(c, _UPPER + _IGNORED, _UPPER.lower())


def _folded_text(text: str) -> str:
    return text.translate(str.maketrans(_UPPER, _UPPER.lower(), _IGNORED))


def with_standard_values(claims: DataFrame, catalog: DataFrame) -> DataFrame:
    """The claims with ``<column>_new`` beside every column that has standard spellings."""
    wide = "".join(chr(0xFF10 + d) for d in range(10))
    digits = F.translate("ndc_code", wide + "  -", "0123456789")
    new = {"ndc_code_new": F.when(digits.rlike(r"^[0-9]{11}\z"), digits).otherwise(F.col("ndc_code"))}
    for column, spellings in SPELLINGS.items():
        chosen = F.col(column)
        for spelling in spellings:
            chosen = F.when(_folded(F.col(column)) == _folded_text(spelling), F.lit(spelling)).otherwise(chosen)
        new[f"{column}_new"] = chosen
    names = (
        catalog.groupBy(_folded(F.col("drug_name")).alias("_name"))
        .agg(F.min("drug_name").alias("_standard"), F.max("drug_name").alias("_other"))
        .where("_standard = _other and _name <> ''").drop("_other")
    )
    return (
        claims.withColumns(new).withColumn("_name", _folded(F.col("drug_name"))).join(names, "_name", "left")
        .withColumn("drug_name_new", F.coalesce("_standard", "drug_name")).drop("_name", "_standard")
    )


def standardized(compared: DataFrame) -> DataFrame:
    """The claims columns of :func:`with_standard_values`, in their standard spellings."""
    return compared.select(*(F.col(f"{c}_new").alias(c) if c in CHANGED_COLUMNS else F.col(c) for c in CLAIMS_COLUMNS))


def value_changes(compared: DataFrame) -> DataFrame:
    """One row per changed value: ``claim_id, column_name, old_value, new_value``."""
    values = F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), F.col(f"{c}_new").alias("new_value"))
        for c in CHANGED_COLUMNS
    ))
    changed = F.filter(values, lambda v: v["old_value"] != v["new_value"])
    return compared.select("claim_id", F.inline(changed))
