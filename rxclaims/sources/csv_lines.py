"""Parse raw lines of incoming claim CSV files into typed claims, quarantining what fails.

The input has one row per physical line: ``file_name``, ``line_number`` (1 is the header) and
the line's text. The rules, applied with built-in Spark expressions only:

* One leading byte-order mark (U+FEFF) and one trailing CR are removed from every line.
* A file whose line 1 is not exactly the 22 claims column names, comma separated, in schema
  order, is rejected whole, as is a file without a line 1.
* Blank lines are skipped.
* Other lines are split as CSV (comma separator, double-quote quoting, doubled quotes
  inside). A line that is not well-formed CSV, or does not have exactly 22 fields, is rejected.
* Accepted lines are typed: an empty field is NULL; strings are kept exactly (quotes removed,
  spaces kept); dates must be valid ``yyyy-MM-dd``, integers an optional sign and digits,
  amounts an optional '-', digits and at most two decimals within ``decimal(12,2)``. Any
  other value becomes NULL and the row stays.

Each file's header verdict is joined to its lines on ``file_name``; a file is never gathered
into one task, so one very large file is split like any other skewed join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxclaims.schema import CLAIMS_COLUMNS, CLAIMS_SCHEMA, MONEY

HEADER = ",".join(CLAIMS_COLUMNS)

# One CSV field: a quoted value with doubled inner quotes, or an unquoted value that does not
# start with a quote. The quantifiers are possessive: they never give back what they took, so
# a field of any length needs no stack.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
# Matched against the line with a comma put in front, so that every field, even an empty
# first one, is found after its own comma.
_FIELD_PATTERN = f',({_QUOTED}|[^,]*)'
_UNQUOTED = '(?:[^,"][^,]*+)?+'
_LINE_PATTERN = f"^(?:{_QUOTED}|{_UNQUOTED})(?:,(?:{_QUOTED}|{_UNQUOTED}))*+$"

# Why a line was not loaded.
REASON_MISSING_HEADER = "missing_header"
REASON_BAD_HEADER = "bad_header"
REASON_MALFORMED = "malformed_csv"
REASON_FIELD_COUNT = "field_count"

QUARANTINE_COLUMNS = ["file_name", "line_number", "reason", "line"]


def clean_line(col: str | Column = "line") -> Column:
    """The line without one leading U+FEFF and one trailing CR."""
    c = F.col(col) if isinstance(col, str) else col
    no_bom = F.regexp_replace(c, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def _unquote(raw: Column) -> Column:
    """A field of an accepted line without its enclosing double quotes, inner doubled quotes
    made single. On accepted lines a field that starts with a quote is a whole quoted field,
    so plain string functions suffice; no regular expression runs per field."""
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    return F.when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)


def _typed(field: Column, dtype: T.DataType) -> Column:
    """One raw field as its claims type: NULL when empty or unparsable."""
    value = F.when(field != F.lit(""), field)
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.DateType):
        ok = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        return F.when(ok, F.call_function("try_to_date", value, F.lit("yyyy-MM-dd")))
    if isinstance(dtype, T.IntegerType):
        return F.when(value.rlike(r"^[+-]?[0-9]+$"), value.try_cast(T.IntegerType()))
    if isinstance(dtype, T.DecimalType):
        return F.when(value.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?$"), value.try_cast(MONEY))
    raise TypeError(f"no CSV typing rule for {dtype}")


def classify_lines(
    lines: DataFrame, headers: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Each line with its cleaned text, split fields and a status.

    ``status`` is NULL for a line to load, 'header' or 'blank' for lines that are skipped, or
    the reason the line is rejected. ``headers`` holds the line 1 (file_name, line) of each
    file when it is not among ``lines``, as when a file's lines arrive after its header.
    ``keep`` names further columns of ``lines`` to carry along.
    """
    cleaned = lines.select("file_name", "line_number", "line", clean_line().alias("_text"), *keep)
    first = cleaned.where(F.col("line_number") == 1) if headers is None else headers
    headers = first.select(
        F.col("file_name").alias("_hdr_file"), (clean_line() == F.lit(HEADER)).alias("_header_ok")
    )
    joined = cleaned.join(headers, cleaned["file_name"] == headers["_hdr_file"], "left")
    text = F.col("_text")
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_PATTERN), 1)
    status = (
        F.when(F.col("_header_ok").isNull(), F.lit(REASON_MISSING_HEADER))
        .when(~F.col("_header_ok"), F.lit(REASON_BAD_HEADER))
        .when(F.col("line_number") == 1, F.lit("header"))
        .when(text == F.lit(""), F.lit("blank"))
        .when(~text.rlike(_LINE_PATTERN), F.lit(REASON_MALFORMED))
        .when(F.size(fields) != len(CLAIMS_COLUMNS), F.lit(REASON_FIELD_COUNT))
    )
    return joined.select(
        "file_name", "line_number", "line", fields.alias("_fields"), status.alias("status"), *keep
    )


def typed_claims(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The accepted lines of :func:`classify_lines` as typed claims rows."""
    accepted = classified.where(F.col("status").isNull())
    typed = [
        _typed(_unquote(F.col("_fields")[i]), f.dataType).alias(f.name)
        for i, f in enumerate(CLAIMS_SCHEMA.fields)
    ]
    return accepted.select("file_name", "line_number", *keep, *typed)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The rejected lines of :func:`classify_lines`: file, line number, reason and raw text."""
    skipped = F.col("status").isin("header", "blank")
    return classified.where(F.col("status").isNotNull() & ~skipped).select(
        "file_name", "line_number", F.col("status").alias("reason"), "line"
    )


def load_claim_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed claims: file_name, line_number and the 22 claims columns."""
    return typed_claims(classify_lines(lines))
