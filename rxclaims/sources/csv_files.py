"""Claims as CSV files: write with a header, read back with the declared schema.

The CSV layout is the exchange format of the claims book: a header line with the 22 column
names, ``yyyy-MM-dd`` dates, plain amounts with two decimals, an empty field for a missing or
empty value, and double quotes only around a value holding a comma, a double quote, CR or LF
(inner quotes doubled). Leading zeros of codes and leading or trailing spaces are kept.

Writing runs in parallel, one file per task, each with its own header. Reading never infers
the schema; it checks every file's header against the declared column names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxclaims.schema import CLAIMS_COLUMNS, CLAIMS_SCHEMA

DATE_FORMAT = "yyyy-MM-dd"
# Keeps a file, which one task reads, at a few hundred megabytes.
ROWS_PER_FILE = 1_000_000

# Writer and reader options that give the layout above. The comment character is disabled
# so that a value starting with '#' is not quoted.
WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "lineSep": "\n",
    "comment": "\u0000",
}
READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
}


def write_claims_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write a claims table as a folder of CSV files, each starting with the header line and
    holding at most ``rows_per_file`` claims."""
    options = WRITE_OPTIONS | {"maxRecordsPerFile": str(rows_per_file)}
    df.select(*CLAIMS_COLUMNS).write.mode(mode).options(**options).csv(path)


def read_claims_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read claim CSV files with the declared schema; headers must name the 22 columns.

    With ``multi_line``, values may hold line breaks and each file is read by one task. Without
    it, large files are split among tasks.
    Empty fields become NULL; an unparsable date or amount becomes NULL and the row stays.
    """
    return spark.read.schema(CLAIMS_SCHEMA).options(**READ_OPTIONS | {"multiLine": str(multi_line).lower()}).csv(path)


def csv_field(col: str, dtype: T.DataType) -> Column:
    """The text of one field as the writer lays it out."""
    c = F.col(col)
    if isinstance(dtype, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(c.rlike('[,"\r\n]'), quoted).otherwise(c)
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, DATE_FORMAT)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def claims_csv_lines(df: DataFrame) -> DataFrame:
    """One row per claim: the CSV data line written for it, without the line terminator."""
    fields = [csv_field(f.name, f.dataType) for f in CLAIMS_SCHEMA.fields]
    return df.select(F.concat_ws(",", *fields).alias("line"))


def header_line() -> str:
    """The header line of a claims CSV file."""
    return ",".join(CLAIMS_COLUMNS)
