"""CSV files: writing folders that read back unchanged, and reading CSV
text into typed tables.

Spark's CSV defaults lose data silently: the default escape character is a
backslash (so doubled quotes shift columns), the writer trims leading and
trailing spaces, and quoted line breaks need ``multiLine``. The options
below are the ones that make a write/read round trip exact.

Missing-value tokens and type inference: empty, ``NA``, ``N/A`` and
``null`` fields are missing; a column is
``bigint`` when every present value is an optionally signed run of digits,
``double`` when every present value is a decimal number (surrounding spaces
allowed) or there is none, and text otherwise, so dates stay text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kirana.functions.prices import DECIMAL_NUMBER

#: Field values read as missing.
NULL_TOKENS = ("", "NA", "N/A", "null")

#: An optionally signed run of digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

#: Timestamps are written with microseconds so that they read back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

#: Charset names as Spark expects them, keyed by the names files declare.
CHARSETS = {"utf-8": "UTF-8", "utf8": "UTF-8", "latin-1": "ISO-8859-1", "latin1": "ISO-8859-1"}


def spark_charset(encoding: str) -> str:
    """The Spark charset name for an encoding label such as ``latin-1``."""
    return CHARSETS.get(encoding.lower(), encoding)


def _round_trip_options() -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
    }


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier output.

    Text keeps its quotes, commas, line breaks and surrounding spaces; NULL
    is written as an empty field and empty text as ``""``. One file is
    written per partition; nothing is funnelled through one task.
    """
    df.write.mode("overwrite").options(**_round_trip_options()).csv(path)


#: Read-side ``nullValue``: a character that never occurs in text. The
#: parser reports an unquoted empty field as this value (so it reads as
#: NULL), while a quoted empty field stays empty text.
NO_TEXT = "\u0000"


def read_csv_with_schema(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with ``schema``:
    empty unquoted fields are NULL, ``""`` is empty text."""
    return (
        spark.read.schema(schema)
        .options(**_round_trip_options(), multiLine="true", nullValue=NO_TEXT, emptyValue="")
        .csv(path)
    )


def null_tokens_to_null(value: Column) -> Column:
    """NULL for the missing-value tokens, the text unchanged otherwise."""
    return F.when(~value.isin(*NULL_TOKENS), value)


def infer_types(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, str]:
    """Type of each text column by the inference rules above, from one
    aggregate over the whole table (the only result brought to the driver
    is one boolean pair per column)."""
    columns = list(df.columns if columns is None else columns)
    if not columns:
        return {}
    checks = []
    for c in columns:
        v = F.col(f"`{c}`")
        is_int = v.rlike(INTEGER_TEXT) & v.try_cast("long").isNotNull()
        is_dec = F.trim(v).rlike(DECIMAL_NUMBER)
        # A column without any value counts as decimal.
        checks.append(F.coalesce(F.bool_and(F.when(v.isNotNull(), is_int)), F.lit(False)).alias(f"i{len(checks)}"))
        checks.append(F.coalesce(F.bool_and(v.isNull() | is_dec), F.lit(True)).alias(f"d{len(checks) - 1}"))
    row = df.agg(*checks).first()
    types = {}
    for i, c in enumerate(columns):
        if row[2 * i]:
            types[c] = "bigint"
        elif row[2 * i + 1]:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to the inferred types (decimal text is trimmed)."""
    out = []
    for c in df.columns:
        v = F.col(f"`{c}`")
        t = types.get(c, "string")
        if t == "bigint":
            out.append(v.cast("long").alias(c))
        elif t == "double":
            out.append(F.trim(v).cast("double").alias(c))
        else:
            out.append(v.alias(c))
    return df.select(*out)


#: Text of a record whose number of fields differs from the header's.
BAD_RECORD = "_bad_record"


def _read_records(spark: SparkSession, path: str, encoding: str, multiline: bool) -> DataFrame:
    """Every record as text fields, with BAD_RECORD set where their number is wrong."""
    reader = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", spark_charset(encoding))
        .option("multiLine", "true" if multiline else "false")
        .option("inferSchema", "false")
        .option("nullValue", NO_TEXT)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", BAD_RECORD)
        # Fields can only be counted if all of them are parsed.
        .option("columnPruning", "false")
    )
    header = reader.csv(path).schema
    records = reader.schema(StructType([*header.fields, StructField(BAD_RECORD, StringType())])).csv(path)
    # Always true. Spark refuses queries that need BAD_RECORD alone, such as a count, so each one needs a field too.
    return records.where(F.coalesce(F.length(records[0]) >= 0, F.lit(True)))


def read_csv(spark: SparkSession, path: str, encoding: str = "utf-8", multiline: bool = False) -> DataFrame:
    """Read CSV files with a header into a typed table.

    Every field is read as text, missing-value tokens become NULL, and the
    column types are inferred over all files. ``multiline=True`` is needed
    when quoted fields hold line breaks; it makes each file one task.

    Records with more or fewer fields than the header are left out, not cut or
    padded; :func:`csv_record_report` counts them and :func:`bad_csv_records`
    returns them.
    """
    records = _read_records(spark, path, encoding, multiline)
    good = records.where(F.col(BAD_RECORD).isNull()).drop(BAD_RECORD)
    cleaned = good.select(*[null_tokens_to_null(F.col(f"`{c}`")).alias(c) for c in good.columns])
    return apply_types(cleaned, infer_types(cleaned))


def bad_csv_records(spark: SparkSession, path: str, encoding: str = "utf-8", multiline: bool = False) -> DataFrame:
    """``file`` and ``record`` (its text) of each record that :func:`read_csv` leaves out."""
    records = _read_records(spark, path, encoding, multiline).withColumn("file", F.input_file_name())
    return records.where(F.col(BAD_RECORD).isNotNull()).select("file", F.col(BAD_RECORD).alias("record"))


def csv_record_report(spark: SparkSession, path: str, encoding: str = "utf-8", multiline: bool = False) -> DataFrame:
    """How many records of each ``file`` :func:`read_csv` reads and leaves out."""
    records = _read_records(spark, path, encoding, multiline).withColumn("file", F.input_file_name())
    return records.groupBy("file").agg(
        F.count_if(F.col(BAD_RECORD).isNull()).alias("read"), F.count(BAD_RECORD).alias("left_out")
    )
