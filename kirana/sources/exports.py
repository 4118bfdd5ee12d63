"""CSV export files stored line by line.

Export files arrive as a table with one row per text line: ``export_id``
(the file), ``line_no`` (1-based), ``encoding`` and the line's ``raw`` bytes.
The first record of a file is its header. A quoted field may hold line breaks,
so a record can span any number of stored lines. Only a quote at the start of a
field opens quoting; any other quote is plain text.

Whether a line starts inside a quoted field depends on all lines before it.
Each line either leaves that state as it is, flips it, or sets it whatever it
was, so blocks of lines are summed up on their own and then combined
(:func:`records`): one huge file is spread over many tasks.
"""

from __future__ import annotations

import csv
import io
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import materialize
from kirana.sources.csv import apply_types, infer_types, null_tokens_to_null, spark_charset

#: A complete field and the comma after it: quoted (doubled quotes inside), bare or empty.
#: Possessive quantifiers keep long fields from exhausting the regex stack.
FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,'

#: A line, read from the start of a field, that ends inside a quoted field.
ENDS_QUOTED = rf'^(?:{FIELD})*+"(?:[^"]++|"")*+\z'

#: Lines per block: a file of any length is split into blocks of this many lines.
LINE_BLOCK = 4096


@dataclass
class ParsedExport:
    """Typed records of the export files, and the records set aside."""

    records: DataFrame
    rejected: DataFrame


def decoded_lines(export_lines: DataFrame, encoding: str) -> DataFrame:
    """Lines of the files with ``encoding``, decoded to text."""
    chosen = export_lines.where(F.col("encoding") == encoding)
    return chosen.select("export_id", "line_no", F.decode("raw", spark_charset(encoding)).alias("text"))


def _quoted_before(df: DataFrame, before: Window) -> DataFrame:
    """Add what the rows before each one do to the state (1: inside quotes): ``_odd`` flips,
    counted from the start or from ``_known``, the last state that was set (NULL: none)."""
    df = df.withColumn("_odd", F.coalesce(F.sum("flips").over(before), F.lit(0)) % 2)
    df = df.withColumn("_set", (F.col("sets") + F.col("_odd")) % 2)
    return df.withColumn("_known", F.last("_set", ignorenulls=True).over(before))


def _state(entry: Column) -> Column:
    return (F.coalesce("_known", entry) + F.col("_odd")) % 2


def records(lines: DataFrame) -> DataFrame:
    """Each file's CSV records: export_id, first_line, line_count, unclosed, text.

    A record whose quote never closes runs to the end of its file; it is
    ``unclosed`` and has the text of its first line only.
    """
    text = F.coalesce("text", F.lit(""))
    opens = text.rlike(ENDS_QUOTED)
    stays = F.concat(F.lit('"'), text).rlike(ENDS_QUOTED)
    staged = lines.select(
        "export_id", "line_no", text.alias("text"), opens.cast("int").alias("_opens"), stays.cast("int").alias("_stays"),
        F.floor(F.col("line_no") / LINE_BLOCK).alias("block"),
    ).withColumns({
        "sets": F.when(F.col("_opens") == F.col("_stays"), F.col("_opens")),
        "flips": F.when(F.col("_opens") > F.col("_stays"), 1).otherwise(0),
    })
    in_block = Window.partitionBy("export_id", "block").orderBy("line_no")
    staged = _quoted_before(staged, in_block.rowsBetween(Window.unboundedPreceding, -1))
    for entry in (0, 1):
        starts = F.when(_state(F.lit(entry)) == 0, F.col("line_no"))
        staged = staged.withColumn(f"start{entry}", F.max(starts).over(in_block))

    odd = F.sum("flips") % 2
    known = F.max_by("_set", F.when(F.col("sets").isNotNull(), F.col("line_no")))
    blocks = staged.groupBy("export_id", "block").agg(
        ((known + odd) % 2).alias("sets"),
        F.when(known.isNull(), odd).otherwise(0).alias("flips"),
        F.max("start0").alias("last0"),
        F.max("start1").alias("last1"),
    )
    file = Window.partitionBy("export_id").orderBy("block")
    before = file.rowsBetween(Window.unboundedPreceding, -1)
    whole = file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = _quoted_before(blocks, before).withColumn("entry", _state(F.lit(0)))
    blocks = blocks.withColumn("last", F.when(F.col("entry") == 0, F.col("last0")).otherwise(F.col("last1")))
    ends = F.coalesce("sets", (F.col("entry") + F.col("flips")) % 2)
    blocks = blocks.withColumn("ends", ends).select(
        "export_id",
        "block",
        "entry",
        F.max("last").over(before).alias("carried"),
        F.when(F.last("ends").over(whole) == 1, F.max("last").over(whole)).alias("unclosed_line"),
    )

    own = F.when(F.col("entry") == 0, F.col("start0")).otherwise(F.col("start1"))
    placed = staged.join(blocks, ["export_id", "block"]).withColumn("first_line", F.coalesce(own, "carried"))
    unclosed = F.coalesce(F.col("first_line") == F.col("unclosed_line"), F.lit(False))
    part = F.when(~unclosed | (F.col("line_no") == F.col("first_line")), F.struct("line_no", "text"))
    return (
        placed.groupBy("export_id", "first_line")
        .agg(F.count("*").alias("line_count"), F.bool_or(unclosed).alias("unclosed"), F.sort_array(F.collect_list(part)).alias("parts"))
        .withColumn("text", F.array_join("parts.text", "\n"))
        .drop("parts")
    )


def judged_records(lines: DataFrame) -> DataFrame:
    """The records with ``kind``: header, good, short or long (fewer or more fields than
    the header), unclosed, or blank (an empty line, which is no record)."""
    blank = (F.col("text") == "") & (F.col("line_count") == 1)
    counted = materialize(
        records(lines).withColumns({"blank": blank, "fields": F.regexp_count(F.concat("text", F.lit(",")), F.lit(FIELD))})
    )
    headers = counted.where(~F.col("blank")).groupBy("export_id").agg(
        F.min("first_line").alias("header_line"), F.min_by("fields", "first_line").alias("header_fields")
    )
    kind = (
        F.when(F.col("blank"), "blank")
        .when(F.col("first_line") == F.col("header_line"), "header")
        .when(F.col("unclosed"), "unclosed")
        .when(F.col("fields") < F.col("header_fields"), "short")
        .when(F.col("fields") > F.col("header_fields"), "long")
        .otherwise("good")
    )
    return counted.join(headers, "export_id", "left").withColumn("kind", kind).drop("blank", "header_line")


def rejected_records(judged: DataFrame) -> DataFrame:
    """export_id, first_line, reason and text of the records that are not good."""
    reason = F.when(F.col("kind") == "unclosed", "quote never closes").otherwise(
        F.format_string("%d fields instead of %d", "fields", "header_fields")
    )
    return judged.where(F.col("kind").isin("short", "long", "unclosed")).select(
        "export_id", "first_line", reason.alias("reason"), "text"
    )


def parse_export(export_lines: DataFrame, encoding: str) -> ParsedExport:
    """Typed records of every file with ``encoding``, and those set aside.

    Columns take the header names; all files must share one header.
    """
    judged = judged_records(decoded_lines(export_lines, encoding))
    headers = judged.where("kind = 'header'").select("text").distinct().limit(2).collect()
    if len(headers) != 1:
        raise ValueError(f"export files with encoding {encoding!r} have {'different' if headers else 'no'} headers")
    names = next(csv.reader(io.StringIO(headers[0]["text"], newline="")))
    schema = ", ".join(f"_{i} string" for i in range(len(names)))
    fields = F.from_csv("text", schema, {"quote": '"', "escape": '"'})
    values = judged.where("kind = 'good'").select(fields.alias("f")).select(
        *[null_tokens_to_null(F.col(f"f._{i}")).alias(name) for i, name in enumerate(names)]
    )
    return ParsedExport(apply_types(values, infer_types(values)), rejected_records(judged))


def audit_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per file, its lines and its records of each kind; and the records that are not good."""
    judged = judged_records(lines)
    record = ~F.col("kind").isin("blank", "header")
    counts = judged.groupBy("export_id").agg(
        F.sum("line_count").alias("text_lines"),
        F.count_if(record).alias("records"),
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}_records") for kind in ("good", "short", "long", "unclosed")],
        F.count_if(record & (F.col("line_count") > 1)).alias("multi_line_records"),
    )
    return counts, rejected_records(judged).drop("text")
