"""CSV round trips, CSV exports kept line by line, and named tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kirana.operators.cleaning import clean_catalog
from kirana.plans import catalog, exports
from kirana.sources.csv import bad_csv_records, csv_record_report, read_csv, read_csv_with_schema, write_csv
from kirana.sources.exports import parse_export
from kirana.sources.tables import catalog_listings
from kirana.sources.warehouse import check_load, replace_table

TRICKY = [
    (1, 'x "y", é', "  lead and trail  ", "two\nlines", 1.5, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
    (2, "", None, '"₹1,499.00"', None, None),
    (3, "NA", "null", "✓ | pipe", -0.1, dt.datetime(2024, 12, 31, 23, 59, 59)),
]
SCHEMA = "id bigint, a string, b string, c string, d double, t timestamp"


def test_csv_round_trip_is_exact(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "out")
    df = spark.createDataFrame(TRICKY, SCHEMA).repartition(2)
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv_with_schema(spark, path, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_cleaned_catalog_export_reads_back_unchanged(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    want = sorted(map(repr, clean_catalog(catalog_listings(spark, sf0001)).collect()))
    back = catalog.cleaned_catalog_export(spark, sf0001, os.path.join(folder, "cleaned")).collect()
    assert sorted(map(repr, back)) == want
    again = catalog.cleaned_catalog_export(spark, sf0001, os.path.join(folder, "cleaned")).collect()
    assert sorted(map(repr, again)) == want


def test_read_csv_infers_types_and_missing_tokens(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "w", encoding="latin-1") as fh:
        fh.write('n,x,d,s\n1,NA,2016-03-05,"x ""y"", é"\n-2,5 ,2016-03-06,plain\n')
    df = read_csv(spark, folder, encoding="latin-1")
    assert df.dtypes == [("n", "bigint"), ("x", "double"), ("d", "string"), ("s", "string")]
    assert [tuple(r) for r in df.orderBy("n").collect()] == [(-2, 5.0, "2016-03-06", "plain"), (1, None, "2016-03-05", 'x "y", é')]


def _export_rows(files: dict[str, str], encoding: str):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, encoding, line.encode("utf-8" if encoding == "utf-8" else "latin-1")))
    return rows


def test_export_records_spanning_lines_and_bad_field_counts(spark):
    # Invented export files: a quoted field with a line break, doubled quotes,
    # missing-value tokens, and one record with a field too many.
    files = {
        "catalog_export_1.csv": 'id,title,price\n1,"Lamp, ""big""\nsecond line",""" ₹1,499.00"""\n2,NA,3\n3,x,y,z',
        "catalog_export_2.csv": "id,title,price\n4,,5.5 \n-5,N/A,null",
    }
    df = spark.createDataFrame(_export_rows(files, "utf-8"), "export_id string, line_no bigint, encoding string, raw binary")
    parsed = parse_export(df, "utf-8")
    got = sorted(tuple(r) for r in parsed.records.collect())
    assert parsed.records.dtypes == [("id", "bigint"), ("title", "string"), ("price", "string")]
    assert got == [(-5, None, None), (1, 'Lamp, "big"\nsecond line', '" ₹1,499.00"'), (2, None, "3"), (4, None, "5.5 ")]
    assert parsed.rejected.count() == 1


def test_export_ingest_matches_python_csv(spark, sf001):
    got = exports.catalog_export_ingest(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/export_lines.parquet").where(F.col("encoding") == "utf-8").collect()
    files: dict[str, list] = {}
    for r in sorted(raw, key=lambda r: (r["export_id"], r["line_no"])):
        files.setdefault(r["export_id"], []).append(bytes(r["raw"]).decode("utf-8"))
    types = [t for _, t in got.dtypes]
    want = []
    for lines in files.values():
        records = list(csv.reader(io.StringIO("\n".join(lines))))
        for rec in records[1:]:
            vals = [None if v in ("", "NA", "N/A", "null") else v for v in rec]
            want.append(
                tuple(
                    None if v is None else int(v) if t == "bigint" else float(v) if t == "double" else v
                    for v, t in zip(vals, types)
                )
            )
    assert sorted(repr(tuple(r)) for r in got.collect()) == sorted(map(repr, want))


def test_replace_table_twice_and_check(spark, tiny_store):
    first = replace_table(tiny_store, "load_probe")
    check_load(tiny_store, first)
    second = replace_table(tiny_store.limit(3).drop("profit"), "load_probe")
    assert second.count() == 3 and "profit" not in second.columns
    with pytest.raises(ValueError):
        check_load(tiny_store, second)


def _python_csv_records(spark, folder: str, encoding: str, types: list[str]) -> list[tuple]:
    """Brute force: decode every file, parse it with Python's csv module and
    convert fields with the documented rules."""
    raw = spark.read.parquet(f"{folder}/export_lines.parquet").where(F.col("encoding") == encoding).collect()
    files: dict[str, list] = {}
    for r in sorted(raw, key=lambda r: (r["export_id"], r["line_no"])):
        files.setdefault(r["export_id"], []).append(bytes(r["raw"]).decode("utf-8" if encoding == "utf-8" else "latin-1"))
    out = []
    for lines in files.values():
        records = list(csv.reader(io.StringIO("\n".join(lines))))
        for rec in records[1:]:
            if len(rec) != len(types):
                continue
            vals = [None if v in ("", "NA", "N/A", "null") else v for v in rec]
            out.append(
                tuple(
                    None if v is None else int(v) if t == "bigint" else float(v.strip()) if t == "double" else v
                    for v, t in zip(vals, types)
                )
            )
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_store_export_ingest_matches_python_csv(spark, sf001, folder_name):
    folder = os.path.join(os.path.dirname(sf001), folder_name)
    got = exports.store_export_ingest(spark, folder)
    types = [t for _, t in got.dtypes]
    assert got.columns[:3] == ["Row ID", "Order ID", "Order Date"]
    assert dict(got.dtypes)["Sales"] == "double" and dict(got.dtypes)["Order Date"] == "string"
    want = _python_csv_records(spark, folder, "latin-1", types)
    assert sorted(repr(tuple(r)) for r in got.collect()) == sorted(map(repr, want))


@pytest.mark.parametrize("block", [1, 2, 3, 5, 4096])
def test_export_records_across_blocks(spark, monkeypatch, block):
    # Invented file whose quoted fields hold several line breaks, so records
    # and open quotes cross block boundaries for small blocks.
    from kirana.sources import exports as export_module

    monkeypatch.setattr(export_module, "LINE_BLOCK", block)
    text = 'id,note\n1,"a\nb\nc"\n2,plain\n3,"x ""q""\n\ny"\n4,"one"\n5,"p\nq"'
    df = spark.createDataFrame(_export_rows({"f.csv": text}, "utf-8"), "export_id string, line_no bigint, encoding string, raw binary")
    parsed = parse_export(df, "utf-8")
    got = sorted(tuple(r) for r in parsed.records.collect())
    assert got == [(1, "a\nb\nc"), (2, "plain"), (3, 'x "q"\n\ny'), (4, "one"), (5, "p\nq")]
    assert parsed.rejected.count() == 0


def test_export_records_of_every_kind(spark, monkeypatch):
    # Invented files with stray quotes, wrong field counts, a quote that never closes and a very long record.
    from kirana.sources import exports as export_module

    monkeypatch.setattr(export_module, "LINE_BLOCK", 500)
    long_note = "\n".join("x" for _ in range(12_000))
    files = {
        "stray.csv": 'id,note\n1,5" pipe\n\n2,b\n3\n4,d,EXTRA\n5,"a ""q"", b"',
        "open.csv": 'id,note\n6,f\n7,"never\n8,h\n9,i',
        "long.csv": f'id,note\n10,"{long_note}"\n11,k',
    }
    df = spark.createDataFrame(_export_rows(files, "utf-8"), "export_id string, line_no bigint, encoding string, raw binary")
    parsed = parse_export(df, "utf-8")
    assert sorted(tuple(r) for r in parsed.records.collect()) == [
        (1, '5" pipe'), (2, "b"), (5, 'a "q", b'), (6, "f"), (10, long_note), (11, "k"),
    ]
    assert sorted(tuple(r) for r in parsed.rejected.collect()) == [
        ("open.csv", 3, "quote never closes", '7,"never'),
        ("stray.csv", 5, "1 fields instead of 2", "3"),
        ("stray.csv", 6, "3 fields instead of 2", "4,d,EXTRA"),
    ]
    counts, _ = export_module.audit_records(export_module.decoded_lines(df, "utf-8"))
    assert sorted(tuple(r) for r in counts.collect()) == [
        ("long.csv", 12_002, 2, 2, 0, 0, 0, 1),
        ("open.csv", 5, 2, 1, 0, 0, 1, 1),
        ("stray.csv", 7, 5, 3, 1, 1, 0, 0),
    ]


def test_records_with_a_wrong_field_count_are_left_out_and_reported(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Invented files: one record is short, one is long, one has a comma inside quotes.
    for name, text in (("a.csv", 'x,y,z\n1,2,3\n4,5\n6,"7,7",8\n'), ("b.csv", "x,y,z\n1,2,3,4\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(text)
    for multiline in (False, True):
        df = read_csv(spark, folder, multiline=multiline)
        assert sorted(tuple(r) for r in df.collect()) == [(1, "2", 3), (6, "7,7", 8)]
        assert sorted(r.z for r in df.select("z").collect()) == [3, 8]
        assert df.count() == 2
        report = csv_record_report(spark, folder, multiline=multiline).collect()
        assert {(os.path.basename(r.file), r.read, r.left_out) for r in report} == {("a.csv", 2, 1), ("b.csv", 0, 1)}
        assert sorted(r.record.strip() for r in bad_csv_records(spark, folder, multiline=multiline).collect()) == ["1,2,3,4", "4,5"]
