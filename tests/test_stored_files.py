"""Whole CSV files whose quoted fields span lines and file splits."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from churnkit.plans.stored_files import score_stored_files
from churnkit.sources import csvrecords
from churnkit.spec import DEFAULT_SPEC

HEADER = ["CustomerID", "Notes", *[DEFAULT_SPEC.header_name(f) for f in DEFAULT_SPEC.features]]


def plain_records(content: str) -> list[list[str]]:
    rows = csv.reader(io.StringIO(content.removeprefix("﻿"), newline=""))
    return [r for r in rows if r and (len(r) > 1 or r[0].strip())]


def made_up_file(seed: int, end: str) -> str:
    """Records with notes that hold line breaks, quotes and header-like text."""
    draw = random.Random(seed)
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=end, quoting=draw.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(HEADER)
    for i in range(300):
        note = "".join(draw.choice(['"', "\n", "\r", "\r\n\n", ",", "a", " b", ",".join(HEADER), "é"]) for _ in range(draw.randint(0, 12)))
        writer.writerow([f"C{i}", note, *"x" * 19])
        if i % 50 == 0:
            out.write(end)
    return "﻿" * (seed % 2) + out.getvalue()


@pytest.mark.parametrize("split", ["128m", "1k"])
def test_records_equal_a_plain_reader(spark, tmp_path, split):
    files = {f"{i}/x y/book.csv": made_up_file(i, end) for i, end in enumerate(["\n", "\r\n", "\n"])}
    files |= {"3/empty.csv": "", "4/open.csv": 'a,b\n1,2\n3,"never closed\n5,6', "5/no end.csv": 'a\n"b\n"'}
    csvrecords.store_files(spark.createDataFrame(list(files.items()), "file_name string, content string"), str(tmp_path / "s"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        lines = csvrecords.read_lines(spark, str(tmp_path / "s"))
        if split == "1k":
            assert lines.select("block").distinct().count() > 20
        got = {(r["file_name"], r["line_no"]): r["line"] for r in csvrecords.split_records(lines).collect()}
        assert [r[0] for r in csvrecords.unclosed_files(lines).collect()] == ["4/open.csv"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    open_records = {k: got.pop(k) for k in list(got) if k[0] == "4/open.csv"}
    assert open_records == {("4/open.csv", 0): "a,b", ("4/open.csv", 1): "1,2"}
    del files["4/open.csv"]
    expected = {(name, i): row for name, text in files.items() for i, row in enumerate(plain_records(text))}
    assert {k: plain_records(v)[0] for k, v in got.items()} == expected


def test_files_are_scored_once(spark, sf001):
    scored = score_stored_files(spark, sf001)
    rows = {(r["object_id"], r["record_no"]): r for r in scored.collect()}
    table = spark.read.parquet(f"{sf001}/stored_files.parquet").collect()
    expected = {}
    for r in table:
        if r["content"].count('"') % 2 or not r["file_name"].lower().endswith(".csv"):
            continue
        header, *records = plain_records(r["content"]) or [[]]
        names = [h.strip().lower() for h in header]
        if all(DEFAULT_SPEC.header_name(f).lower() in names for f in DEFAULT_SPEC.features):
            at = names.index("customerid")
            expected |= {(r["object_id"], i): v[at].strip() or None for i, v in enumerate(records, 1)}
    assert {k: r["customer_id"] for k, r in rows.items()} == expected
    assert all((r["reason"] is None) == (r["probability"] is not None) for r in rows.values())
    assert all(r["predicted_label"] == (None if r["reason"] else "Yes" if r["probability"] > 0.5 else "No") for r in rows.values())
    again = score_stored_files(spark, sf001)
    assert again.count() == len(rows) and again.select(F.count_distinct("file_name")).first() == scored.select(F.count_distinct("file_name")).first()
