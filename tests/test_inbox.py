"""Inbox jobs against a plain-Python reading of the same tables (sf0.01):
header check, routing, layouts and typed records."""

import csv
import math
import re

import pandas as pd
import pytest

from churnkit.plans import scoring
from churnkit.spec import DEFAULT_SPEC

WS = " \t\r\n"
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def split(line):
    if line.endswith("\r"):
        line = line[:-1]
    return next(csv.reader([line])) if line else []


def brute_manifest(sf):
    files = pd.read_parquet(f"{sf}/inbox_files.parquet")
    lines = pd.read_parquet(f"{sf}/inbox_lines.parquet").sort_values(["file_name", "line_no"])
    first = lines.groupby("file_name").head(1).set_index("file_name")
    required = [DEFAULT_SPEC.header_name(f) for f in DEFAULT_SPEC.features]
    out = {}
    for name in files.file_name:
        is_csv = name.lower().endswith(".csv")
        if name in first.index:
            names = [n.strip(WS).lower() for n in split(first.loc[name, "line"])]
            missing = [r for r in required if r.lower() not in names]
            fields = len(names)
        else:
            names, missing, fields = None, list(required), None
        out[name] = (is_csv, fields, missing, is_csv and not missing, names)
    return out, lines


@pytest.fixture(scope="module")
def brute(sf01):
    return brute_manifest(sf01)


def test_input_manifest(spark, sf01, brute):
    want, _ = brute
    got = {r["file_name"]: r for r in scoring.input_manifest(spark, sf01).collect()}
    assert set(got) == set(want)
    for name, (is_csv, fields, missing, valid, _) in want.items():
        r = got[name]
        assert (r["is_csv"], r["header_fields"], list(r["missing_columns"]), r["valid"]) == (is_csv, fields, missing, valid)


def _float(v):
    if v is None:
        return None
    if DECIMAL.match(v) or v in ("NaN", "Infinity"):
        x = float(v)
        return x
    return None


def test_typed_scoring_rows(spark, sf01, brute):
    want_manifest, lines = brute
    want = {}
    for name, (_, _, _, valid, names) in want_manifest.items():
        if not valid:
            continue
        rows = lines[lines.file_name == name]
        for line_no, line in zip(rows.line_no.iloc[1:], rows.line.iloc[1:]):
            if not line.strip(WS):
                continue
            fields = split(line)
            rec = {}
            for c in ["customer_id", "churn_label"] + list(DEFAULT_SPEC.features):
                key = DEFAULT_SPEC.header_name(c).lower()
                v = fields[names.index(key)] if key in names and names.index(key) < len(fields) else None
                v = v.strip(WS) if v is not None else None
                rec[c] = v if v else None
            rec["tenure_months"] = int(rec["tenure_months"]) if rec["tenure_months"] and re.match(r"^[+-]?[0-9]+$", rec["tenure_months"]) and abs(int(rec["tenure_months"])) < 2**31 else None
            want[(name, int(line_no))] = rec
    got = {(r["file_name"], r["line_no"]): r for r in scoring.typed_scoring_rows(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, rec in want.items():
        g = got[k]
        for c in ["customer_id", "churn_label", "tenure_months"] + list(DEFAULT_SPEC.categorical):
            assert g[c] == rec[c], (k, c)
        for c in ("monthly_charges", "total_charges"):
            w = _float(rec[c])
            if w is None:
                assert g[c] is None, (k, c)
            elif math.isnan(w):
                assert math.isnan(g[c])
            else:
                assert g[c] == pytest.approx(w, rel=1e-6) or (math.isinf(w) and g[c] == w), (k, c)


def test_header_layouts(spark, sf01, brute):
    want_manifest, lines = brute
    counts = lines.groupby("file_name").size()
    want = {}
    for name, (_, _, _, valid, names) in want_manifest.items():
        if valid:
            layout = ",".join(names)
            f, n, lab, key = want.get(layout, (0, 0, "churn label" in names, "customerid" in names))
            want[layout] = (f + 1, n + int(counts[name]) - 1, lab, key)
    got = {r["layout"]: (r["files"], r["lines"], r["has_label"], r["has_key"]) for r in scoring.header_layouts(spark, sf01).collect()}
    assert got == want


def test_read_stored_inbox_files(spark, tmp_path):
    from churnkit.sources import inbox

    # Made-up inbox files, one large enough to be read in several splits.
    folder = tmp_path / "inbox"
    folder.mkdir()
    big = ["CustomerID,Gender"] + [f"AC{i:010d},{'Male' if i % 2 else 'Female'}" for i in range(60000)]
    (folder / "big.csv").write_text("\n".join(big) + "\n")
    (folder / "small.csv").write_text("CustomerID,Gender\nAC1,Male\n")
    (folder / "empty.csv").write_text("")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        lines = inbox.read_inbox_lines(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {}
    for r in lines:
        got.setdefault(r["file_name"].rsplit("/", 1)[-1], {})[r["line_no"]] = r["line"]
    assert got["big.csv"] == dict(enumerate(big))
    assert got["small.csv"] == {0: "CustomerID,Gender", 1: "AC1,Male"}
    assert "empty.csv" not in got
