"""Raw JSON documents against their parsed fields."""

import json
import re
from datetime import datetime, timedelta, timezone

from churnkit.plans import preparation
from churnkit.sources.collection import COLLECTION_SCHEMA
from churnkit.sources.documents import field_name, parse_documents

# Made-up documents, each with one or two fields that the test looks at.
ID = '"_id": {"$oid": "a1"}'
CASES = {
    f'{{{ID}, "Tenure Months": {{"$numberInt": "7"}}, "Total Charges": 12.50}}': {"tenure_months": 7, "total_charges": "12.50"},
    f'{{"Tenure Months": " 7 ", {ID}, "Total Charges": {{"$numberDouble": "1e3"}}}}': {"tenure_months": 7, "total_charges": "1e3"},
    f'{{{ID}, "Monthly Charges": {{"$numberDouble": "NaN"}}, "Tenure Months": 7.5}}': {"monthly_charges": "NaN", "tenure_months": None},
    f'{{{ID}, "Monthly Charges": "5", "City": " \\u00c9vora\\n", "State": "  "}}': {"monthly_charges": 5.0, "city": "Évora", "state": None},
    f'{{{ID}, "Written At": {{"$date": {{"$numberLong": "1767225600123"}}}}}}': {"written_at": datetime(2026, 1, 1, 0, 0, 0, 123000)},
    f'{{{ID}, "Written At": {{"$date": "2026-01-01T02:00:00.5+02:00"}}}}': {"written_at": datetime(2026, 1, 1, 0, 0, 0, 500000)},
    f'{{{ID}, "Written At": "2026-01-01T02:00:00"}}': {"written_at": datetime(2026, 1, 1, 2)},
    f'{{{ID}, "city": "x", "City": {{"$oid": "a", "more": 1}}, "State": ["x"], "Country": true}}': {"city": None, "state": None, "country": None},
    f'{{{ID}, "City": "{{\\"$oid\\": \\"a\\"}}", "Zip Code": 99999999999999999999}}': {"city": '{"$oid": "a"}', "zip_code": None},
    '{"_id": 17, "City": "\\ud800x"}': {"_id": "17", "city": "?x"},
    f"{{{ID}}} {{}}": None, f"[{{{ID}}}]": None, f'{{{ID}, "City": "cut': None, "": None, "null": None,
    '{"City": "x"}': None, '{"_id": null}': None, '{"_id": " "}': None, f'{{{ID}, "CLTV": NaN}}': None, "[" * 100_000: None,
}


def test_values_by_hand(spark):
    table = spark.createDataFrame([*enumerate(CASES), (99, None)], "export_id long, document string").repartition(3)
    got = {r["export_id"]: r for r in parse_documents(table).collect()}
    assert len(got) == len(CASES) + 1 and got[99]["_id"] is None
    for i, expected in enumerate(CASES.values()):
        if expected is None:
            assert got[i]["_id"] is None, got[i]
        else:
            assert {c: "NaN" if got[i][c] != got[i][c] else got[i][c] for c in expected} == expected
            assert got[i]["_id"]
    assert parse_documents(table.limit(0)).count() == 0


def plain_value(value):
    while isinstance(value, dict) and len(value) == 1 and next(iter(value)).startswith("$"):
        value = next(iter(value.values()))
    return value


def test_whole_table_is_parsed_or_set_aside(spark, sf01):
    table = {r["export_id"]: r["document"] for r in spark.read.parquet(f"{sf01}/collection_export.parquet").collect()}
    good = {r["export_id"]: r for r in preparation.ingest_json_documents(spark, sf01).collect()}
    broken = {r["export_id"]: r["document"] for r in preparation.broken_documents(spark, sf01).collect()}
    assert broken and not good.keys() & broken.keys()
    assert {i: table[i] for i in broken} == broken and len(good) + len(broken) == len(table)
    for i, row in good.items():
        document = json.loads(table[i], parse_float=str, parse_int=str)
        for field in COLLECTION_SCHEMA.fields:
            value, kind = plain_value(document.get(field_name(field.name))), field.dataType.typeName()
            if isinstance(value, str):
                value = value.strip() or None
            if value is not None and kind == "timestamp":
                start = datetime(1970, 1, 1)
                value = start + timedelta(milliseconds=int(value)) if re.fullmatch("[0-9]+", value) else datetime.fromisoformat(value).astimezone(timezone.utc).replace(tzinfo=None)
            elif value is not None and kind != "string":
                value = {"long": int, "double": float}[kind](value)
            assert row[field.name] == value or value != value, (i, field.name)


def test_a_training_run_starts_from_documents(spark, sf01):
    run = preparation.documents_run(spark, sf01)
    customers = {r["customer_id"] for r in preparation.ingest_json_documents(spark, sf01).collect()}
    prepared = {r["customer_id"] for r in run.prepared().collect()}
    assert prepared and prepared <= customers
    assert run.test_scores().count() > 0
