"""The customer collection as raw JSON documents of a document store.

Exports of document stores wrap values in objects that name their type, such as
``{"$numberLong": "5"}``, and write the same number now plain, now wrapped, now
as text. Each document is read into texts by field; Spark then types these.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType, TimestampType

from churnkit.functions.text import WHOLE_NUMBER_PATTERN, clean_string, is_decimal_text
from churnkit.sources.collection import COLLECTION_SCHEMA
from churnkit.spec import HEADER_NAMES

WRAPPERS = ("$oid", "$numberInt", "$numberLong", "$numberDouble", "$date")
# Names that are not the column's words with capitals.
FIELD_NAMES = {"_id": "_id", "lat_long": "Lat Long", "cltv": "CLTV", **HEADER_NAMES}


def field_name(column: str) -> str:
    """Name of a column's field in the documents."""
    return FIELD_NAMES.get(column, column.replace("_", " ").title())


class _Number(str):
    """A number as the document writes it."""


def _unknown_constant(name: str):
    raise ValueError(f"{name} is no JSON value")


_decoder = json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_unknown_constant)


def field_texts(document: str | None, fields: list[str]) -> list[str | None] | None:
    """Texts and numbers of ``fields`` in a JSON object, unwrapped; None for
    fields with anything else, and for a text that is no single JSON object."""
    try:
        found = _decoder.decode(document or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    texts = []
    for name in fields:
        value = found.get(name)
        while isinstance(value, dict) and len(value) == 1 and (key := next(iter(value))) in WRAPPERS:
            value = value[key]
        texts.append(value.encode(errors="replace").decode() if isinstance(value, str) else None)
    return texts


def _typed(text: Column, kind) -> Column:
    value = clean_string(text)
    if isinstance(kind, LongType):
        return F.when(value.rlike(WHOLE_NUMBER_PATTERN), value.try_cast("bigint"))
    if isinstance(kind, DoubleType):
        return F.when(is_decimal_text(value) | (value == "NaN"), value.try_cast("double"))
    if isinstance(kind, TimestampType):
        zoned = F.when(value.rlike("(Z|[+-][0-9]{2}:?[0-9]{2})$"), value).otherwise(F.concat(value, F.lit("Z")))
        moment = F.when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]"), zoned.try_cast("timestamp"))
        return F.when(value.rlike(WHOLE_NUMBER_PATTERN), F.timestamp_millis(value.try_cast("bigint"))).otherwise(moment)
    return value


def parse_documents(texts: DataFrame, schema: StructType = COLLECTION_SCHEMA) -> DataFrame:
    """``texts`` (``export_id, document``) with the typed columns of ``schema``.

    Texts are trimmed, and numbers stay as written in text columns. Whole and
    decimal numbers may be given as text; times are ISO texts or milliseconds
    since 1970, in UTC. What does not fit a column is null, and so is every
    column of a text that is no JSON object. A document without ``_id`` is
    broken too. Unknown fields are ignored.
    """
    fields = [field_name(c) for c in schema.names]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = [None] * len(fields)
        for batch in batches:
            rows = [field_texts(t, fields) or nothing for t in batch.column(1).to_pylist()]
            columns = [pa.array(c, pa.string()) for c in zip(*rows)] or [pa.nulls(0, pa.string())] * len(fields)
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=["export_id", "document", *schema.names])

    found = texts.select("export_id", "document").mapInArrow(
        read, "export_id long, document string, " + ", ".join(f"`{c}` string" for c in schema.names)
    )
    return found.select("export_id", "document", *[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
