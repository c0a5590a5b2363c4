"""The customer collection: raw export, clean documents and the typed view.

The export may repeat a document (same ``_id``); such rows are copies. Clean
documents keep one row per ``_id`` with every string trimmed and blanks
turned into nulls, which is what landing the collection as CSV did in the
original application. The typed view binds the model columns by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from churnkit.functions.text import clean_string, clean_strings, parse_float, parse_int
from churnkit.spec import DEFAULT_SPEC, ChurnSpec

_BIGINT = ("count", "zip_code", "tenure_months", "churn_value", "churn_score", "cltv")
_DOUBLE = ("latitude", "longitude", "monthly_charges")

# Declared schema of the exported collection: the 34 source fields in export
# order plus the time the document was last written.
COLLECTION_SCHEMA = StructType(
    [
        StructField(
            name,
            LongType() if name in _BIGINT else DoubleType() if name in _DOUBLE else StringType(),
        )
        for name in (
            "_id", "customer_id", "count", "country", "state", "city", "zip_code",
            "lat_long", "latitude", "longitude", "gender", "senior_citizen", "partner",
            "dependents", "tenure_months", "phone_service", "multiple_lines",
            "internet_service", "online_security", "online_backup", "device_protection",
            "tech_support", "streaming_tv", "streaming_movies", "contract",
            "paperless_billing", "payment_method", "monthly_charges", "total_charges",
            "churn_label", "churn_value", "churn_score", "cltv", "churn_reason",
        )
    ]
    + [StructField("written_at", TimestampType())]
)


SELF_DESCRIBING = ("parquet", "orc")


def read_collection(spark: SparkSession, path: str | None, schema: StructType | None = None,
                    fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read the customer collection with its declared schema.

    Formats that store their columns' names (``SELF_DESCRIBING``) are checked
    first: a declared column that the export lacks fails the read, which would
    otherwise fill it with nulls. In JSON documents any field may be absent.

    ``fmt`` and ``options`` name any Spark source: Parquet or JSON exports,
    or a document-store connector configured by the caller (whose options
    carry the connection; ``path`` may then be None).
    """
    declared = schema or COLLECTION_SCHEMA
    if fmt in SELF_DESCRIBING:
        found = spark.read.format(fmt).options(**(options or {})).load(path)
        missing = [c for c in declared.names if c not in found.columns]
        if missing:
            raise ValueError(f"declared columns missing from the collection: {missing}")
    reader = spark.read.format(fmt).schema(declared).options(**(options or {}))
    return reader.load(path) if path is not None else reader.load()


def clean_documents(raw: DataFrame, spec: ChurnSpec = DEFAULT_SPEC, columns=None) -> DataFrame:
    """One row per document id, strings trimmed and blanks null.

    Rows sharing an ``_id`` are exact copies of one document, so removing
    repeated rows leaves one row per id. ``distinct`` runs as a hash
    aggregate with map-side combining, which avoids the sort that keeping
    the first row per id would need. With ``columns`` only those (and the
    id, which keeps documents apart) are read and compared, so the scan
    prunes every other column.
    """
    if columns is not None:
        wanted = [spec.doc_id] + [c for c in raw.columns if c in set(columns) and c != spec.doc_id]
        raw = raw.select(*wanted)
    return clean_strings(raw).distinct()


def labeled(docs: DataFrame, spec: ChurnSpec = DEFAULT_SPEC) -> DataFrame:
    """Documents whose cleaned label is exactly the positive or negative class."""
    return docs.where(F.col(spec.label).isin(spec.positive, spec.negative))


def typed_columns(df: DataFrame, spec: ChurnSpec = DEFAULT_SPEC) -> list:
    """Typed model columns by name: label and categoricals as strings, tenure
    as int (null outside int range), charges as float (unusable text null)."""
    cols = [clean_string(F.col(spec.label)).alias(spec.label)]
    cols += [clean_string(F.col(c)).alias(c) for c in spec.categorical]
    fields = {f.name: f.dataType for f in df.schema.fields}
    for c in spec.numeric:
        dt = fields.get(c)
        if c == "tenure_months":
            if isinstance(dt, StringType):
                cols.append(parse_int(clean_string(F.col(c))).alias(c))
            else:
                cols.append(F.col(c).try_cast("int").alias(c))
        else:
            if isinstance(dt, StringType):
                cols.append(parse_float(clean_string(F.col(c)), "float").alias(c))
            else:
                cols.append(F.col(c).cast("float").alias(c))
    return cols


def typed_training_view(docs: DataFrame, spec: ChurnSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per clean document: id, key and the 20 typed model columns."""
    return docs.select(F.col(spec.doc_id), F.col(spec.key), *typed_columns(docs, spec))


def complete_cases(df: DataFrame, columns) -> DataFrame:
    """Rows where every listed column is non-null and, when floating, not NaN."""
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if types.get(c) in ("float", "double"):
            cond = cond & ~F.isnan(F.col(c))
    return df.where(cond)
