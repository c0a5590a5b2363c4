"""Feature encoding: label and category indices, one-hot blocks, assembly
and scaling, all as Spark ML stages fitted on complete training rows.

Vocabularies are computed with one grouped count over the unpivoted
categoricals (partial aggregation, so a dominant value costs nothing extra)
and handed to ``StringIndexerModel``; the vocabularies are the only data that
reach the Spark driver. The scaler divides by the sample standard deviation
without centring, so a constant slot becomes 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.spec import DEFAULT_SPEC, ChurnSpec

LABEL_INDEX = "label_index"
RAW_FEATURES = "raw_features"
FEATURES = "features"


def index_col(feature: str) -> str:
    return f"si_{feature}"


def onehot_col(feature: str) -> str:
    return f"oh_{feature}"


def category_vocabulary(rows: DataFrame, spec: ChurnSpec = DEFAULT_SPEC) -> DataFrame:
    """(feature, value, rows, category_index): values ranked by descending
    count, ties by ascending code point; nulls are not values."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in spec.categorical])
    counts = (
        rows.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # One small partition per feature: the window sees distinct values only.
    w = Window.partitionBy("feature").orderBy(F.col("rows").desc(), F.col("value").cast("binary"))
    return counts.withColumn("category_index", (F.row_number().over(w) - 1).cast("int"))


def label_vocabulary(rows: DataFrame, spec: ChurnSpec = DEFAULT_SPEC) -> DataFrame:
    """(churn_label, rows, label_index): the more frequent label gets 0.0;
    on a tie the label first in code-point order does."""
    counts = rows.where(F.col(spec.label).isNotNull()).groupBy(spec.label).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("rows").desc(), F.col(spec.label).cast("binary"))
    return counts.withColumn(LABEL_INDEX, (F.row_number().over(w) - 1).cast("double"))


@dataclass
class Encoding:
    """A fitted encoding: the Spark ML stages plus the facts needed to read it."""

    model: PipelineModel
    spec: ChurnSpec

    @property
    def label_indexer(self) -> StringIndexerModel:
        return self.model.stages[0]

    @property
    def category_indexer(self) -> StringIndexerModel:
        return self.model.stages[1]

    @property
    def labels(self) -> list:
        return list(self.label_indexer.labels)

    @property
    def positive_index(self) -> int:
        return self.labels.index(self.spec.positive)

    @property
    def vocabularies(self) -> dict:
        return {f: list(v) for f, v in zip(self.spec.categorical, self.category_indexer.labelsArray)}

    @property
    def encoded_features(self) -> list:
        """Categoricals with at least two values, which get a one-hot block."""
        return [f for f, v in self.vocabularies.items() if len(v) >= 2]

    @property
    def scaler(self):
        return self.model.stages[-1]

    def slot_layout(self) -> list:
        """(feature, category or None) for every slot of the feature vector."""
        slots = []
        for f in self.spec.categorical:
            vocab = self.vocabularies[f]
            if len(vocab) >= 2:
                slots += [(f, v) for v in vocab[:-1]]
        slots += [(c, None) for c in self.spec.numeric]
        return slots


def fit_encoding(rows: DataFrame, spec: ChurnSpec = DEFAULT_SPEC) -> Encoding:
    """Fit label index, category indices, one-hot blocks, assembly and scaling
    on ``rows`` (complete training rows; every copy counts).

    One multi-column ``StringIndexer`` counts all categoricals in a single
    pass (descending frequency, ties in ascending order), so the fitted model
    has few stages and saves and loads quickly.
    """
    cat_indexer = StringIndexer(
        inputCols=list(spec.categorical),
        outputCols=[index_col(f) for f in spec.categorical],
        stringOrderType="frequencyDesc",
    ).fit(rows)
    by_feature = {f: list(v) for f, v in zip(spec.categorical, cat_indexer.labelsArray)}
    labels = [r[spec.label] for r in label_vocabulary(rows, spec).orderBy(LABEL_INDEX).collect()]
    if spec.positive not in labels or spec.negative not in labels:
        raise ValueError(f"training rows must hold both classes, found {labels}")
    label_indexer = StringIndexerModel.from_labels(labels, inputCol=spec.label, outputCol=LABEL_INDEX)
    encoded = [f for f in spec.categorical if len(by_feature[f]) >= 2]
    onehot_est = OneHotEncoder(
        inputCols=[index_col(f) for f in encoded], outputCols=[onehot_col(f) for f in encoded], dropLast=True
    )
    indexed = cat_indexer.transform(rows)
    onehot = onehot_est.fit(indexed)
    assembler = VectorAssembler(
        inputCols=[onehot_col(f) for f in encoded] + list(spec.numeric), outputCol=RAW_FEATURES
    )
    assembled = assembler.transform(onehot.transform(indexed))
    scaler = StandardScaler(inputCol=RAW_FEATURES, outputCol=FEATURES, withMean=False, withStd=True).fit(assembled)
    model = PipelineModel([label_indexer, cat_indexer, onehot, assembler, scaler])
    return Encoding(model, spec)


def mark_unseen(enc: Encoding, rows: DataFrame) -> DataFrame:
    """``rows`` with a column ``unseen_<feature>`` for each categorical: true
    for a value that the encoding never saw, compared as exact text. The fitted
    indexer tells, so the plan does not grow with the vocabulary."""
    indexer = enc.category_indexer.copy().setHandleInvalid("keep")
    sizes = {f: len(v) for f, v in enc.vocabularies.items()}
    indexed = indexer.transform(rows)
    marks = {f"unseen_{f}": F.col(f).isNotNull() & (F.col(index_col(f)) == n) for f, n in sizes.items()}
    return indexed.withColumns(marks).drop(*map(index_col, sizes))


def is_unseen(enc: Encoding, feature: str) -> Column:
    """Whether a row that :func:`mark_unseen` has marked holds a value of
    ``feature`` that training never saw. A feature that training has dropped
    has no known values."""
    return F.col(f"unseen_{feature}") if feature in enc.spec.categorical else F.col(feature).isNotNull()


def mark_rejected(enc: Encoding, rows: DataFrame, finite: bool = True) -> DataFrame:
    """``rows`` with the first ``reason`` why each cannot be scored and the
    first offending ``feature`` in feature order; both null if it can.

    Reasons, in order: 'missing_feature' (a feature is null), 'bad_number' (a
    numeric feature is NaN, or infinite if numbers have to be ``finite``),
    'unseen_category' (a categorical value that the encoding never saw).
    """
    spec = enc.spec

    def first(cands):
        expr = F.lit(None).cast("string")
        for name, bad in reversed(cands):
            expr = F.when(bad, F.lit(name)).otherwise(expr)
        return expr

    def unusable(c: str):
        number = F.col(c).cast("double")
        return F.isnan(number) | (F.abs(number) == float("inf")) if finite else F.isnan(number)

    found = {
        "missing_feature": first([(f, F.col(f).isNull()) for f in (*spec.categorical, *spec.numeric)]),
        "bad_number": first([(c, unusable(c)) for c in spec.numeric]),
        "unseen_category": first([(c, F.col(f"unseen_{c}")) for c in spec.categorical]),
    }
    marked = mark_unseen(enc, rows).withColumn("feature", F.coalesce(*found.values()))
    reason = first([(name, feature.isNotNull()) for name, feature in found.items()])
    return marked.withColumn("reason", reason).select(*rows.columns, "reason", "feature")


def scorable(enc: Encoding, rows: DataFrame, finite: bool = True) -> DataFrame:
    """The ``rows`` that :func:`mark_rejected` has no reason against."""
    return mark_rejected(enc, rows, finite).where("reason is null").drop("reason", "feature")


def encode(enc: Encoding, rows: DataFrame) -> DataFrame:
    """Apply the fitted stages to scorable rows. A label column, if present,
    is indexed too; drop it first when labels may be null."""
    return enc.model.transform(rows)


def features_array(col: str = FEATURES):
    return vector_to_array(F.col(col), "float64")


def one_hot_blocks(enc: Encoding, encoded_rows: DataFrame, keys) -> DataFrame:
    """(keys..., feature, block) per row and categorical; a single-valued
    categorical has an empty block."""
    encoded = set(enc.encoded_features)
    items = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                (vector_to_array(F.col(onehot_col(f)), "float64") if f in encoded else F.array().cast("array<double>")).alias(
                    "block"
                ),
            )
            for f in enc.spec.categorical
        ]
    )
    return encoded_rows.select(*keys, F.inline(items))


def slot_map(spark, enc: Encoding) -> DataFrame:
    """One row per slot of the feature vector: source feature, category
    (null for numerics) and the scaling deviation. Built from the fitted
    model's metadata, whose size is the vector width."""
    std = list(enc.scaler.std.toArray())
    rows = [(i, f, c, float(std[i])) for i, (f, c) in enumerate(enc.slot_layout())]
    return spark.createDataFrame(rows, "slot int, feature string, category string, stddev double")
