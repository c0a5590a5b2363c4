"""Boosted-tree training and scoring.

The saved model chains the fitted encoding and the trees, so it takes clean
typed rows. Probabilities are reported for the positive class whatever index
the label encoding gave it.
"""

from __future__ import annotations

import dataclasses

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.features import FEATURES, LABEL_INDEX, Encoding
from churnkit.session import plans_fixed, shared_dir
from churnkit.spec import DEFAULT_SPEC, ChurnSpec

PROBABILITY = "probability"

# Trees of up to so many levels are small enough to be carried along by jobs.
SHALLOW = 5

# Training rows that a task holds at once, some 600 bytes each.
ROWS_PER_TASK = 200_000

# Fitted models loaded in this application, by folder. Loading runs several
# small jobs, and a saved model folder is written once and never changed.
_LOADED: dict = {}


def remember_model(spark, path: str, model: PipelineModel) -> None:
    """Record a model just saved to ``path`` so that it is not loaded again."""
    _LOADED[(spark.sparkContext.applicationId, path)] = model


def load_model(spark, path: str) -> PipelineModel:
    """Load a saved pipeline model once per application."""
    key = (spark.sparkContext.applicationId, path)
    if key not in _LOADED:
        _LOADED[key] = PipelineModel.load(path)
    return _LOADED[key]


def spread(rows: DataFrame, fits: int = 1) -> DataFrame:
    """``rows`` in so many partitions that none has many more than
    ``ROWS_PER_TASK``. Stored features are small, so that few tasks would read
    them, but every task of a fit holds its rows unpacked.

    There are no more partitions than that, or than this fit's share of the
    cores if ``fits`` run side by side: for every level of every tree, each
    partition is a task that sends statistics of all the level's nodes."""
    parts = -(-rows.count() // ROWS_PER_TASK)
    cores = -(-rows.sparkSession.sparkContext.defaultParallelism // fits)
    return rows.repartition(parts) if parts > cores else rows.coalesce(cores)


def train_trees(feature_table: DataFrame, spec: ChurnSpec = DEFAULT_SPEC, max_depth: int | None = None,
                rounds: int | None = None, seed: int | None = None, fits: int = 1) -> GBTClassificationModel:
    """Binary gradient-boosted trees with logistic loss on a feature table
    of (label_index, features array). ``fits`` tells how many such fits run
    side by side.

    Until the next checkpoint, every job carries all trees fitted since the last
    one. Deep trees have thousands of nodes, so each of them is followed by one.
    """
    depth = spec.max_depth if max_depth is None else max_depth
    if depth > SHALLOW:
        shared_dir(feature_table.sparkSession)  # sets the folder for checkpoints
    data = spread(feature_table, fits).select(F.col(LABEL_INDEX), array_to_vector(F.col(FEATURES)).alias(FEATURES))
    gbt = GBTClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL_INDEX,
        lossType="logistic",
        maxIter=spec.boost_rounds if rounds is None else rounds,
        maxDepth=depth,
        checkpointInterval=1 if depth > SHALLOW else 10,
        stepSize=spec.step_size,
        seed=spec.model_seed if seed is None else seed,
    )
    if fits > 1:  # the setting is the session's, which other fits share
        return gbt.fit(data)
    with plans_fixed(feature_table.sparkSession):
        return gbt.fit(data)


def compose(enc: Encoding, trees: GBTClassificationModel) -> PipelineModel:
    """The full model: encoding stages followed by the trees."""
    return PipelineModel(list(enc.model.stages) + [trees])


def encoding_of(model: PipelineModel, spec: ChurnSpec = DEFAULT_SPEC) -> Encoding:
    """The encoding part of a full model, with the feature roles it was
    fitted on (a feature dropped in preparation is absent from the model)."""
    return Encoding(PipelineModel(list(model.stages[:-1])), fitted_spec(model, spec))


def fitted_spec(model: PipelineModel, spec: ChurnSpec = DEFAULT_SPEC) -> ChurnSpec:
    """``spec`` narrowed to the categorical and numeric columns the model's
    indexer and assembler take."""
    categorical = tuple(model.stages[1].getInputCols())
    assembled = model.stages[3].getInputCols()
    numeric = tuple(c for c in assembled if c in spec.numeric)
    return dataclasses.replace(spec, categorical=categorical, numeric=numeric)


def score(model: PipelineModel, rows: DataFrame, keep, spec: ChurnSpec = DEFAULT_SPEC) -> DataFrame:
    """Score scorable rows: ``keep`` columns plus the probability of the
    positive class and the predicted label ('Yes' above 0.5).

    The label column is dropped before scoring, since the label stage would
    fail on a null label and scoring does not need it.
    """
    enc = encoding_of(model, spec)
    pos = enc.positive_index
    inputs = rows.withColumnRenamed(spec.label, "__label") if spec.label in rows.columns else rows
    out = model.transform(inputs)
    p = vector_to_array(F.col("probability"), "float64")[pos]
    keep = [c if c != spec.label else F.col("__label").alias(spec.label) for c in keep]
    return out.select(
        *keep,
        p.alias(PROBABILITY),
        F.when(p > 0.5, F.lit(spec.positive)).otherwise(F.lit(spec.negative)).alias("predicted_label"),
    )


def loss_by_round(trees: GBTClassificationModel, encoded: DataFrame) -> list:
    """Mean log loss after each boosting round on encoded rows (vector
    ``features``, double ``label_index``).

    Spark reports the logistic loss as 2 * log(1 + exp(-2 y m)) with y in
    {-1, 1}; with p = 1 / (1 + exp(-2m)) the usual log loss is half of it.
    The loss is symmetric in the class coding, so the label index order does
    not matter.
    """
    return [v / 2.0 for v in trees.evaluateEachIteration(encoded)]
