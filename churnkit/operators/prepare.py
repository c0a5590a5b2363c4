"""Preparing training data: class filter, keyed oversampling, rebalancing,
keyed train/test split and the original seeded row sampling.

Keyed forms draw every random decision from a hash of the customer key, so
results do not depend on partitioning, row order or cluster size, and a
customer never lands on both sides of the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.keyed import TWO_POW_32, keyed_u32, poisson_copies
from churnkit.spec import DEFAULT_SPEC, ChurnSpec


def label_filter(docs: DataFrame, label: str, spec: ChurnSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows whose label equals ``label`` exactly (case-sensitive; null never
    matches)."""
    return docs.where(F.col(spec.label) == F.lit(label))


def oversample_keyed(df: DataFrame, spec: ChurnSpec = DEFAULT_SPEC, mean: float | None = None,
                     seed: int | None = None) -> DataFrame:
    """Repeat each row k times (column ``copy`` = 1..k), k a Poisson(mean)
    draw keyed on the customer: rows of one customer get the same k; k = 0
    drops the row."""
    mean = spec.oversample_mean if mean is None else mean
    seed = spec.oversample_seed if seed is None else seed
    k = poisson_copies(keyed_u32(f"{seed}:", F.col(spec.key)), mean)
    return (
        df.withColumn("__k", k)
        .where(F.col("__k") > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__k"))))
        .drop("__k")
    )


def rebalance_keyed(docs: DataFrame, spec: ChurnSpec = DEFAULT_SPEC) -> DataFrame:
    """Every negative row once (copy 1) plus the keyed oversample of the
    positive rows, which replaces them. Rows with a null key or any other
    label are dropped."""
    drawn = poisson_copies(keyed_u32(f"{spec.oversample_seed}:", F.col(spec.key)), spec.oversample_mean)
    label = F.col(spec.label)
    copies = F.when(label == spec.negative, F.lit(1)).when(label == spec.positive, drawn).otherwise(F.lit(0))
    return (
        docs.where(F.col(spec.key).isNotNull())
        .withColumn("__k", copies)
        .where(F.col("__k") > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__k"))))
        .drop("__k")
    )


def split_keyed(df: DataFrame, spec: ChurnSpec = DEFAULT_SPEC, fraction: float | None = None,
                seed: int | None = None) -> DataFrame:
    """Add ``split`` = 'train' when u(seed:key) < fraction * 2^32, else 'test'."""
    fraction = spec.train_fraction if fraction is None else fraction
    seed = spec.split_seed if seed is None else seed
    u = keyed_u32(f"{seed}:", F.col(spec.key))
    return df.withColumn("split", F.when(u < F.lit(fraction * TWO_POW_32), "train").otherwise("test"))


def seeded_row_sample(docs: DataFrame, spec: ChurnSpec = DEFAULT_SPEC) -> DataFrame:
    """The original rebalancing: Spark's seeded Poisson row sample of the
    positives (with replacement, fraction 2.5, seed 10) added to the negatives.

    The draws follow Spark's per-partition generators, so they depend on
    partitioning and row order. Store the sample before using it twice.
    """
    positives = label_filter(docs, spec.positive, spec).sample(
        withReplacement=True, fraction=spec.oversample_mean, seed=spec.oversample_seed
    )
    return label_filter(docs, spec.negative, spec).unionByName(positives)


def seeded_row_split(stored_sample: DataFrame, spec: ChurnSpec = DEFAULT_SPEC) -> DataFrame:
    """The original seeded random 80/20 row split (seed 1025) of a stored
    sample. Copies of one customer can land on both sides; use the keyed forms
    for reproducible, leak-free preparation."""
    train, test = stored_sample.randomSplit([spec.train_fraction, 1 - spec.train_fraction], seed=spec.split_seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
