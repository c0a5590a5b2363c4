"""Mixing sources to target sizes by entropy balancing.

Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.shared import free_name, stored
from churnkit.session import BROADCAST_ROW_LIMIT

MOST_COPIES = 2
SALTS = 1024
TOLERANCE = 1e-6
MOST_STEPS = 80
STEPS_AT_ONCE = 4


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """Target size of every source.

    ``sizes`` has one row for each source: ``source, source_size``. Sources in
    code point order, null last, take the ``weights`` in turn and share
    ``share`` times the total size. A target stops at ``MOST_COPIES`` times
    its source's size, and what is above is shared by weight among the others
    until none is above. Adds ``target`` (double).

    All sources below their limit then get the same amount for each unit of
    weight. In order of limit by weight, the first source whose limit is above
    what is left for it fixes that amount.
    """
    if not 0 <= share <= MOST_COPIES:
        raise ValueError(f"the mix can hold 0 to {MOST_COPIES} times the total size")
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    limit = MOST_COPIES * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), "turn")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("turn", turn)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("left", F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(F.sum(limit).over(before), F.lit(0)))
        .withColumn("weights_left", F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("weights_left"))
        .withColumn("first", F.when(limit >= F.col("level") * F.col("weight"), F.struct(limit / F.col("weight"), "turn", "level")))
        .withColumn("level", F.min("first").over(Window.partitionBy())["level"])
        .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit.cast("double"))))
        .select("source", "source_size", "target")
    )


def _rate(tilt: Column) -> Column:
    """Copies of a document of relative size ``x``: the weight that is nearest
    to one copy of each in entropy, exp(tilt * x), up to the limit."""
    return F.when(F.col("full"), F.lit(float(MOST_COPIES))).otherwise(
        F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(tilt * F.col("x"), F.lit(1.0))))
    )


def _solve(groups: DataFrame, targets: DataFrame) -> DataFrame:
    """The tilt at which each source's expected size is its target.

    The dual of entropy balancing is convex with one unknown for each source:
    its slope is the expected size less the target. Newton steps on the slope,
    kept within the interval that brackets the root, solve it. Every step is
    one aggregation over ``groups``, documents counted by source and size.
    """
    few = targets.count() <= BROADCAST_ROW_LIMIT
    state = targets.where("source_size > 0").select(
        "source", "target",
        (F.col("target") >= MOST_COPIES * F.col("source_size")).alias("full"),
        F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(1.0).alias("off"),
    )
    for _ in range(MOST_STEPS // STEPS_AT_ONCE):
        for _ in range(STEPS_AT_ONCE):
            state = _newton_step(groups, F.broadcast(state) if few else state)
        state = stored(state)
        if not state.where(F.col("off") > TOLERANCE).count():
            break
    return state


def _newton_step(groups: DataFrame, state: DataFrame) -> DataFrame:
    rate = _rate(F.col("tilt"))
    mass = F.col("documents") * F.col("size")
    at = (
        groups.join(state, F.col("source").eqNullSafe(F.col("group_source")))
        .groupBy("source", "target", "full", "tilt", "low", "high")
        .agg(F.sum(mass * rate).alias("mixed"), F.sum(F.when(rate < MOST_COPIES, mass * F.col("x") * rate).otherwise(0.0)).alias("slope"))
        .withColumn("error", F.col("mixed") - F.col("target"))
        .withColumn("low", F.when(F.col("error") < 0, F.col("tilt")).otherwise(F.col("low")))
        .withColumn("high", F.when(F.col("error") > 0, F.col("tilt")).otherwise(F.col("high")))
        .withColumn("off", F.when(F.col("full") | (F.col("high") - F.col("low") < 1e-9), 0.0).otherwise(F.abs("error") / F.greatest("target", F.lit(1.0))))
        .withColumn("step", F.when(F.col("slope") > 0, F.col("tilt") - F.col("error") / F.col("slope")))
    )
    inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
    step = F.when(inside, F.col("step")).otherwise((F.col("low") + F.col("high")) / 2)
    tilt = F.when(F.col("off") <= TOLERANCE, F.col("tilt")).otherwise(step)
    return at.select("source", "target", "full", tilt.alias("tilt"), "low", "high", "off")


def _rounded(groups: DataFrame) -> DataFrame:
    """Whole copies (``copies``) for each group from expected ones (``wanted``).

    In order of size, a group gets what brings the running sum of copies to
    the rounded running sum of expected copies, so that equal and similar
    sizes make up for each other. What then misses the target is mended by one
    copy, more or less, of the size nearest to it, a few times over.
    """
    running = F.sum("wanted").over(Window.partitionBy("group_source").orderBy("size").rowsBetween(Window.unboundedPreceding, 0))
    most = MOST_COPIES * F.col("documents")
    out = groups.withColumn("running", F.round(running - 1e-9)).withColumn(
        "copies",
        F.col("running") - F.coalesce(F.lag("running").over(Window.partitionBy("group_source").orderBy("size")), F.lit(0.0)),
    ).withColumn("copies", F.least(most, F.greatest(F.lit(0), F.col("copies").cast("long"))))
    out = stored(out.drop("running"))
    for _ in range(4):
        miss = out.groupBy("group_source").agg(F.sum((F.col("wanted") - F.col("copies")) * F.col("size")).alias("miss"))
        able = F.when(F.col("miss") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
        off = F.abs(F.abs("miss") - F.col("size"))
        change = (
            out.join(miss.withColumnRenamed("group_source", "s"), F.col("s").eqNullSafe(F.col("group_source")))
            .where(able & (off < F.abs("miss")))
            .groupBy(F.col("group_source").alias("change_source"))
            .agg(F.min_by(F.struct("size", F.signum("miss").cast("long").alias("change")), F.struct(off, F.col("size"))).alias("pick"))
        )
        out = stored(
            out.join(change, F.col("change_source").eqNullSafe(F.col("group_source")) & (F.col("pick.size") == F.col("size")), "left")
            .withColumn("copies", F.col("copies") + F.coalesce("pick.change", F.lit(0)))
            .select("group_source", "size", "documents", "wanted", "copies")
        )
    return out


def mix(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Number of copies of every document that brings each source near its
    target size.

    ``documents`` has ``doc_id, source, size``; ``targets`` has one row for
    each source: ``source, source_size, target``, with ``target`` at most
    ``MOST_COPIES`` times the size. Returns each row of ``documents`` with
    ``source_size``, ``target`` and ``copies`` (0 to ``MOST_COPIES``).

    A document's expected copies depend on its source and size alone. Of
    documents equal in both, those with the smallest hashes of ``doc_id`` get
    the odd copies, so reruns agree. Documents of size 0 add nothing to any
    target and get one copy. A null source is a source.
    """
    sized = stored(
        documents.select("doc_id", "source", "size", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    )
    cells = stored(sized.where("size > 0").groupBy("source", "size", "salt").agg(F.count("*").alias("cell")))
    scale = targets.select(F.col("source").alias("t_source"), "source_size", "target")
    counted = cells.groupBy(F.col("source").alias("group_source"), "size").agg(F.sum("cell").alias("documents"))
    longest = counted.groupBy(F.col("group_source").alias("l_source")).agg(F.max("size").alias("longest"))
    groups = stored(
        counted.join(longest, F.col("l_source").eqNullSafe(F.col("group_source")))
        .select("group_source", "size", "documents", (F.col("size") / F.col("longest")).alias("x"))
    )
    tilts = _solve(groups, targets)
    wanted = groups.join(tilts, tilts["source"].eqNullSafe(groups["group_source"])).select(
        "group_source", "size", "documents", (F.col("documents") * _rate(F.col("tilt"))).alias("wanted")
    )
    copies = _rounded(wanted)

    # Copies of a group go to its cells, and within a cell to documents, by running numbers.
    before = Window.partitionBy("source", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    numbered = cells.withColumn("cell_start", F.coalesce(F.sum("cell").over(before), F.lit(0)))
    plan = numbered.join(copies, F.col("group_source").eqNullSafe(F.col("source")) & (copies["size"] == numbered["size"])).select(
        F.col("source").alias("p_source"), numbered["size"].alias("p_size"), F.col("salt").alias("p_salt"),
        "cell_start", "documents", F.col("copies").alias("group_copies"),
    )
    number = F.col("cell_start") + F.row_number().over(Window.partitionBy("source", "size", "salt").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    each = F.floor(F.col("group_copies") / F.col("documents"))
    odd = (number <= F.col("group_copies") % F.col("documents")).cast("long")
    return (
        sized.join(plan, F.col("p_source").eqNullSafe(F.col("source")) & (F.col("p_size") == F.col("size")) & (F.col("p_salt") == F.col("salt")), "left")
        .withColumn("copies", F.when(F.col("size") > 0, each + odd).otherwise(1).cast("int"))
        .join(scale, F.col("t_source").eqNullSafe(F.col("source")))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """:func:`mix` for a table of texts: sizes are word counts and targets
    :func:`weighted_targets`. Columns other than ``doc_id``, ``source`` and
    ``text`` are ignored; an empty table gives an empty result."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix(sized, stored(weighted_targets(sizes, weights, share)))


def repeat_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """``docs`` mixed to the targets: every row as often as its ``copies``
    say. Rows that repeat a ``doc_id``, or have none, share one decision. An
    empty table stays empty."""
    copies = mix_documents(docs, weights, share).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies"))
    joined = docs.join(copies, docs["doc_id"].eqNullSafe(copies["mixed_id"])).where(copies["mixed_copies"] > 0)
    copy = free_name(docs)
    times = F.explode(F.sequence(F.lit(1), copies["mixed_copies"])).alias(copy)
    return joined.select(*[docs[c] for c in docs.columns], times).drop(copy)
