"""Mixing sources to target weights by weighted fair queueing.

Every source deals out its documents in a shuffled order, and a second time once all are out. A
document's virtual finish time is the words its source has dealt out so far, divided by the source's
weight. Taking documents by finish time until the budget is used up gives each source its share; one
that runs out leaves its share to the others by their weights.

Sizes are words. A null text has size 0; such a document belongs to the mix and adds no words.
Documents without a source form one of their own, which comes last. Rows with the same ``doc_id`` are
taken or left together. The shuffle follows from ``doc_id`` alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import WORD, documents, saved

WEIGHTS = (5.0, 2.0, 1.0)
#: Times each document may be taken.
EPOCHS = 2
#: Runs into which one epoch of a source is cut, so that no task sums up a whole source.
RUNS = 4096
#: Steps of virtual time; documents are only put in exact order within the last one.
STEPS = 1 << 16


def shares(sizes: Sequence[float], weights: Sequence[float], budget: float, most: float = EPOCHS) -> list[float]:
    """The budget by weight, none above ``most`` times its size; the excess goes to the others by weight."""
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        unit = budget / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i] if full else weights[i] * unit)
        budget -= sum(out[i] for i in full)
        open_ = open_ - full if full else set()
    return out


def fair_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget_share: float = 1.5) -> DataFrame:
    """For each ``doc_id``: size, source_size, target (words that its source should give), copies taken
    and taken words. ``weights`` go to the sources in order, repeating; the budget is ``budget_share``
    times all words. The driver holds one number per source."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(
        docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id")
        .agg(F.min("source").alias("source"), F.sum("size").alias("size"))
    )
    totals = sorted(sized.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    if not totals:
        return sized.select(
            "doc_id", "size", F.col("size").alias("source_size"), F.lit(0.0).alias("target"),
            F.lit(0).alias("copies"), F.lit(0).cast("long").alias("taken"),
        )
    weight = [float(weights[i % len(weights)]) for i in range(len(totals))]
    budget = budget_share * sum(r[1] for r in totals)
    target = shares([r[1] for r in totals], weight, budget)
    sources = docs.sparkSession.createDataFrame(
        [(i, r[0], r[1], w, t) for i, (r, w, t) in enumerate(zip(totals, weight, target, strict=True))],
        "s int, source string, source_size long, weight double, target double",
    )
    named = sized.withColumnRenamed("source", "_source")
    named = named.join(F.broadcast(sources), F.col("_source").eqNullSafe(F.col("source"))).drop("_source", "source")

    dealt = named.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(EPOCHS - 1))))
    dealt = dealt.withColumn("turn", F.xxhash64("doc_id", "epoch"))
    dealt = dealt.withColumn("run", (F.col("epoch") * RUNS + F.pmod("turn", F.lit(RUNS))).cast("int"))
    before = Window.partitionBy("s").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = dealt.groupBy("s", "run").agg(F.sum("size").alias("words"))
    runs = runs.select("s", "run", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("s", "run").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    finish = (F.col("before") + F.sum("size").over(inside)) / F.col("weight")
    last = max(EPOCHS * r[1] / w for r, w in zip(totals, weight, strict=True)) or 1.0
    queue = saved(
        dealt.join(runs, ["s", "run"]).withColumn("finish", finish)
        .withColumn("step", F.floor(F.col("finish") / last * STEPS))
        .select("doc_id", "size", "source_size", "target", "turn", "finish", "step")
    )
    return _until_budget(queue, int(budget))


def _until_budget(queue: DataFrame, budget: int) -> DataFrame:
    """Per document how often it comes before the budget is used up in order of finish time."""
    steps = queue.groupBy("step").agg(F.sum("size").alias("words"))
    until = F.sum("words").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    edge = steps.withColumn("until", until).where(F.col("until") > budget).orderBy("step").first()
    taken = F.lit(True)
    if edge:
        order = Window.orderBy("finish", "turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
        at_edge = queue.where(F.col("step") == edge["step"]).withColumn("sum", F.sum("size").over(order))
        # the first document that does not fit ends the mix
        stop = at_edge.where(F.col("sum") > budget - (edge["until"] - edge["words"])).orderBy("finish", "turn", "doc_id").first()
        mark = F.struct(*[F.lit(stop[c]).alias(c) for c in ("finish", "turn", "doc_id")])
        taken = F.struct("finish", "turn", "doc_id") < mark
    copies = F.count_if(taken).cast("int")
    out = queue.groupBy("doc_id", "size", "source_size", "target").agg(copies.alias("copies"))
    return out.withColumn("taken", F.col("copies") * F.col("size"))


def mixed_sizes(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document."""
    return fair_mix(documents(spark, root)).drop("copies")


def mix_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    copies = fair_mix(docs).where("copies > 0").select(F.col("doc_id").alias("_id"), "copies")
    mixed = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)
