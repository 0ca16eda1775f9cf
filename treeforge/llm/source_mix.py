"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a repeatable shuffled order.  A
document's virtual finish time is the number of words its source has sent up
to and including it, divided by the source's target.  Taking documents in the
order of their finish times keeps all sources at the same share of their
targets, and the mix ends where the budget is used up.  A source whose target
exceeds its size is sent again, up to ``repeats`` times in all.

Running totals are taken in two steps, over lanes of the shuffled order and
then inside each lane, so no source and no part of the global order has to fit
into one task.

Defined results: a null text has size 0; null is a source of its own; an empty
table gives an empty mix; repeated rows count as separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

WORD = r"[^\x20\x09-\x0D]+"
LANES = 4096
TICKS = 1 << 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """Target words of each source, from one row per source with its ``source_size``.

    Sources in code point order (null last) take the weights in turn.  They
    share ``share`` times all words by weight; no target exceeds ``repeats``
    times its source, and what is cut off goes to the others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    #: Sources reach their limit in this order as the common level rises.
    by_limit = Window.orderBy("limit_level", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    level = ((share * F.col("all_words") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("all_words", F.sum("source_size").over(everything))
            .withColumn("limit", F.col("source_size") * float(repeats))
            .withColumn("limit_level", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("common", F.max(F.when(F.col("level") < F.col("limit_level"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, copies, finish``.

    ``taken`` is the number of words the mix takes from the document, repeats
    counted; ``finish`` is the virtual finish time of its first sending.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = stored(spark, sized.select("*", draw.alias("draw"), F.shiftrightunsigned(draw, 64 - LANES.bit_length() + 1)
                                       .cast("int").alias("lane")), "mix_sizes")

    lanes = sized.groupBy("source", "lane").agg(F.sum("size").alias("lane_size"))
    targets = source_targets(lanes.groupBy("source").agg(F.sum("lane_size").alias("source_size")),
                             weights, share, repeats)
    ahead = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = (lanes.withColumn("sent_before", F.coalesce(F.sum("lane_size").over(ahead), F.lit(0)))
             .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .select("source", "lane", "sent_before", "source_size", "target"))

    queue = Window.partitionBy("source", "lane").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    sent = F.col("sent_before") + F.col("running")
    timed = (sized.withColumn("running", F.sum("size").over(queue))
             .join(lanes.select(F.col("source").alias("of"), F.col("lane").alias("at"), "sent_before", "source_size",
                                "target"),
                   F.col("source").eqNullSafe(F.col("of")) & (F.col("lane") == F.col("at")))
             .select("doc_id", "draw", "size", "source_size", "target",
                     *[F.when(F.col("target") > 0, (sent + turn * F.col("source_size")) / F.col("target"))
                       .alias(f"finish_{turn}") for turn in range(repeats)]))
    timed = stored(spark, timed, "mix_times")

    sendings = (timed.where("size > 0")
                .select("doc_id", "draw", "size",
                        F.explode(F.array(*[f"finish_{turn}" for turn in range(repeats)])).alias("finish"))
                .where("finish IS NOT NULL")
                .withColumn("tick", F.floor(F.least(F.col("finish"), F.lit(8.0)) * (TICKS / 8))))
    #: The global order is cut where the budget ends: first the tick, then the place inside it.
    in_order = Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, -1)
    budget = targets.agg(F.sum("target").alias("budget"))
    last = (sendings.groupBy("tick").agg(F.sum("size").alias("tick_size"))
            .withColumn("used", F.coalesce(F.sum("tick_size").over(in_order), F.lit(0)))
            .join(F.broadcast(budget)).where("used <= budget AND used + tick_size > budget"))
    inside = Window.partitionBy("tick").orderBy("finish", "draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cut = (sendings.join(F.broadcast(last), "tick")
           .withColumn("upto", F.col("used") + F.sum("size").over(inside))
           .where(F.col("upto") <= F.col("budget"))
           .groupBy().agg(F.max("finish").alias("inside")))
    ends = (last.groupBy().agg(F.max("tick").alias("tick"))
            .join(cut).select(F.coalesce("inside", F.col("tick") * (8 / TICKS), F.lit(float("inf"))).alias("end")))
    copies = sum((F.when(F.col(f"finish_{turn}") <= F.col("end"), 1).otherwise(0) for turn in range(repeats)),
                 F.lit(0))
    return (timed.join(F.broadcast(ends)).withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "copies", F.col("finish_0").alias("finish")))
