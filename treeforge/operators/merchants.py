"""Merchant names and merchant history: one spelling per merchant, and label rates without later knowledge."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import clean_label
from .evaluation import running_totals

#: Characters with the Unicode property White_Space, as inside a regular expression's brackets.
WHITE_SPACE = r"\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def merchant_key(name: str) -> str:
    """Equal for spellings that differ in white space, case or Unicode composition only."""
    text = re.sub(f"[{WHITE_SPACE}]+", " ", name).strip(" ")
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())


def canonical_spellings(names: DataFrame) -> DataFrame:
    """``merchant, rows, canonical`` for every spelling in a one-column table of names.

    The canonical spelling of a merchant is its most frequent one, the first by
    bytes among equals.  Names are counted before Python sees them, so it
    handles each spelling once.
    """
    key_of = F.pandas_udf(lambda names: names.map(merchant_key), "string")
    name = F.col(names.columns[0])
    spellings = names.where(name.isNotNull()).groupBy(name.alias("merchant")).agg(F.count(F.lit(1)).alias("rows"))
    keyed = spellings.withColumn("key", key_of("merchant"))
    best = keyed.groupBy("key").agg(F.min(F.struct((-F.col("rows")).alias("order"), "merchant"))["merchant"].alias("canonical"))
    return keyed.join(best, "key").select("merchant", "rows", "canonical")


def replace_spellings(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """``rows`` with each merchant listed in ``changed`` in its canonical spelling, all else as it was."""
    found = rows.join(changed.select("merchant", "canonical"), "merchant", "left")
    return found.withColumn("merchant", F.coalesce("canonical", "merchant")).select(*rows.columns)


def label_rates_as_known(feed: DataFrame, asked: DataFrame, order: list[str]) -> DataFrame:
    """What was known of each merchant's labels when each transaction of ``asked`` happened.

    ``feed`` holds every delivery of labelled transactions; of one transaction's
    deliveries the greatest by ``order``, which starts with ``ingest_ts``, counts.
    ``asked`` has ``source, txn_id, merchant, event_ts`` and ``own``, whether the
    transaction is itself in the feed; its own label then never counts.

    A delivery adds its label to its merchant when it arrives, and the next one
    for the same transaction takes that back.  What is known at a time is the sum
    of the changes before it, taken over ranges of time, so a merchant with a
    large share of all rows is spread over many tasks.
    """
    latest = F.max(F.struct(*order)).alias("sent")
    # Of deliveries that arrive together only one is ever current.
    sent = feed.groupBy("txn_id", F.col("ingest_ts").alias("start")).agg(latest).select(
        "txn_id", "start", F.col("sent.merchant").alias("merchant"), clean_label(F.col("sent.label")).alias("label"))
    sent = sent.withColumn("end", F.lead("start").over(Window.partitionBy("txn_id").orderBy("start")))
    useful = sent.where("merchant IS NOT NULL AND label IS NOT NULL")
    one = (F.col("label") == 1).cast("long")
    changes = useful.select("merchant", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).cast("long").alias("labels"), one.alias("ones")),
        F.struct(F.col("end").alias("at"), F.lit(-1).cast("long").alias("labels"), (-one).alias("ones"))))).where("at IS NOT NULL")
    moments = asked.where("merchant IS NOT NULL").select(
        "merchant", F.col("event_ts").alias("at"), F.lit(0).cast("long").alias("labels"), F.lit(0).cast("long").alias("ones"))
    steps = changes.unionByName(moments).groupBy("merchant", "at").agg(
        F.sum("labels").alias("labels"), F.sum("ones").alias("ones"))
    partitions = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = running_totals(steps, ["merchant"], "at", ["labels", "ones"], partitions).select(
        "merchant", F.col("at").alias("event_ts"), "labels_before", "ones_before")

    # The own label, where it arrived before the transaction's present time stamp.
    at_once = asked.where("own").select("source", "txn_id", "merchant", "event_ts").join(
        useful.select("txn_id", "merchant", "start", "end", one.alias("own_ones")), ["txn_id", "merchant"]).where(
        "start < event_ts AND (end IS NULL OR end >= event_ts)").select(
        "source", "txn_id", F.lit(1).alias("own_labels"), "own_ones")
    found = asked.join(known, ["merchant", "event_ts"], "left").join(at_once, ["source", "txn_id"], "left")
    labels, ones = (F.coalesce(f"{c}_before", F.lit(0)) - F.coalesce(f"own_{c}", F.lit(0)) for c in ("labels", "ones"))
    return found.select("source", "txn_id", labels.cast("long").alias("known_labels"),
                        F.when(labels > 0, ones / labels).alias("label_rate"))
