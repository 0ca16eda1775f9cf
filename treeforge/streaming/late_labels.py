"""Counts of clean labels per event day, on time or late, over the labelled feed read as a stream.

An event day closes when the watermark passes its end: the first row whose
event lies an hour or more after the midnight that ends the day closes it, at
the time when that row reached the feed.  Spark moves its own watermark
between batches only, so what it calls late depends on how rows were batched.
Here the watermark is kept by row: the state holds, for each day, when a row
that closes it (and all days before it) first arrived.  The feed is in order
of arrival, so a row that a later batch brings can't close a day earlier.

The state also holds the counts.  Both are as small as the calendar, and each
batch writes them anew under its number, starting from those of the batch
before.  A batch that is replayed after a stop therefore replaces its own
result, and no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import labels as lab
from ..session import path_exists
from ..sources import tables
from .common import job_folder, run, stream_source

#: How far the watermark lies behind the latest event.
DELAY = "INTERVAL '1' HOUR"
CLOSINGS = "day date, closed_ts timestamp_ntz"
COUNTS = "event_day date, label int, on_time_rows bigint, late_rows bigint"


def last_day_closed_by(event: Column) -> Column:
    """The latest day whose end the watermark has passed once ``event`` is seen."""
    return F.date_sub(F.to_date(event - F.expr(DELAY)), 1)


def add_closings(before: DataFrame, batch: DataFrame) -> DataFrame:
    """For each day that some row is the last to be closed by, when the first such row arrived."""
    new = batch.select(last_day_closed_by(F.col("event_ts")).alias("day"), F.col("ingest_ts").alias("closed_ts"))
    return before.unionByName(new).where("day IS NOT NULL").groupBy("day").agg(F.min("closed_ts").alias("closed_ts"))


def closing_times(days: DataFrame, closings: DataFrame) -> DataFrame:
    """``event_day, closed_ts``: a day closes with the first row that closes it or a later one."""
    both = days.select("event_day", F.lit(None).cast("timestamp_ntz").alias("closed_ts")).unionByName(
        closings.withColumnRenamed("day", "event_day")).groupBy("event_day").agg(F.min("closed_ts").alias("closed_ts"))
    # As many rows as the calendar has days.
    later = Window.orderBy(F.col("event_day").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.select("event_day", F.min("closed_ts").over(later).alias("closed_ts"))


def count_batch(batch: DataFrame, closings: DataFrame) -> DataFrame:
    """Rows of a batch per event day and clean label, on time or late."""
    clean = lab.clean_labels(batch, columns=["label", "event_ts", "ingest_ts"]).withColumn(
        "event_day", F.to_date("event_ts"))
    times = closing_times(clean.select("event_day").distinct(), closings)
    # A day that is still open, or not known, has no late rows.
    late = F.coalesce(F.col("ingest_ts") > F.col("closed_ts"), F.lit(False))
    return clean.join(F.broadcast(times), "event_day", "left").groupBy("event_day", "label").agg(
        F.count_if(~late).alias("on_time_rows"), F.count_if(late).alias("late_rows"))


def _state(spark: SparkSession, folder: str, name: str, schema: str, batch_id: int) -> DataFrame:
    """What the batch of this number left behind; nothing before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/state/{name}/{batch_id}")


def run_late_label_counts(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None,
                          stop_after_batches: int | None = None):
    """Count the rows that have arrived at ``source``; files must arrive in the order of the feed."""
    stream = stream_source(spark, source, tables.TXN_HISTORY, files_per_batch).select("label", "event_ts", "ingest_ts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        add_closings(_state(session, folder, "closings", CLOSINGS, batch_id - 1), batch).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/state/closings/{batch_id}")
        new = count_batch(batch, _state(session, folder, "closings", CLOSINGS, batch_id))
        counts = _state(session, folder, "counts", COUNTS, batch_id - 1).unionByName(new).groupBy("event_day", "label").agg(
            F.sum("on_time_rows").alias("on_time_rows"), F.sum("late_rows").alias("late_rows"))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{folder}/state/counts/{batch_id}")

    return run(stream.writeStream.foreachBatch(handle), f"{folder}/checkpoint", stop_after_batches=stop_after_batches)


def late_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts after the last batch."""
    counts, last = f"{folder}/state/counts", -1
    if path_exists(spark, counts):
        # Batch numbers are folder names.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(counts).select("path")
        number = F.regexp_extract("path", r"/counts/(\d+)/", 1).cast("int")
        last = files.agg(F.max(number)).first()[0]
    return _state(spark, folder, "counts", COUNTS, last)


def stream_late_label_counts(spark: SparkSession, base: str) -> DataFrame:
    """On-time and late clean labels per event day of the labelled feed."""
    source = tables.table_path(base, "txn_history")
    folder = job_folder(spark, "late_label_counts", source)
    run_late_label_counts(spark, source, folder)
    return late_label_counts(spark, folder).orderBy("event_day", "label")
