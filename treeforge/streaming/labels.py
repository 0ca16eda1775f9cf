"""Streaming label cleaning and running label counts over the labelled feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labels as lab
from ..sources import tables
from .common import job_folder, read_output, run, stream_source, write_batch

CLEAN_SCHEMA = ("txn_id bigint, merchant string, channel string, amount double, age double, days double, "
                "label int, event_ts timestamp_ntz, ingest_ts timestamp_ntz")
QUARANTINE_SCHEMA = "txn_id bigint, label string, reason string"


def clean_and_quarantine(source: str, clean_path: str, quarantine_path: str):
    """foreachBatch function: clean rows to one table, quarantined rows to another."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = lab.with_label_check(batch).persist()
        try:
            clean = checked.filter(F.col("_label_reason").isNull()).select(
                *[F.col("_clean_label").alias("label") if c == "label" else F.col(c) for c in lab.CLEAN_COLUMNS])
            write_batch(clean, clean_path, batch_id)
            bad = checked.filter(F.col("_label_reason").isNotNull()).select(
                "txn_id", "label", F.col("_label_reason").alias("reason"))
            write_batch(bad, quarantine_path, batch_id)
        finally:
            checked.unpersist()

    return handle


def run_clean_labels(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None,
                     stop_after_batches: int | None = None):
    """Ingest the labelled feed into clean and quarantine tables under ``folder``."""
    stream = stream_source(spark, source, tables.TXN_HISTORY, files_per_batch)
    handle = clean_and_quarantine(source, f"{folder}/clean", f"{folder}/quarantine")
    return run(stream.writeStream.foreachBatch(handle), f"{folder}/checkpoint", stop_after_batches=stop_after_batches)


def stream_clean_labels(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows of the labelled feed, ingested as a stream (quarantine kept beside them)."""
    source = tables.table_path(base, "txn_history")
    folder = job_folder(spark, "clean_labels", source)
    run_clean_labels(spark, source, folder)
    return read_output(spark, f"{folder}/clean", CLEAN_SCHEMA)


def stream_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined rows written by :func:`stream_clean_labels`."""
    source = tables.table_path(base, "txn_history")
    return read_output(spark, f"{job_folder(spark, 'clean_labels', source)}/quarantine", QUARANTINE_SCHEMA)


def run_label_distribution(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None,
                           stop_after_batches: int | None = None):
    """Running count of clean labels; the counts live in the checkpoint's state store."""
    stream = stream_source(spark, source, tables.TXN_HISTORY, files_per_batch)
    counts = lab.clean_labels(stream, columns=["label"]).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    out = f"{folder}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole running table each batch.
        batch.write.mode("overwrite").parquet(out)

    writer = counts.writeStream.outputMode("complete").foreachBatch(handle)
    return run(writer, f"{folder}/checkpoint", stop_after_batches=stop_after_batches)


def stream_label_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Running count per clean label over the labelled feed read as a stream."""
    source = tables.table_path(base, "txn_history")
    folder = job_folder(spark, "label_distribution", source)
    run_label_distribution(spark, source, folder)
    out = read_output(spark, f"{folder}/counts", "label int, rows bigint")
    return out.select(F.col("label").cast("int"), F.col("rows").cast("long")).orderBy("label")
