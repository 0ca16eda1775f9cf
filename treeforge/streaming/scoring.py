"""Streaming scoring of transactions with a fixed set of model documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import scoring
from ..plans.documents import DocumentSet
from ..sources import tables
from .common import job_folder, read_output, run, stream_source, write_batch

SCORES_SCHEMA = "doc_id bigint, txn_id bigint, prediction double, probability_0 double, probability_1 double"


def run_scoring(spark: SparkSession, source: str, docs: DataFrame, folder: str, files_per_batch: int | None = None,
                stop_after_batches: int | None = None):
    """Score each arriving batch with every usable document; documents are read once."""
    models = DocumentSet(docs).collected
    stream = stream_source(spark, source, tables.TXN_TO_SCORE, files_per_batch)
    usable = scoring.usable_docs(models, stream.schema)
    out = f"{folder}/scores"

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = scoring.score_models(batch, models, "txn_id", doc_ids=usable)
        write_batch(scored.select("doc_id", "txn_id", *scoring.SCORE_COLUMNS), out, batch_id)

    return run(stream.writeStream.foreachBatch(handle), f"{folder}/checkpoint", stop_after_batches=stop_after_batches)


def stream_score_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every transaction under every usable document, computed as a stream."""
    source = tables.table_path(base, "txn_to_score")
    docs = tables.model_docs(spark, base)
    # Scores of other documents are another job's.
    content = docs.agg(F.count("*"), F.sum(F.xxhash64("doc_id", "pmml").cast("decimal(38,0)"))).first()
    folder = job_folder(spark, "score_transactions", source, str(tuple(content)))
    run_scoring(spark, source, docs, folder)
    return read_output(spark, f"{folder}/scores", SCORES_SCHEMA)
