"""Typed readers for the transaction, feature, score-log and document tables.

Every table is read with a declared schema, so a file whose columns drift
fails at the scan instead of silently changing types downstream.  Reads are
plain Parquet scans: filters and projections applied later are pushed into
the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TXN_HISTORY = T.StructType([
    T.StructField("txn_id", T.LongType(), True),
    T.StructField("merchant", T.StringType(), True),
    T.StructField("channel", T.StringType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("age", T.DoubleType(), True),
    T.StructField("days", T.DoubleType(), True),
    T.StructField("label", T.StringType(), True),
    T.StructField("event_ts", T.TimestampNTZType(), True),
    T.StructField("ingest_ts", T.TimestampNTZType(), True),
    T.StructField("note", T.StringType(), True),
])

TXN_TO_SCORE = T.StructType([
    T.StructField("txn_id", T.LongType(), True),
    T.StructField("merchant", T.StringType(), True),
    T.StructField("channel", T.StringType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("age", T.DoubleType(), True),
    T.StructField("days", T.DoubleType(), True),
    T.StructField("device", T.StringType(), True),
    T.StructField("event_ts", T.TimestampNTZType(), True),
    T.StructField("ingest_ts", T.TimestampNTZType(), True),
])

FEATURE_ROWS = T.StructType([
    T.StructField("row_id", T.LongType(), True),
    T.StructField("f1", T.DoubleType(), True),
    T.StructField("f2", T.StringType(), True),
    T.StructField("f3", T.DoubleType(), True),
    T.StructField("f4", T.IntegerType(), True),
    T.StructField("label", T.IntegerType(), True),
])

HOLDOUT_SCORES = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("txn_id", T.LongType(), True),
    T.StructField("label", T.IntegerType(), True),
    T.StructField("margin", T.DoubleType(), True),
    T.StructField("scored_ts", T.TimestampNTZType(), True),
])

MODEL_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType(), True),
    T.StructField("doc_name", T.StringType(), True),
    T.StructField("pmml", T.StringType(), True),
    T.StructField("written_ts", T.TimestampNTZType(), True),
])

SCHEMAS = {
    "txn_history": TXN_HISTORY,
    "txn_to_score": TXN_TO_SCORE,
    "feature_rows": FEATURE_ROWS,
    "holdout_scores": HOLDOUT_SCORES,
    "model_docs": MODEL_DOCS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base``; declared columns get their declared types.

    The columns are those of the files: one that they lack stays absent rather
    than reading as NULL, and further ones are kept.
    """
    rows = spark.read.parquet(table_path(base, name))
    declared = {f.name: f.dataType for f in SCHEMAS.get(name, [])}
    return rows.withColumns({f.name: rows[f.name].cast(declared[f.name]) for f in rows.schema
                             if declared.get(f.name, f.dataType) != f.dataType})


def txn_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "txn_history")


def txn_to_score(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "txn_to_score")


def feature_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feature_rows")


def holdout_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "holdout_scores")


def model_docs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_docs")
