"""Streaming jobs stopped after one batch and restarted from their checkpoints."""

import os

import pyspark.sql.functions as F

from helpers import duck

from treeforge.operators import labels as lab
from treeforge.plans import documents
from treeforge.plans.oracles import reference_sql
from treeforge.sources import tables
from treeforge.streaming import labels as stream_labels
from treeforge.streaming import late_labels
from treeforge.streaming import scoring as stream_scoring


def _stage(spark, df, folder, slices):
    """Write ``df`` as one file per ingest slice, in ingest order (the arrival order)."""
    ordered = df.withColumn("_slice", F.ntile(slices).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("ingest_ts", "txn_id")))
    for i in range(1, slices + 1):
        ordered.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def test_clean_labels_survive_restart(spark, small, scratch):
    history = tables.txn_history(spark, small)
    source = _stage(spark, history, os.path.join(scratch, "in"), 3)
    out = os.path.join(scratch, "job")
    stream_labels.run_clean_labels(spark, source + "/*", out, files_per_batch=1, stop_after_batches=1)
    stream_labels.run_clean_labels(spark, source + "/*", out, files_per_batch=1)
    stream_labels.run_clean_labels(spark, source + "/*", out, files_per_batch=1)  # nothing new: no duplicates
    clean = spark.read.parquet(out + "/clean").drop("batch_id")
    want = lab.clean_labels(history)
    assert clean.exceptAll(want).count() == 0 and want.exceptAll(clean).count() == 0
    bad = spark.read.parquet(out + "/quarantine").drop("batch_id")
    assert bad.count() + clean.count() == history.count()


def test_label_counts_survive_restart(spark, small, scratch):
    history = tables.txn_history(spark, small)
    source = _stage(spark, history, os.path.join(scratch, "in"), 3)
    out = os.path.join(scratch, "job")
    stream_labels.run_label_distribution(spark, source + "/*", out, files_per_batch=1, stop_after_batches=1)
    stream_labels.run_label_distribution(spark, source + "/*", out, files_per_batch=1)
    got = {r["label"]: r["rows"] for r in spark.read.parquet(out + "/counts").collect()}
    want = {r["label"]: r["rows"] for r in lab.label_distribution(lab.clean_labels(history)).collect()}
    assert got == want


def test_changed_input_starts_afresh(spark, small, scratch):
    history = tables.txn_history(spark, small)
    path = tables.table_path(scratch, "txn_history")

    def same_as_batch():
        got, want = stream_labels.stream_clean_labels(spark, scratch), lab.clean_labels(tables.txn_history(spark, scratch))
        return got.count() == want.count() and got.exceptAll(want).count() == 0

    history.where("txn_id % 3 = 0").write.parquet(path)
    assert same_as_batch()
    history.where("txn_id % 3 = 1").write.mode("append").parquet(path)
    assert same_as_batch()
    history.where("txn_id % 3 = 2").write.mode("overwrite").parquet(path)
    assert same_as_batch()


def test_stream_scores_equal_batch_scores(spark, small, scratch):
    txns = tables.txn_to_score(spark, small)
    source = _stage(spark, txns, os.path.join(scratch, "in"), 2)
    out = os.path.join(scratch, "job")
    docs = tables.model_docs(spark, small)
    stream_scoring.run_scoring(spark, source + "/*", docs, out, files_per_batch=1, stop_after_batches=1)
    stream_scoring.run_scoring(spark, source + "/*", docs, out, files_per_batch=1)
    got = spark.read.parquet(out + "/scores").drop("batch_id")
    want = documents.score_table(spark, documents.DocumentSet(docs), txns, "txn_id")
    assert got.count() == want.count()
    assert got.groupBy("doc_id", "txn_id").count().filter("count > 1").count() == 0
    joined = got.alias("a").join(want.alias("b"), ["doc_id", "txn_id"])
    assert joined.count() == want.count()
    diff = joined.select(F.max(F.abs(F.col("a.probability_1") - F.col("b.probability_1")))).collect()[0][0]
    assert diff is None or diff < 1e-12


def test_late_labels_do_not_depend_on_batches_or_stops(spark, small, scratch):
    history = tables.txn_history(spark, small)
    want = sorted(duck(small).execute(reference_sql()["stream_late_label_counts"]).fetchall())
    assert sum(r[3] for r in want) > 0
    for slices in (2, 5):
        source = _stage(spark, history, os.path.join(scratch, f"in{slices}"), slices)
        out = os.path.join(scratch, f"job{slices}")
        late_labels.run_late_label_counts(spark, source + "/*", out, files_per_batch=1, stop_after_batches=1)
        for _ in range(2):  # the second run finds nothing new
            late_labels.run_late_label_counts(spark, source + "/*", out, files_per_batch=1)
            assert sorted(map(tuple, late_labels.late_label_counts(spark, out).collect())) == want


def test_a_replayed_batch_counts_once(spark, small, scratch):
    # Made-up feed: the second row closes the first day, so the third is late; the fourth ties with the closing time.
    rows = [("1", "2026-01-01 10:00", "2026-01-01 10:00"), ("x", "2026-01-02 01:00", "2026-01-02 01:05"),
            ("1", "2026-01-01 09:00", "2026-01-02 01:06"), ("0", "2026-01-01 09:00", "2026-01-02 01:05"),
            ("0", "2026-01-02 00:59", "2026-01-02 02:00")]
    feed = spark.createDataFrame(rows, "label string, event string, ingest string").selectExpr(
        "label", "to_timestamp_ntz(event) AS event_ts", "to_timestamp_ntz(ingest) AS ingest_ts")
    empty = spark.createDataFrame([], late_labels.CLOSINGS)
    closings = late_labels.add_closings(empty, feed)
    assert late_labels.add_closings(closings, feed).exceptAll(closings).count() == 0
    found = {(str(r["event_day"]), r["label"]): (r["on_time_rows"], r["late_rows"])
             for r in late_labels.count_batch(feed, closings).collect()}
    assert found == {("2026-01-01", 1): (1, 1), ("2026-01-01", 0): (1, 0), ("2026-01-02", 0): (1, 0)}
