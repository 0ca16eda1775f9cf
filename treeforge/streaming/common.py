"""Sources, sinks and run control shared by the streaming jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import file_versions, local_path, path_exists, shared_dir

#: Files that a job has seen, by the number of its folder.
SEEN = "number int, path string, length long, changed long"


def stream_source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``path`` (a folder, a glob, or one Parquet file).

    A single file is addressed as a one-file glob, since file streams read
    folders of files.
    """
    local = local_path(path)
    if local is not None and os.path.isfile(local):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def job_folder(spark: SparkSession, job: str, source: str, settings: str = "") -> str:
    """Folder for a job over one source: checkpoint and output tables live here.

    It stays the same while files are only added to the source, so the job
    resumes.  Once a file that the job has seen is changed or gone, the job
    gets a new folder and starts afresh, as it does with other ``settings``.
    """
    key = hashlib.sha256(f"{source}|{settings}".encode()).hexdigest()[:16]
    root = f"{shared_dir(spark)}/treeforge/streams/{job}/{key}"
    files, number, seen = set(file_versions(spark, source)), 0, set()
    if path_exists(spark, f"{root}/seen"):
        rows = spark.read.schema(SEEN).parquet(f"{root}/seen").collect()
        number = max(r["number"] for r in rows)
        seen = {tuple(r)[1:] for r in rows if r["number"] == number}
    if not seen <= files:
        number, seen = number + 1, set()
    if files - seen:
        new = spark.createDataFrame([(number, *f) for f in sorted(files - seen)], SEEN)
        new.coalesce(1).write.mode("append").parquet(f"{root}/seen")
    return f"{root}/{number}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition, replacing any earlier attempt."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        from pyspark.sql import functions as F

        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("overwrite") \
            .partitionBy("batch_id").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def run(query_builder, checkpoint: str, trigger: dict | None = None, stop_after_batches: int | None = None):
    """Start a streaming query, run it to the end of the available input, and stop it.

    ``stop_after_batches`` stops it early (to exercise a restart from the
    checkpoint).
    """
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if stop_after_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and (query.lastProgress is None
                                  or query.lastProgress.get("batchId", -1) + 1 < stop_after_batches):
            query.awaitTermination(0.5)
        query.stop()
    return query


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The output table without its batch partitions (empty if nothing was written)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id long").parquet(path).drop("batch_id")
