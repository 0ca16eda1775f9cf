"""Session helpers: shared work folders and settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can read and write (``spark.checkpoint.dir``).

    Lineage cuts, saved models, model documents and streaming checkpoints go
    there.  On a local master with no setting, a fresh temporary folder is
    used; on a cluster the setting is required.
    """
    path = _conf(spark, "spark.checkpoint.dir")
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="treeforge-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/treeforge/{name}/{uuid.uuid4().hex}"
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path


def local_path(path: str) -> str | None:
    """The file-system path of a ``file:`` URI or plain path; None for other schemes."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return rest
    if "://" in path:
        return None
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def file_versions(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and time of change of every file under ``path``, in any store; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return sorted(tuple(r) for r in files.select("path", "length", F.unix_millis("modificationTime")).collect())


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python on the executors (document parsing, Arrow scoring,
    gradient statistics) need the package there.  The archive is built in a
    folder of the driver's own; ``addPyFile`` hands it to every executor, so
    the shared folder may be in any store.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="treeforge-py-")), "treeforge.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(root):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if not name.endswith(".pyc"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("treeforge", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def dealt(df: DataFrame) -> DataFrame:
    """``df`` with its rows dealt evenly over all cores, for inputs of few or uneven files."""
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, F.rand(0))


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    The result has no lineage: later steps read files that outlive a lost
    executor, and nothing upstream runs twice.
    """
    path = f"{run_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
