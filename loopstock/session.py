"""Session helpers: where jobs may write, and small planning aids.

Jobs never pick a machine-local temporary folder.  Intermediate and output
tables of the named jobs go under the shared folder the cluster names in
``spark.checkpoint.dir`` (tests and local runs point it at a scratch folder
of their own); without one they use the session's warehouse location.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from types import ModuleType

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Bytes of rows that a Python worker gets at once, see :func:`small_python_batches`.
PYTHON_BATCH_BYTES = 4 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder jobs write to.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    session names one; otherwise a ``_loopstock`` folder under the session's
    warehouse location, which the catalog already requires to be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_loopstock"
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` provably holds at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap for a large
    input.  Used before broadcasting a side of a join.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast hint for a side whose size is checked; otherwise leave it to the planner."""
    if has_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def ship_to_executors(module: ModuleType) -> None:
    """Pickle a module's functions by value when they are sent to Python workers.

    Modules whose code runs inside ``mapInPandas`` or ``applyInPandas`` call
    this, so the workers need only PySpark and the standard scientific stack,
    not this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def cache_for_reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it for the branches of the same job that reuse it.

    The rows are kept in executor memory, spilling to local disk; blocks lost
    with an executor are recomputed from the lineage, so the job survives the
    loss.  Use :func:`materialize` where the lineage itself must be cut
    (iterations, or rewriting the files a plan reads).
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """Rows go to Python workers a few megabytes at a time in the jobs that run within the block.

    Spark ships up to 64 MB at once, which the executor and each of its workers hold several times over.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, f"{PYTHON_BATCH_BYTES}b")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Used where one derived table feeds several branches of a plan: every
    branch then scans the written files (with column pruning and filter
    pushdown) instead of recomputing the derivation, and the lineage is cut.
    """
    path = run_folder(df.sparkSession, name)
    with small_python_batches(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
