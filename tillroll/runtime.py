"""Session-level settings the jobs depend on: the run's as-of time and shared work folders."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def default_as_of() -> dt.datetime:
    """Upper bound of the accepted sale dates: the start of the run, zone-less, whole seconds."""
    return dt.datetime.now().replace(microsecond=0)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables (``spark.checkpoint.dir``).

    Jobs never fall back to a machine-local temporary folder: on a cluster only a shared
    file system survives the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for intermediate tables")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tillroll-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_work_dir(spark: SparkSession, label: str, beside: str | None = None) -> Iterator[str]:
    """A fresh shared folder for a run's tables, removed when the block ends.

    With ``beside`` it lies in that folder, hidden from readers, so that its files can be moved there.
    DataFrames built on them can't be read after that.  Checkpoints go to the session's own folder,
    which other jobs share; Spark removes them with ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    folder = new_work_dir(spark, label) if beside is None else f"{beside}/_{label}-{uuid.uuid4().hex[:12]}"
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the shared root when unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def ship_with_tasks(module_name: str) -> None:
    """Serialise a module's functions by value, so Python tasks need no installed copy of the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
