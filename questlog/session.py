"""Session settings the jobs rely on, and where they keep durable state."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Days, hours and rendered instants are UTC; pin the session zone to match."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks of jobs run without an explicit location, and
    checkpointed intermediates go under it, so they survive the loss of an
    executor. Only when the setting is absent, as on a developer machine, a
    fresh local folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="questlog-checkpoints-"))
        folder = sc.getCheckpointDir()
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), "questlog", f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make ``questlog`` importable by Python workers, once per SparkContext.

    Operators that run Python on executors (the model fold, reply parsing,
    transcription, streaming state) call this. When the package is installed on
    the cluster nothing is shipped; otherwise a zip of it is added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    import tempfile
    import zipfile

    import questlog

    sc = spark.sparkContext
    if getattr(sc, "_questlog_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(questlog.__file__))
    if "site-packages" in package_dir or "dist-packages" in package_dir:
        sc._questlog_shipped = True
        return
    bundle = os.path.join(tempfile.mkdtemp(prefix="questlog-"), "questlog.zip")
    root = os.path.dirname(package_dir)
    with zipfile.ZipFile(bundle, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, root))
    sc.addPyFile(bundle)
    sc._questlog_shipped = True


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared checkpoint folder and
    continue from the written table.

    Used where one intermediate result feeds several branches of a plan (for
    example ranked events feeding both sides of a context join), so the input is
    read and parsed once instead of once per branch, and lineage is cut. The
    table sits in shared storage, so losing an executor does not lose it.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Remove shuffle files as soon as the job that wrote them ends.

    For steps that write their results to shared storage and go on from there.
    Otherwise the files stay until the driver happens to collect garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
