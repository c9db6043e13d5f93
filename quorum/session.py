"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Folders that the checkpoints of a running step have taken.
_step_folders: ContextVar[list[str] | None] = ContextVar("step_folders", default=None)

# Settings every job relies on: UTC session clock, ANSI arithmetic, adaptive execution
# (runtime coalescing, skew-join splitting, broadcast conversion from real sizes).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "quorum", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Returns a session with the settings above; ``master`` is only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which must be set before the session starts.

    On a cluster it must be a shared filesystem or object store, so that every executor and a
    restarted driver see the same files.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("start the session with spark.checkpoint.dir set to a shared folder")
    return root.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def job_folder(spark: SparkSession, job: str) -> str:
    """A folder for one job under the shared root; its contents outlive a lost driver."""
    return f"{shared_root(spark)}/quorum/{job}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Writes ``df`` once as Parquet under the shared folder and returns a scan of it.

    Used where a plan reads an expensive intermediate several times: later stages and retried
    tasks read the written files instead of recomputing (or losing, with an executor) the input.
    The files belong to this run's folder under ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = f"{job_folder(spark, 'checkpoints')}/{new_run_id()}"
    df.write.parquet(path)
    if (folders := _step_folders.get()) is not None:
        folders.append(path)
    return spark.read.schema(df.schema).parquet(path)


def run_steps(df: DataFrame, steps: list[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Applies the steps in turn and writes each one's result.

    Once a result is written, the checkpoints behind it are deleted, the step before included, so
    a long chain of steps takes the room of two.
    """
    before: list[str] = []
    for step in steps:
        token = _step_folders.set(made := [])
        try:
            df = reliable_checkpoint(step(df))
        finally:
            _step_folders.reset(token)
        for path in (*before, *made[:-1]):
            _delete(df.sparkSession, path)
        before = made[-1:]
    return df


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
