"""Session helpers: a configured SparkSession and the shared folder for job state."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC wall time; ``conf`` overrides the defaults."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, from ``spark.checkpoint.dir``.

    Only a session that runs in one process may leave it unset; its warehouse folder serves then.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ledgerlens_state"


def prepare_checkpoints(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write under the shared state folder if no folder is set for it yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(state_root(spark))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change session settings for the jobs started inside the block."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpointed_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorator of a job that takes a DataFrame first and checkpoints what it computes on the way.

    It sees to the checkpoint folder, and each step's shuffle files go as soon as the step has
    ended, since later steps read its checkpoint and never those files.
    """
    @wraps(job)
    def run(frame: DataFrame, *args: object, **options: object) -> DataFrame:
        prepare_checkpoints(frame.sparkSession)
        with session_settings(frame.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
            return job(frame, *args, **options)

    return run


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared state folder."""
    return f"{state_root(spark)}/{job}/{uuid.uuid4().hex}"
