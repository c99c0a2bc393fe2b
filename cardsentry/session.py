"""Spark session set-up and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "cardsentry",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume (UTC session time zone, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs write their intermediate tables and stream checkpoints under it, since it
    is the one folder every executor of the cluster can reach. A local-mode session
    without one gets a fresh temporary folder; a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root and spark.sparkContext.master.startswith("local"):
        # one JVM runs every task, so a fresh folder on this machine is shared by all of them
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardsentry-"))
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "or pass an explicit output path"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the checkpoint root, e.g. for a table a rerun replaces."""
    return "/".join([checkpoint_root(spark), "cardsentry", *parts])


def new_run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never used path under the checkpoint root for one run of a job."""
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex}")
