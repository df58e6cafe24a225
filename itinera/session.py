"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    The app writes times as ISO-8601 text in UTC; calendar days of answers
    are UTC days, so every job reads and groups times in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def plan_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Session settings for rows of about a hundred columns.

    Generated code that copies such rows at one go is too long for the JVM to
    compile, so wide steps run operator by operator.  And as these rows shrink
    about fifteenfold in files and in a shuffle, a task takes 16 MB of either:
    what it sorts then stays the same size, however many rows there are.
    """
    spark.conf.set("spark.sql.codegen.maxFields", "40")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset
    (a local session, as in tests) a fresh folder is made under the system
    temporary directory and registered as the checkpoint folder.
    """
    value = None
    try:
        value = spark.conf.get(CHECKPOINT_KEY, None)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
        except Exception:
            value = None
    if not value and not spark.conf.get("spark.master", "local").startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
    if not value:
        value = tempfile.mkdtemp(prefix="itinera-")
        spark.conf.set(CHECKPOINT_KEY, value)
        try:
            spark.sparkContext.setCheckpointDir(value)
        except Exception:
            pass
    return value.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job's output."""
    return os.path.join(shared_dir(spark), "itinera", f"{name}-{uuid.uuid4().hex[:12]}")
