"""Where jobs keep their stored tables when the caller names no folder.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
it is read from the session, never invented. Each run gets its own
subfolder so that concurrent runs cannot overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value
    return None


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder, or else the session's warehouse folder."""
    folder = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not folder:
        raise RuntimeError(
            "neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set; name a shared "
            "folder for stored tables and checkpoints in the session configuration")
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    base = shared_folder(spark).rstrip("/")
    return f"{base}/tablegate/{job}/{uuid.uuid4().hex}"
