"""Tables and models that are kept between runs, as snapshot folders.

Plain files have no in-place merge, and a job must never overwrite what another one reads. So every
change lands in a new folder, and readers take the newest complete one. Old snapshots are left to the
owner of the storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession


def new_snapshot(root: str) -> str:
    """Path for a new snapshot under ``root``; its name sorts after all earlier ones."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/snapshot={stamp}"


def latest_snapshot(spark: SparkSession, root: str, complete: str = "_SUCCESS") -> str | None:
    """Path of the newest snapshot under ``root`` that holds the file ``complete``, or None."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(folder)), reverse=True)
    return next((f"{root.rstrip('/')}/{n}" for n in names if n.startswith("snapshot=")
                 and fs.exists(hadoop.Path(f"{root.rstrip('/')}/{n}/{complete}"))), None)
