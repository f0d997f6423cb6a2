"""Tables that grow by whole segments and are folded together while more arrive.

Every write is a folder of its own under ``segments/``, complete once it holds the mark of a finished write. Nothing stored is ever changed or
removed. Folding writes one segment that stands for several others; their names are noted under ``folded/`` before it is written, and count
only once it is complete. So a stop at any point leaves either the old segments or the new one, writers don't wait for each other, and
readers that have started keep their files. Folded segments are left to the owner of the storage.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_NAME = re.compile(r"segment=(\d+)-\S+")


class Segments:
    """The segments under ``root``, all with one ``schema``."""

    def __init__(self, root: str, schema: T.StructType):
        self.root, self.schema = root.rstrip("/"), schema

    def new(self, level: int = 0) -> str:
        """Path of a new segment; level 0 holds single writes, every higher one folded segments of the level below."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/segments/segment={level}-{stamp}-{uuid.uuid4().hex[:8]}"

    def names(self, spark: SparkSession) -> list[str]:
        """Complete segments that no other complete segment stands for."""
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(f"{self.root}/segments")
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        found = [s.getPath().getName() for s in fs.listStatus(folder)]
        complete = {n for n in found if _NAME.fullmatch(n) and fs.exists(hadoop.Path(f"{self.root}/segments/{n}/_SUCCESS"))}
        lists = [f"{self.root}/folded/{n}" for n in complete if not n.startswith("segment=0-")]
        folded = {r[0] for r in spark.read.schema("name string").json(lists).collect()} if lists else set()
        return sorted(complete - folded)

    def read(self, spark: SparkSession, names: list[str] | None = None, where: Column | None = None) -> DataFrame:
        """All rows of the given segments, by default of all that count; ``where`` can leave out partitions."""
        names = self.names(spark) if names is None else names
        if not names:
            return spark.createDataFrame([], self.schema)
        # All segments are partitions of one folder, so that their own partitions are found too.
        rows = spark.read.schema(self.schema).option("basePath", f"{self.root}/segments").parquet(*[f"{self.root}/segments/{n}" for n in names])
        return (rows if where is None else rows.where(where)).select(*self.schema.fieldNames())

    def fold(self, spark: SparkSession, write, together: int) -> list[str]:
        """Fold the segments of each level that has at least ``together``; returns the new segments.

        ``write(rows, path)`` stores what is left of the rows. A row is thus written anew once for each level, and the number of
        segments stays near ``together`` times the logarithm of the number of writes.
        """
        made, level = [], 0
        names = self.names(spark)
        while any(_level(n) >= level for n in names):
            here = [n for n in names if _level(n) == level]
            if len(here) >= together:
                path = self.new(level + 1)
                name = path.rsplit("/", 1)[1]
                spark.createDataFrame([(n,) for n in here], "name string").coalesce(1).write.json(f"{self.root}/folded/{name}")
                write(self.read(spark, here), path)
                made.append(name)
                names = self.names(spark)
            level += 1
        return made


def _level(name: str) -> int:
    return int(_NAME.fullmatch(name)[1])
