"""Saved tables that are replaced as a whole while earlier versions can still be read.

A table is a folder of numbered versions. Spark marks a finished version with
``_SUCCESS``; unfinished ones are not read, so a stop while writing loses nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def newest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest finished version under ``path``, 0 if there is none."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return 0
    folders = [s.getPath() for s in files.listStatus(root) if s.isDirectory()]
    done = [p.getName() for p in folders if files.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return max((int(m[1]) for name in done if (m := re.fullmatch(r"version-(\d+)", name))), default=0)


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version-{version}")


def write_version(df: DataFrame, path: str, version: int) -> DataFrame:
    """Writes ``df`` as the given version and reads it back."""
    df.write.mode("overwrite").parquet(f"{path}/version-{version}")
    return read_version(df.sparkSession, path, version)


class OwnVersions:
    """Writes versions of the table in ``path``, and removes none but those it has written itself."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.made: set[int] = set()

    def write(self, df: DataFrame, version: int) -> DataFrame:
        self.made.add(version)
        return write_version(df, self.path, version)

    def remove_before(self, version: int) -> None:
        for old in sorted(v for v in self.made if v < version):
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version-{old}")
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self.made.discard(old)
