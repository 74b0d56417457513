"""Tables made of one folder per batch, folded together without disturbing their readers.

A stream writes every batch to ``batch_id=<n>``. Folding writes the rows that still
matter to a folder of its own, and then a manifest that names it and the batches it
stands for. Readers go by the newest finished manifest and read all batches that it
doesn't name as they are. So a stop half-way changes nothing, a batch written meanwhile is
neither lost nor read twice, and readers that began earlier keep their folders until
``remove_replaced`` is called.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.sources.versions import newest_version, read_version


class BatchTable:
    """The table in ``path``. ``fold`` drops the rows that can never matter again, whatever comes later.

    It gets and returns rows with ``batch_id``, the batch they came with.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.fold = spark, path.rstrip("/"), fold
        self.schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        self.made: set[str] = set()  # folders written by this object, the only ones it may remove

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _files(self):
        return self._path("").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def batches(self) -> set[int]:
        """The finished batch folders."""
        files = self._files()
        names = [s.getPath().getName() for s in files.listStatus(self._path(""))] if files.exists(self._path("")) else []
        found = (re.fullmatch(r"batch_id=(\d+)", name) for name in names)
        return {int(m[1]) for m in found if m and files.exists(self._path(f"{m[0]}/_SUCCESS"))}

    def _folded(self) -> tuple[int, set[int]]:
        """The newest manifest's number and the batches that its folder stands for."""
        version = newest_version(self.spark, f"{self.path}/manifests")
        return version, {r.batch_id for r in read_version(self.spark, f"{self.path}/manifests", version).collect()} if version else set()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Writes a batch; a repeated one replaces its folder."""
        rows.select(*[f.name for f in self.schema if f.name != "batch_id"]).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        self.made.add(f"batch_id={batch_id}")

    def _read(self, version: int, batches: set[int]) -> DataFrame:
        paths = [f"{self.path}/batch_id={n}" for n in sorted(batches)]
        rows = self.spark.read.option("basePath", self.path).schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        return rows.unionByName(self.spark.read.schema(self.schema).parquet(f"{self.path}/folded-{version}")) if version else rows

    def read(self) -> DataFrame:
        """All rows that matter, with their ``batch_id``."""
        version, covered = self._folded()
        return self._read(version, self.batches() - covered)

    def compact(self) -> None:
        """Folds all finished batches into one folder. Nothing is written if there are none since the last time."""
        version, covered = self._folded()
        new = self.batches() - covered
        if not new:
            return
        folder = f"folded-{version + 1}"
        self.fold(self._read(version, new)).select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/{folder}")
        manifest = self.spark.createDataFrame([(n,) for n in sorted(covered | new)], "batch_id bigint").coalesce(1)
        manifest.write.mode("overwrite").parquet(f"{self.path}/manifests/version-{version + 1}")
        self.made.add(folder)

    def remove_replaced(self) -> list[str]:
        """Removes the folders of this object's own making that no new reader needs, and returns their names.

        Call it when the readers that began before the last ``compact`` have ended.
        """
        version, covered = self._folded()
        old = sorted(name for name in self.made if name.startswith("folded-") and name != f"folded-{version}" or name in {f"batch_id={n}" for n in covered})
        for name in old:
            self._files().delete(self._path(name), True)
            self.made.discard(name)
        return old


INDEX_CHANGES = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("chunk_no", T.IntegerType()), T.StructField("vec_id", T.LongType()),
    T.StructField("model", T.StringType()), T.StructField("embedding", T.ArrayType(T.FloatType())), T.StructField("embedded_at", T.TimestampType()),
])


def _deletions(changes: DataFrame) -> DataFrame:
    return changes.filter("chunk_no IS NULL").groupBy("review_id").agg(F.max(F.struct("embedded_at", "batch_id")).alias("gone"))


def index_rows(changes: DataFrame) -> DataFrame:
    """The chunks that an index holds after ``changes``: the latest of each, unless its review was deleted since.

    A change without a ``chunk_no`` deletes its review's chunks embedded up to its time.
    """
    latest = changes.filter("chunk_no IS NOT NULL").groupBy("review_id", "chunk_no").agg(
        F.max(F.struct("embedded_at", "vec_id", "model", "embedding", "batch_id")).alias("last"))
    left = latest.join(_deletions(changes), "review_id", "left").filter("gone IS NULL OR last.embedded_at > gone.embedded_at")
    return left.select("review_id", "chunk_no", "last.*")


def fold_index(changes: DataFrame) -> DataFrame:
    """The changes that still matter: the chunks held, and each review's latest deletion, which also hides late rows."""
    gone = _deletions(changes).select("review_id", "gone.*")
    return index_rows(changes).unionByName(gone, allowMissingColumns=True)


def fold_latest(key: str) -> Callable[[DataFrame], DataFrame]:
    """A fold for state tables: the row of the latest batch for each key."""
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), "batch_id").alias("row")).select("row.*")

    return fold
