"""Conversations remembered in full, with only recently active ones kept at hand.

Every batch reads the live conversations, adds its messages, and moves those that have
gone quiet to an archive table. A message for an archived conversation, however late,
brings back its whole memory, which returns to the archive if it is still quiet.

A batch first writes what it archives and then the new set of live conversations, which
counts as its commit: readers take the archive only up to the newest finished set. So no
conversation is ever in both places or in neither, and a repeated batch starts from the
set before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.operators.memory import buffer_final
from promptframe.plans.memory import MEMORY_BUFFER_FINAL_SQL
from promptframe.session import job_dir, materialize
from promptframe.sources.batches import BatchTable
from promptframe.sources.chat_log import message_log
from promptframe.sources.tables import SCHEMAS, stream_table, table_path
from promptframe.sources.versions import OwnVersions, newest_version, read_version
from promptframe.streaming.common import run_once

MESSAGE = SCHEMAS["chat_messages"]
# Batches between two foldings of the archive.
FOLD_EVERY = 16


def _last_state(rows: DataFrame) -> DataFrame:
    """Of each conversation the rows of the latest batch that archived it or, by a row without a turn, took it back."""
    latest = rows.groupBy("conv_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["conv_id", "batch_id"]).filter("turn IS NOT NULL")


class ConversationArchive:
    """Live and archived conversations in ``path``; quiet for more than ``days`` days means archived."""

    def __init__(self, spark: SparkSession, path: str, days: int = 30):
        self.spark, self.live_path, self.days = spark, f"{path}/live", days
        self.archive = BatchTable(spark, f"{path}/archive", T.StructType(MESSAGE.fields), _last_state)
        self.sets = OwnVersions(spark, self.live_path)

    def live(self, version: int) -> DataFrame:
        return read_version(self.spark, self.live_path, version) if version else self.spark.createDataFrame([], MESSAGE)

    def archived(self, version: int) -> DataFrame:
        """The archive as it was when the given set of live conversations was finished."""
        return _last_state(self.archive.read().filter(F.col("batch_id") < version)).select(*MESSAGE.fieldNames())

    def add(self, messages: DataFrame, batch_id: int) -> None:
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1 and batch_id not in self.archive.batches():
            self.archive.compact()
        new = materialize(message_log(messages))
        back = materialize(self.archived(batch_id).join(new.select("conv_id").distinct(), "conv_id", "left_semi"))
        known = self.live(batch_id).unionByName(back)
        rows = materialize(known.unionByName(new.join(known, ["conv_id", "turn"], "left_anti")))
        last = rows.groupBy("conv_id").agg(F.max("sent_at").alias("last"))
        newest = rows.agg(F.max("sent_at")).first()[0]  # its conversation is always a live one
        quiet = materialize(last.filter(F.col("last") < F.lit(newest) - F.make_interval(days=F.lit(self.days))).select("conv_id"))
        returned = back.select("conv_id").distinct().join(quiet, "conv_id", "left_anti")
        self.archive.write(rows.join(quiet, "conv_id", "left_semi").unionByName(returned, allowMissingColumns=True), batch_id)
        self.sets.write(rows.join(quiet, "conv_id", "left_anti").select(*MESSAGE.fieldNames()), batch_id + 1)
        self.sets.remove_before(batch_id)  # if this batch is repeated, it starts from the set before it

    def memory(self) -> DataFrame:
        """``conv_id, history, messages, pending_input, last_sent_at, archived`` of every conversation."""
        version = newest_version(self.spark, self.live_path)
        rows = materialize(self.live(version).withColumn("archived", F.lit(False)).unionByName(self.archived(version).withColumn("archived", F.lit(True))))
        where = rows.groupBy("conv_id").agg(F.max("sent_at").alias("last_sent_at"), F.first("archived").alias("archived"))
        return buffer_final(rows.drop("archived")).join(where, "conv_id")


def stream_conversation_archive(spark: SparkSession, base: str, days: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Remembers every conversation in full as messages stream in; quiet ones are moved to an archive table."""
    root = job_dir(spark, "conversation_archive", table_path(base, "chat_messages"), str(days))
    conversations = ConversationArchive(spark, root, days)
    run_once(stream_table(spark, base, "chat_messages", max_files_per_trigger).writeStream.foreachBatch(conversations.add), f"{root}/checkpoint")
    return conversations.memory()


STREAM_CONVERSATION_ARCHIVE_SQL = f"""
SELECT b.*, last_sent_at, last_sent_at < newest - INTERVAL 30 DAY AS archived
FROM ({MEMORY_BUFFER_FINAL_SQL}) b
JOIN (SELECT conv_id, max(sent_at) AS last_sent_at FROM chat_messages GROUP BY conv_id) USING (conv_id)
CROSS JOIN (SELECT max(sent_at) AS newest FROM chat_messages)
"""
