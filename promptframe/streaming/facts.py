"""Extracted review facts kept current as reviews stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.backends import ExtractorChat, backend_key
from promptframe.operators.reply_store import generate_once
from promptframe.plans.extraction import extraction_template, parse_replies
from promptframe.session import job_dir
from promptframe.sources.reviews import current_reviews
from promptframe.sources.tables import stream_table, table_path
from promptframe.streaming.common import batch_writer, read_batches, run_once

FACTS = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("updated_at", T.TimestampType()), T.StructField("gift", T.BooleanType()),
    T.StructField("delivery_days", T.IntegerType()), T.StructField("price_value", T.ArrayType(T.StringType())),
    T.StructField("parse_error", T.StringType()), T.StructField("reply", T.StringType()), T.StructField("removed", T.BooleanType()),
])


def stream_review_facts(spark: SparkSession, base: str, chat=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the table of extracted review facts current, with one model call per new revision.

    Only a revision later than all before it counts. One without text removes its review's
    facts. Replies are stored as they arrive, so that a batch that starts again does not send
    its revisions again. Facts from malformed replies are also written aside.
    """
    chat = chat or ExtractorChat()
    root = job_dir(spark, "stream_review_facts", table_path(base, "reviews"), backend_key(chat))

    def write(batch: DataFrame, batch_id: int) -> None:
        known = read_batches(spark, f"{root}/facts", FACTS).filter(F.col("batch_id") < batch_id).groupBy("review_id").agg(F.max("updated_at").alias("known"))
        new = current_reviews(batch, ("review",)).join(known, "review_id", "left").filter("known IS NULL OR updated_at > known")
        prompted = new.select("review_id", "updated_at", extraction_template().render(text="review").alias("prompt"))
        replied = generate_once(prompted, "prompt", "reply", chat, f"{root}/replies", temperature=1.0, apart=("review_id", "updated_at"))
        facts = parse_replies(replied).withColumn("removed", F.col("prompt").isNull()).select(*FACTS.fieldNames())
        batch_writer(f"{root}/facts")(facts, batch_id)
        written = read_batches(spark, f"{root}/facts", FACTS).filter(F.col("batch_id") == batch_id)
        batch_writer(f"{root}/quarantine")(written.filter("parse_error IS NOT NULL AND NOT removed").drop("batch_id"), batch_id)

    source = stream_table(spark, base, "reviews", max_files_per_trigger).select("review_id", "updated_at", "review")
    run_once(source.writeStream.foreachBatch(write), f"{root}/checkpoint")
    rows = read_batches(spark, f"{root}/facts", FACTS).drop("batch_id")
    latest = rows.groupBy("review_id").agg(F.max_by(F.struct(*rows.columns), "updated_at").alias("last")).select("last.*")
    return latest.filter("NOT removed").drop("removed")
