"""Maintain the users table from arriving log files.

Per-user state lives in the streaming state store: a streaming aggregate
keeps, per user, the earliest play's names and gender and the latest play's
level, where earliest and latest follow (ts, sessionId, itemInSession,
log_file), not arrival order. A late play older than the stored latest
therefore never changes the level. Each micro-batch emits the users it
changed (update mode) into a ``batch_id=<n>`` folder of its own, so a batch costs
its changed users, not the table, and a replayed batch replaces itself. A
user's row is the one of the newest batch that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom.models import music as m
from starloom.operators.dedup import last_per_key
from starloom.sinks.files import write_parquet


def user_state(events: DataFrame) -> DataFrame:
    """Per-user earliest names and gender and latest level of plays (a streaming-safe aggregate)."""
    p = events.where(F.col("page") == m.PLAY_PAGE).withColumn("user_id", m.user_id()).where(
        F.col("user_id").isNotNull())
    order = F.struct(*[F.col(c) for c in m.USER_EVENT_ORDER])
    who = F.struct(F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender")
    agg = p.groupBy("user_id").agg(
        F.min_by(who, F.struct(order, who)).alias("first"),
        F.max_by(F.col("level"), F.struct(order, F.col("level"))).alias("level"))
    return agg.select("user_id", "first.first_name", "first.last_name", "first.gender", "level")


def users_batch_writer(target: str):
    """foreachBatch function writing the changed users into the batch's own folder."""

    def write(changed: DataFrame, batch_id: int) -> None:
        write_parquet(changed, f"{target}/batch_id={batch_id}", mode="overwrite")

    return write


def read_users(spark: SparkSession, target: str) -> DataFrame:
    """The users table maintained by the stream: each user's newest row."""
    return last_per_key(spark.read.parquet(target), ["user_id"], ["batch_id"],
                        keep=["first_name", "last_name", "gender", "level"])


def start_users_stream(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                       file_format: str = "json", max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the users stream from files under ``source`` into the table at ``target``."""
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (user_state(reader.load(source)).writeStream.outputMode("update")
              .foreachBatch(users_batch_writer(target))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
