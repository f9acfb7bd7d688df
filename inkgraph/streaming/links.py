"""The link change stream: current links and hourly change counts.

``link_events(event_id, src, dst, op, event_time, arrival_time)`` holds link
additions and removals. ``op`` is trimmed and lower-cased; only ``add`` and
``remove`` are valid. A link's state is decided by its valid event with the
latest ``event_time`` (ties to the larger ``event_id``), whatever the arrival
order; a link without valid events exists if the crawl snapshot has it.
Because "latest event wins" is a maximum, it is commutative and idempotent:
redelivered copies and replayed batches cannot change the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkgraph.runtime import new_run_dir, path_exists
from inkgraph.sources.tables import read_table
from inkgraph.streaming.common import latest_before, run_available, table_stream

VALID_OPS = ("add", "remove")


def normalized_op(col: str = "op"):
    return F.lower(F.trim(F.col(col)))


def valid_events(events: DataFrame) -> DataFrame:
    return events.withColumn("op", normalized_op()).where(F.col("op").isin(*VALID_OPS))


def link_decisions(events: DataFrame) -> DataFrame:
    """Deciding event per link: ``(src, dst, d)`` with ``d = (event_time, event_id, op)``."""
    v = valid_events(events)
    return v.groupBy("src", "dst").agg(F.max(F.struct("event_time", "event_id", "op")).alias("d"))


def apply_decisions(snapshot: DataFrame, decisions: DataFrame) -> DataFrame:
    """Current links ``(src, dst)`` from the snapshot and the deciding events."""
    snap = snapshot.select("src", "dst").distinct().withColumn("_snap", F.lit(True))
    j = snap.join(decisions, ["src", "dst"], "full_outer")
    exists = F.when(F.col("d").isNotNull(), F.col("d.op") == F.lit("add")).otherwise(F.col("_snap"))
    return j.where(exists).select("src", "dst")


def current_links(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Current links after applying every event to the snapshot (batch form)."""
    return apply_decisions(snapshot, link_decisions(events))


def merge_link_events(spark: SparkSession, snapshot: DataFrame, events_stream: DataFrame, table_dir: str,
                      checkpoint: str) -> DataFrame:
    """Stream events into a decision log under ``table_dir`` and return the current links.

    Each micro-batch writes the latest valid event per link it saw to
    ``decisions/batch=<id>``; the current-links table is the snapshot
    overridden by the latest decision per link across all batches, written to
    ``table_dir/current``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        link_decisions(batch).write.mode("overwrite").parquet(f"{table_dir}/decisions/batch={batch_id}")

    run_available(events_stream.writeStream.foreachBatch(write_batch), checkpoint)
    if path_exists(spark, f"{table_dir}/decisions"):
        parts = spark.read.parquet(f"{table_dir}/decisions")
        decisions = parts.groupBy("src", "dst").agg(F.max("d").alias("d"))
    else:
        decisions = link_decisions(events_stream.sparkSession.createDataFrame([], events_stream.schema))
    current = apply_decisions(snapshot, decisions)
    current.write.mode("overwrite").parquet(f"{table_dir}/current")
    return spark.read.parquet(f"{table_dir}/current")


def link_event_merge(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Apply the ``link_events`` stream to the ``link_edges`` snapshot: current ``(src, dst)``."""
    run = table_dir or new_run_dir(spark, "link_event_merge")
    snapshot = read_table(spark, tables_dir, "link_edges")
    stream = table_stream(spark, tables_dir, "link_events")
    return merge_link_events(spark, snapshot, stream, run, checkpoint or f"{run}/_checkpoint")


def hourly_change_counts(events_stream: DataFrame, result_dir: str, checkpoint: str,
                         max_delay: str = "1 hour") -> None:
    """Maintain ``(window_start, adds, removes)`` per UTC hour of event time.

    An event is dropped only by its own delay: when it arrived more than ``max_delay`` after it happened.
    The others are kept by batch, and each micro-batch counts the hours that it touches anew, copies with
    one ``event_id`` once. The result is therefore the same in whatever order and batches events come. It
    is written as a new version ``v=<batch id>``.
    """
    spark = events_stream.sparkSession
    late = F.col("arrival_time") > F.col("event_time") + F.expr(f"INTERVAL {max_delay}")
    counted = valid_events(events_stream).where(~late).select(
        "event_id", "op", F.timestamp_micros(F.floor(F.unix_micros("event_time") / 3_600_000_000) * 3_600_000_000)
        .alias("window_start"))
    kept_schema = "event_id bigint, op string, window_start timestamp, batch bigint"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prev = latest_before(spark, result_dir, batch_id)
        batch.write.mode("overwrite").parquet(f"{result_dir}/events/batch={batch_id}")
        kept = spark.read.schema(kept_schema).parquet(f"{result_dir}/events").where(F.col("batch") <= batch_id)
        touched = kept.where(F.col("batch") == batch_id).select("window_start").distinct()
        updated = kept.join(touched, "window_start", "left_semi").dropDuplicates(["event_id"]).groupBy("window_start").agg(
            F.count_if(F.col("op") == "add").alias("adds"), F.count_if(F.col("op") == "remove").alias("removes"))
        if prev is not None:
            old = spark.read.parquet(f"{result_dir}/v={prev}")
            updated = old.join(touched, "window_start", "left_anti").unionByName(updated)
        updated.write.mode("overwrite").parquet(f"{result_dir}/v={batch_id}")

    run_available(counted.writeStream.foreachBatch(write_batch), checkpoint)


def read_latest(spark: SparkSession, result_dir: str, schema: str) -> DataFrame:
    from inkgraph.streaming.common import committed_versions

    vs = committed_versions(spark, result_dir)
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{result_dir}/v={vs[-1]}")


def hourly_link_adds(spark: SparkSession, tables_dir: str, result_dir: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Streaming hourly count of link additions and removals, late events dropped."""
    run = result_dir or new_run_dir(spark, "hourly_link_adds")
    stream = table_stream(spark, tables_dir, "link_events")
    hourly_change_counts(stream, f"{run}/result", checkpoint or f"{run}/_checkpoint")
    return read_latest(spark, f"{run}/result", "window_start timestamp, adds bigint, removes bigint")


def late_event_report(events: DataFrame) -> DataFrame:
    """Per UTC day of event time: ``(day, events, late, max_delay_seconds)``.

    Copies with one ``event_id`` count once; an event is late when it arrives
    more than an hour after it happened.
    """
    e = events.dropDuplicates(["event_id"])
    delay_us = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    return (
        e.select(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("event_time") / 86_400_000_000).cast("int")).alias("day"), delay_us.alias("d"))
        .groupBy("day")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("d") > 3600 * 1_000_000).alias("late"),
            F.floor(F.max("d") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def late_link_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of late link events and the largest delay."""
    return late_event_report(read_table(spark, tables_dir, "link_events"))
