"""Streaming jobs over the campaign event log.

The log arrives as Parquet files in a landing folder (or matching a glob).
Re-delivered copies of an event share its event_id; they are removed with
streaming de-duplication on event_id, whose state (one key per event seen,
held in the RocksDB state store) lets a copy arriving days later be
recognised. No watermark drops late events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loadstar.plans.campaign import (COMPLETED, EVENT_COLUMNS, RECEIVED, VIEWED, read_offers,
                                     summary_from_counts, with_day_and_hour)
from loadstar.session import new_output_dir
from loadstar.sources.tables import read_table
from loadstar.streaming.snapshots import latest_snapshot, write_snapshots

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), True),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("offer_id", T.LongType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("time", T.IntegerType(), True),
    T.StructField("logged_at", T.TimestampNTZType(), True),
])

# Campaign start (wall-clock time, no time zone); an event's nominal time is
# this plus ``time`` hours.
CAMPAIGN_START = "2025-03-03 00:00:00"


def event_stream(spark: SparkSession, source: str, max_files_per_batch: int | None = None) -> DataFrame:
    """The event log as a stream with its declared schema, each event once."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(source).dropDuplicates(["event_id"])


def table_source(data_dir: str, table: str = "offer_events") -> str:
    """A pattern matching exactly one stored table file of the data folder."""
    return f"{data_dir}/{{{table}.parquet}}"


def ingest_events(spark: SparkSession, source: str, target: str, checkpoint: str,
                  max_files_per_batch: int | None = None) -> StreamingQuery:
    """Append each new distinct event to the event table at ``target``.

    The file sink commits every micro-batch exactly once through its log, so
    a restart neither loses nor repeats rows.
    """
    return (event_stream(spark, source, max_files_per_batch).select(*EVENT_COLUMNS).writeStream
            .format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start(target))


def stream_offer_events_load(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_output_dir(spark, "stream-events")
    ingest_events(spark, table_source(data_dir), f"{work}/events", f"{work}/checkpoint").awaitTermination()
    return read_table(spark, f"{work}/events", EVENT_SCHEMA)


def offer_counts_stream(events: DataFrame) -> DataFrame:
    kind = F.col("event_type")
    return events.filter(F.col("offer_id").isNotNull()).groupBy("offer_id").agg(
        F.count_if(kind == RECEIVED).alias("total_received"),
        F.count_if(kind == VIEWED).alias("total_viewed"),
        F.count_if(kind == COMPLETED).alias("total_completed"))


OFFER_COUNTS_SCHEMA = "offer_id bigint, total_received bigint, total_viewed bigint, total_completed bigint"


def stream_offer_summary(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per-offer counts kept current as events stream in; the result joins the
    newest counts with the offer catalog."""
    work = work or new_output_dir(spark, "stream-offers")
    counts = offer_counts_stream(event_stream(spark, table_source(data_dir)))
    write_snapshots(counts, f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    latest = latest_snapshot(spark, f"{work}/counts", OFFER_COUNTS_SCHEMA)
    return summary_from_counts(read_offers(spark, data_dir), latest)


def stream_daily_event_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Events per campaign day and type; late events update their own day."""
    work = work or new_output_dir(spark, "stream-daily")
    daily = with_day_and_hour(event_stream(spark, table_source(data_dir))).groupBy("day", "event_type") \
        .agg(F.count(F.lit(1)).alias("event_count"))
    write_snapshots(daily, f"{work}/daily", f"{work}/checkpoint").awaitTermination()
    return latest_snapshot(spark, f"{work}/daily", "day smallint, event_type string, event_count bigint")


def late_events(events: DataFrame, threshold_seconds: int = 86400) -> DataFrame:
    """Events logged more than ``threshold_seconds`` after their nominal time."""
    # Text to timestamp_ntz does not depend on any time zone setting.
    nominal = F.lit(CAMPAIGN_START).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("time"))
    lateness = F.timestamp_diff("SECOND", nominal, F.col("logged_at"))
    return (events.withColumn("lateness_seconds", lateness)
            .filter(F.col("lateness_seconds") > threshold_seconds)
            .select("event_id", "customer_id", "event_type", "time", "logged_at", "lateness_seconds"))


def stream_late_event_audit(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_output_dir(spark, "stream-late")
    flagged = late_events(event_stream(spark, table_source(data_dir)))
    (flagged.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
     .outputMode("append").trigger(availableNow=True).start(f"{work}/late")).awaitTermination()
    return read_table(spark, f"{work}/late",
                      T.StructType([f for f in EVENT_SCHEMA.fields if f.name != "offer_id"]
                                   + [T.StructField("lateness_seconds", T.LongType(), True)]))
