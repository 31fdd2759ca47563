"""The influence of informational offers on purchases, kept current while events stream in.

Views and purchases may arrive in any order. Every batch is stored; of the earlier
events only those of customers in the new batch are read, new views are laid over
all their purchases and new purchases under all their views. Purchases found under an offer are
remembered, so each counts once for that offer, and the counts of the last batch
grow by what is new. Every step writes a folder named by the batch, so a batch that
is run again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadstar.functions.numeric import round_div
from loadstar.plans.campaign import (TRANSACTION, VIEWED, covered_transactions, influence_report_from, offer_views,
                                     read_offers, transactions_of)
from loadstar.session import new_output_dir
from loadstar.sources.tables import committed_folders, write_once
from loadstar.streaming.events import event_stream, table_source
from loadstar.streaming.snapshots import latest_snapshot

EVENTS = "event_id bigint, customer_id bigint, offer_id bigint, event_type string, time int"
COVERED = "customer_id bigint, offer_id bigint, _txn bigint"
COUNTS = "offer_id bigint, total_viewed bigint, influenced_transactions bigint"


def _before(spark: SparkSession, folder: str, batch: str, schema: str) -> DataFrame:
    """What the batches before this one stored."""
    earlier = [path for path in committed_folders(spark, folder) if path.rpartition("/")[2] < batch]
    return spark.read.schema(schema).parquet(*earlier) if earlier else spark.createDataFrame([], schema)


def keep_influence(spark: SparkSession, source: str, offers: DataFrame, work: str, offer_types=("informational",),
                   max_files_per_batch: int | None = None) -> StreamingQuery:
    """Read new event files and store the counts per offer after every batch below ``work``."""
    def store(rows: DataFrame, batch_id: int) -> None:
        batch = f"batch={batch_id:012d}"
        write_once(rows, f"{work}/events/{batch}")
        new = spark.read.schema(EVENTS).parquet(f"{work}/events/{batch}")
        earlier = _before(spark, f"{work}/events", batch, EVENTS).join(
            new.select("customer_id").distinct(), "customer_id", "left_semi").select(*new.columns)
        views = offer_views(offers, new, offer_types)
        found = covered_transactions(offers, views, transactions_of(new.union(earlier))).union(
            covered_transactions(offers, offer_views(offers, earlier, offer_types), transactions_of(new))).distinct()
        known = _before(spark, f"{work}/covered", batch, COVERED)
        write_once(found.join(known, ["customer_id", "offer_id", "_txn"], "left_anti"), f"{work}/covered/{batch}")
        covered = spark.read.schema(COVERED).parquet(f"{work}/covered/{batch}")
        counts = latest_snapshot(spark, f"{work}/counts", COUNTS, before=batch).select("offer_id", "total_viewed", "influenced_transactions").union(
            views.groupBy("offer_id").agg(F.count("*"), F.lit(0))).union(
            covered.groupBy("offer_id").agg(F.lit(0), F.count("*")))
        write_once(counts.groupBy("offer_id").agg(F.sum("total_viewed").alias("total_viewed"), F.sum(
            "influenced_transactions").alias("influenced_transactions")), f"{work}/counts/{batch}")

    events = event_stream(spark, source, max_files_per_batch).where(F.col("event_type").isin(VIEWED, TRANSACTION))
    return (events.select("event_id", "customer_id", "offer_id", "event_type", "time").writeStream
            .option("checkpointLocation", f"{work}/checkpoint").foreachBatch(store).trigger(availableNow=True).start())


def current_influence(spark: SparkSession, offers: DataFrame, work: str) -> DataFrame:
    """The report over all events read so far."""
    counts = latest_snapshot(spark, f"{work}/counts", COUNTS)
    return influence_report_from(offers, counts.withColumn(
        "transactions_per_view", round_div(F.col("influenced_transactions"), F.col("total_viewed"))))


def stream_informational_influence(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_output_dir(spark, "stream-influence")
    offers = read_offers(spark, data_dir)
    keep_influence(spark, table_source(data_dir), offers, work).awaitTermination()
    return current_influence(spark, offers, work)
