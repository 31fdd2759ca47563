"""Whether members buy more once they have viewed an offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.numeric import round_div
from loadstar.plans.campaign import TRANSACTION, VIEWED, read_events, read_offers

LAST_HOUR = 719  # of the campaign, which starts at hour 0


def purchase_lift(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Purchases from each view of an offer until it ends, and in an equally long time before.

    Views whose two spans do not both lie within the campaign are left out. A
    purchase counts once for every view whose span holds it. ``events`` are distinct.

    Purchases are counted per member and hour and travel as one list a member,
    which has at most as many entries as the campaign has hours; so each
    view meets one row, however much its member buys.
    """
    bought = events.where((F.col("event_type") == TRANSACTION) & F.col("time").between(0, LAST_HOUR)).groupBy(
        "customer_id", "time").agg(F.count(F.lit(1)).alias("n")).groupBy("customer_id").agg(
            F.collect_list(F.struct("time", "n")).alias("bought"))
    views = events.where(F.col("event_type") == VIEWED).groupBy("offer_id", "customer_id", "time").agg(
        F.count(F.lit(1)).alias("n")).join(offers.select("offer_id", "offer_type", "duration"), "offer_id").where(
            (F.col("time") - F.col("duration") - 1 >= 0) & (F.col("time") + F.col("duration") <= LAST_HOUR))

    def purchases(first: Column, last: Column) -> Column:
        held = F.aggregate(F.filter("bought", lambda hour: hour.time.between(first, last)), F.lit(0).cast("long"),
                           lambda total, hour: total + hour.n)
        return F.sum(F.col("n") * F.coalesce(held, F.lit(0)))

    time, duration = F.col("time"), F.col("duration")
    return views.join(bought, "customer_id", "left").groupBy("offer_id", "offer_type").agg(
        F.sum("n").alias("views"), purchases(time - duration - 1, time - 1).alias("purchases_before"),
        purchases(time, time + duration).alias("purchases_after")).withColumn("lift_pct", round_div(
            F.col("purchases_after") - F.col("purchases_before"), F.col("purchases_before"), 100, precision=12))


def offer_purchase_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lift of every offer in ``offer_events``."""
    return purchase_lift(read_offers(spark, data_dir), read_events(
        spark, data_dir, F.col("event_type").isin(VIEWED, TRANSACTION), ("customer_id", "offer_id", "event_type", "time")))
