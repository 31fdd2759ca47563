"""Campaign jobs that store tables: prepared members and events, a restricted
delete, surrogate event ids, a lookup-friendly layout and published views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.operators.integrity import restrict_delete, union_all
from loadstar.operators.keys import add_surrogate_key
from loadstar.plans.campaign import (EVENT_COLUMNS, UNKNOWN_AGE, influence_report_of, labeled_members,
                                     offer_summary_of, orphan_events_of, read_event_log, read_events,
                                     read_members, read_offers, top_offers_of, with_day_and_hour,
                                     with_time_interval)
from loadstar.session import ensure_checkpoint_dir, new_output_dir
from loadstar.sources.layout import write_clustered
from loadstar.sources.tables import read_table, stage, write_once


class KeyViolation(ValueError):
    """A key column holds nulls or repeated values."""


def require_key(df: DataFrame, key: str) -> None:
    """Fail when ``key`` is null or repeated; one small aggregate decides."""
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys"),
                   F.count_if(F.col(key).isNull()).alias("nulls")).first()
    if stats["nulls"] or stats["keys"] != stats["rows"]:
        raise KeyViolation(f"{key}: {stats['nulls']} nulls, {stats['rows'] - stats['keys']} repeats")


def prepare_campaign_members(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Check the member key, clear the age marker, add income and age labels
    and store the result as a new table (never over the input)."""
    members = read_members(spark, data_dir)
    require_key(members, "customer_id")
    target = target or new_output_dir(spark, "members")
    prepared = labeled_members(members).select("customer_id", "age", "income", "income_bucket", "age_group")
    write_once(prepared, target)
    return read_table(spark, target)


def prepare_campaign_events(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """De-duplicate the log, set orphan events aside in a quarantine table,
    derive day, hour and interval and store the prepared log."""
    target = target or new_output_dir(spark, "events")
    _store_events(stage(read_events(spark, data_dir), "distinct-events"), read_members(spark, data_dir),
                  read_offers(spark, data_dir), target)
    return read_table(spark, f"{target}/events").select(*EVENT_COLUMNS, "day", "hour_of_day",
                                                        "interval_seconds")


def _store_events(events: DataFrame, members: DataFrame, offers: DataFrame, target: str) -> None:
    """Write the prepared distinct events and, in ``_quarantine``, the orphans with each failed reference."""
    orphans = orphan_events_of(events, members, offers)
    quarantined = events.join(orphans, "event_id")
    write_once(quarantined, f"{target}/_quarantine")
    kept = events.join(orphans.select("event_id"), "event_id", "left_anti")
    prepared = with_time_interval(with_day_and_hour(kept)).select(
        *EVENT_COLUMNS, "day", "hour_of_day", "time_interval", "interval_seconds")
    write_once(prepared, f"{target}/events")


def load_campaign_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The whole campaign job: members with labels, offers, and events with time
    features are stored, orphan events set aside, and the offer reports published
    over the stored tables.

    All keys are checked before the first write. A stopped run can be started
    again with the same target. Returns ten checks of what was stored
    (``check_name``, ``value``): row counts, distinct orphan events, the ranges of
    day and hour, events without an interval and members of age 118.
    """
    target = target or new_output_dir(spark, "campaign")
    members, offers = read_members(spark, data_dir), read_offers(spark, data_dir)
    events = stage(read_events(spark, data_dir), "distinct-events")
    for table, key in ((members, "customer_id"), (offers, "offer_id"), (events, "event_id")):
        require_key(table, key)
    prepare_campaign_members(spark, data_dir, f"{target}/members")
    write_once(offers, f"{target}/offers")
    _store_events(events, members, offers, target)

    stored = {name: read_table(spark, f"{target}/{name}") for name in ("members", "offers", "events", "_quarantine")}
    publish_views(stored["offers"], stored["events"])
    rows = F.count(F.lit(1))
    figures = {
        "members": {"members": rows, "members_aged_118": F.count_if(F.col("age") == UNKNOWN_AGE)},
        "offers": {"offers": rows},
        "_quarantine": {"orphan_events": F.count_distinct("event_id")},
        "events": {"events": rows, "min_day": F.min("day"), "max_day": F.max("day"), "min_hour": F.min("hour_of_day"),
                   "max_hour": F.max("hour_of_day"), "null_intervals": F.count_if(F.col("time_interval").isNull())}}
    return union_all([
        stored[name].agg(*[figure.cast("long").alias(check) for check, figure in checks.items()]).select(F.inline(F.array(*[
            F.struct(F.lit(check).alias("check_name"), F.col(check).alias("value")) for check in checks])))
        for name, checks in figures.items()])


def restrict_member_delete(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Delete members of unknown age unless any still has events; then the
    whole delete is refused. The remaining members are written as a new table
    only when the delete goes ahead."""
    members = read_members(spark, data_dir)
    status = restrict_delete(members, "customer_id", F.col("age") == UNKNOWN_AGE,
                             [(read_event_log(spark, data_dir), "customer_id")])
    ensure_checkpoint_dir(spark)
    status = status.checkpoint(eager=True)
    if status.filter(F.col("status") == "deleted").limit(1).count() > 0:
        target = target or new_output_dir(spark, "members")
        write_once(status.filter(F.col("status") != "deleted").drop("status"), target)
    return status.select("customer_id", "status")


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the distinct events 1..n without gaps."""
    ensure_checkpoint_dir(spark)
    distinct = read_event_log(spark, data_dir).select(*EVENT_COLUMNS).distinct()
    return add_surrogate_key(distinct, "surrogate_id").select("surrogate_id", *EVENT_COLUMNS)


def cluster_offer_events(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store two copies of the de-duplicated log: one range-partitioned and
    sorted by customer and time (bloom filter on customer), one partitioned
    by event type and sorted by offer and time. Returns the first read back."""
    target = target or new_output_dir(spark, "events-clustered")
    events = read_events(spark, data_dir).select(*EVENT_COLUMNS)
    write_clustered(events, f"{target}/by_customer", ["customer_id", "time", "event_id"], bloom_cols=["customer_id"])
    write_clustered(events, f"{target}/by_offer", ["offer_id", "time", "event_id"],
                    partition_by=["event_type"])
    return read_table(spark, f"{target}/by_customer")


def publish_views(offers: DataFrame, events: DataFrame) -> None:
    """Register offer_summary, top_offers (read from offer_summary) and
    informational_influence as temporary views over distinct events."""
    offer_summary_of(offers, events).createOrReplaceTempView("offer_summary")
    top_offers_of(offers.sparkSession.table("offer_summary")).createOrReplaceTempView("top_offers")
    influence_report_of(offers, events).createOrReplaceTempView("informational_influence")


def publish_campaign_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the offer reports by name; returns top_offers queried by name."""
    publish_views(read_offers(spark, data_dir), read_events(spark, data_dir))
    return spark.sql("SELECT offer_id, offer_type, total_received, total_completed, completion_rate_pct "
                     "FROM top_offers ORDER BY completion_rate_pct DESC NULLS LAST, offer_id")
