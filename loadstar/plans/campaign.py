"""Promotion campaign: member labels, event time features and offer reports.

Inputs (Parquet, in one folder): ``members`` (customer_id, age, income),
``offers`` (offer_id, offer_type, difficulty, reward, duration in hours; a
small fixed catalog) and ``offer_events`` (event_id, customer_id, offer_id,
event_type, time in whole hours since campaign start, logged_at). The event
log may hold re-delivered copies of an event (same event_id, equal columns);
every report counts an event once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.labels import bucketize
from loadstar.functions.numeric import round_div
from loadstar.operators.analytics import (column_ranges, conditional_counts, join_null_safe,
                                          top_n, value_counts, window_cover, window_pairs,
                                          windows_without_points)
from loadstar.operators.cleaning import null_sentinel

UNKNOWN_AGE = 118
RECEIVED, VIEWED, COMPLETED, TRANSACTION = (
    "offer received", "offer viewed", "offer completed", "transaction")

# Income brackets: lower edges and labels.
INCOME_EDGES = (30000, 60000, 80000)
INCOME_LABELS = ("Low Income", "Lower-Mid Income", "Upper-Mid Income", "High Income")
# Age bands (the dash is U+2013): lower edges and labels.
AGE_EDGES = (25, 35, 45, 55, 65)
AGE_LABELS = ("Under 25", "25–34", "35–44", "45–54", "55–64", "65+")

def window_bucket_hours(offers: DataFrame) -> int:
    """Width of the time buckets the view-window join partitions purchases by:
    the shortest offer duration, at least one hour. A view then meets only
    purchases within about one window length of its own window, so the work
    stays proportional to the matches even for a very active customer. The
    catalog is small, so this is one scalar read from it."""
    shortest = offers.agg(F.min("duration")).first()[0]
    return max(1, int(shortest or 1))

EVENT_COLUMNS = ("event_id", "customer_id", "offer_id", "event_type", "time", "logged_at")


# ---------------------------------------------------------------- readers

def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/members.parquet")


def read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/offers.parquet")


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log as delivered, re-delivered copies included."""
    return spark.read.parquet(f"{data_dir}/offer_events.parquet")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id. Rows sharing an event_id are copies in every column,
    so dropping equal rows is enough; it runs as hash aggregates, the first of
    them before the shuffle."""
    return events.distinct()


def read_events(spark: SparkSession, data_dir: str, where: Column | None = None,
                columns: tuple[str, ...] = ()) -> DataFrame:
    """The event log with each event once, optionally only events matching
    ``where`` and only ``event_id`` and ``columns``. Copies are identical, so
    filtering and selecting before the de-duplication gives the same events and
    shuffles less."""
    log = read_event_log(spark, data_dir)
    log = log if where is None else log.filter(where)
    return distinct_events(log.select("event_id", *columns) if columns else log)


# ---------------------------------------------------------------- features

def truncated_div(col: Column, divisor: int) -> Column:
    """Integer quotient truncated toward zero (so -1 gives 0), like SQL ``div``."""
    return ((col - col % divisor) / divisor).cast("int")


def with_day_and_hour(events: DataFrame) -> DataFrame:
    """Adds ``day`` (time / 24 truncated toward zero) and ``hour_of_day`` (the
    remainder, with the sign of time), both smallint: time = 24 * day + hour."""
    return events.withColumns({
        "day": truncated_div(F.col("time"), 24).cast("smallint"),
        "hour_of_day": (F.col("time") % 24).cast("smallint"),
    })


def with_time_interval(events: DataFrame) -> DataFrame:
    """Adds ``time_interval`` (time hours as a day-to-second interval) and
    ``interval_seconds`` (the same in whole seconds)."""
    return events.withColumns({
        "time_interval": F.make_dt_interval(F.lit(0), F.col("time")),
        "interval_seconds": F.col("time").cast("bigint") * 3600,
    })


def clear_age(members: DataFrame) -> DataFrame:
    """Age 118 marks an unknown age; it becomes null and the member stays."""
    return members.withColumn("age", null_sentinel(F.col("age"), UNKNOWN_AGE))


def income_bucket(col: Column) -> Column:
    return bucketize(col, INCOME_EDGES, INCOME_LABELS)


def age_group(col: Column) -> Column:
    return bucketize(col, AGE_EDGES, AGE_LABELS)


def labeled_members(members: DataFrame) -> DataFrame:
    """Members with the age marker cleared and both labels added."""
    cleared = clear_age(members)
    return cleared.withColumns({"income_bucket": income_bucket(F.col("income")),
                                "age_group": age_group(F.col("age"))})


# ---------------------------------------------------------------- offer reports

def _offer_counts(events: DataFrame) -> DataFrame:
    return conditional_counts(
        events.filter(F.col("offer_id").isNotNull()), ["offer_id"],
        {"total_received": F.col("event_type") == RECEIVED,
         "total_viewed": F.col("event_type") == VIEWED,
         "total_completed": F.col("event_type") == COMPLETED})


def offer_summary_of(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Per offer: receipts, views, completions and the completion rate.

    Events are counted per offer first (a partial aggregate), then the small
    result is joined to the catalog, so offers never sent keep zero counts and
    a null rate.
    """
    return summary_from_counts(offers, _offer_counts(events))


def summary_from_counts(offers: DataFrame, counts: DataFrame) -> DataFrame:
    """The offer summary from per-offer counts (offer_id, total_received,
    total_viewed, total_completed)."""
    joined = offers.join(counts, "offer_id", "left")
    zeros = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
             for c in ("total_received", "total_viewed", "total_completed")}
    out = joined.withColumns(zeros).withColumn(
        "completion_rate_pct", round_div(F.col("total_completed"), F.col("total_received"), 100))
    return out.select("offer_id", "offer_type", "difficulty", "reward", "duration",
                      "total_received", "total_viewed", "total_completed",
                      "completion_rate_pct").orderBy(*leaderboard_order())


def leaderboard_order() -> tuple[Column, Column]:
    """Completion rate descending with nulls last, ties by offer_id."""
    return (F.col("completion_rate_pct").desc_nulls_last(), F.col("offer_id").asc())

LEADERBOARD_COLUMNS = ("offer_id", "offer_type", "total_received", "total_completed",
                       "completion_rate_pct")


def offer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_summary_of(read_offers(spark, data_dir),
                            read_events(spark, data_dir, F.col("offer_id").isNotNull(), ("offer_id", "event_type")))


def top_offers_of(summary: DataFrame) -> DataFrame:
    return summary.select(*LEADERBOARD_COLUMNS).orderBy(*leaderboard_order())


def top_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All offers by completion rate, fewer columns, no limit."""
    return top_offers_of(offer_summary(spark, data_dir))


def top_offers_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` leaderboard rows with their rank."""
    ranked = top_n(top_offers(spark, data_dir), leaderboard_order(), n)
    return ranked.select("rank", *LEADERBOARD_COLUMNS).orderBy("rank")


# ---------------------------------------------------------------- view-window influence

def offer_views(offers: DataFrame, events: DataFrame, offer_types) -> DataFrame:
    catalog = offers if offer_types is None else offers.filter(F.col("offer_type").isin(*offer_types))
    # No broadcast hint: Spark broadcasts the catalog when its measured size is
    # below the broadcast threshold and shuffles both sides otherwise.
    return (events.filter(F.col("event_type") == VIEWED)
            .select("event_id", "customer_id", "offer_id", "time")
            .join(catalog.select("offer_id", "offer_type", "duration"), "offer_id"))


def transactions_of(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type") == TRANSACTION).select("event_id", "customer_id", "time")


def covered_transactions(offers: DataFrame, views: DataFrame, transactions: DataFrame, group=("offer_id",)) -> DataFrame:
    """Distinct transactions (``_txn``) of a viewer inside a view's validity, with ``customer_id`` and the group."""
    return window_cover(
        views.select("customer_id", *group, F.col("time").alias("_start"), F.col("duration").alias("_width")),
        transactions.withColumnRenamed("event_id", "_txn"),
        key="customer_id", group=group, start="_start", width="_width", time="time",
        point_id="_txn", bucket_width=window_bucket_hours(offers))


def influence_of(offers: DataFrame, events: DataFrame, offer_types=("informational",),
                 members: DataFrame | None = None) -> DataFrame:
    """Per offer (and viewer age group when ``members`` is given): views, and
    distinct transactions of the viewer inside [view time, view time + duration]
    of at least one of that offer's views, with transactions per view.
    """
    views = offer_views(offers, events, offer_types)
    group = ["offer_id"]
    if members is not None:
        ages = labeled_members(members).select("customer_id", "age_group")
        views = views.join(ages, "customer_id", "left")
        group = ["offer_id", "age_group"]
    viewed = views.groupBy(*group).agg(F.count(F.lit(1)).alias("total_viewed"))
    covered = covered_transactions(offers, views, transactions_of(events), group)
    influenced = covered.groupBy(*group).agg(F.count(F.lit(1)).alias("influenced_transactions"))
    out = join_null_safe(viewed, influenced, group, "left").withColumn(
        "influenced_transactions", F.coalesce("influenced_transactions", F.lit(0)).cast("bigint"))
    return out.withColumn("transactions_per_view",
                          round_div(F.col("influenced_transactions"), F.col("total_viewed")))


def _window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and purchases only: the events the view-window measure reads."""
    return read_events(spark, data_dir, F.col("event_type").isin(VIEWED, TRANSACTION))


def influence_report_of(offers: DataFrame, events: DataFrame, offer_types=("informational",)) -> DataFrame:
    """The influence of the offers of the given types (all if None), most influenced purchases first."""
    return influence_report_from(offers, influence_of(offers, events, offer_types))


def influence_report_from(offers: DataFrame, measured: DataFrame) -> DataFrame:
    """The influence measured per offer with the offer's type and duration, in the report's order."""
    named = measured.join(offers.select("offer_id", "offer_type",
                                        F.col("duration").alias("offer_duration_hours")), "offer_id")
    return named.select("offer_id", "offer_type", "offer_duration_hours", "total_viewed",
                        "influenced_transactions", "transactions_per_view") \
        .orderBy(F.col("influenced_transactions").desc(), F.col("offer_id"))


def informational_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Informational offers measured by the purchases their viewers make while
    the offer is valid. Offers never viewed are absent."""
    return influence_report_of(read_offers(spark, data_dir), _window_events(spark, data_dir))


def offer_influence_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view-window purchase measure for every offer type."""
    return influence_report_of(read_offers(spark, data_dir), _window_events(spark, data_dir), None)


def influence_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Informational influence per offer and viewer age band."""
    measured = influence_of(read_offers(spark, data_dir), _window_events(spark, data_dir),
                            ("informational",), members=read_members(spark, data_dir))
    return measured.select("offer_id", "age_group", "total_viewed", "influenced_transactions",
                           "transactions_per_view")


def influence_window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each informational view with every same-customer transaction inside its
    window; a view with none gives one row with null transaction columns."""
    events = _window_events(spark, data_dir)
    offers = read_offers(spark, data_dir)
    views = offer_views(offers, events, ("informational",)).select(
        F.col("event_id").alias("view_event_id"), "customer_id", "offer_id",
        F.col("time").alias("view_time"), F.col("duration").alias("_width"))
    txns = transactions_of(events).select(F.col("event_id").alias("transaction_event_id"),
                                        "customer_id", F.col("time").alias("transaction_time"))
    window = {"key": "customer_id", "start": "view_time", "width": "_width", "time": "transaction_time",
              "bucket_width": window_bucket_hours(offers)}
    matched = window_pairs(views, txns, **window).select(
        "view_event_id", "transaction_event_id", "customer_id", "offer_id", "view_time", "transaction_time")
    lonely = windows_without_points(views, txns, window_id="view_event_id", **window).select(
        "view_event_id", F.lit(None).cast("bigint").alias("transaction_event_id"), "customer_id",
        "offer_id", "view_time", F.lit(None).cast("int").alias("transaction_time"))
    return matched.unionByName(lonely)


def attribute_purchases_to_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the one view it is credited to: the customer's latest
    view of an offer that was still valid, so credits add up across offers.

    Times are whole hours. Of the views of one customer, hour and duration only
    the last counts, and purchases of one hour share their credit, so the join
    meets a bounded number of views per purchase hour however active a customer is.
    """
    offers = read_offers(spark, data_dir)
    events = _window_events(spark, data_dir)
    views = offer_views(offers, events, None).groupBy(
        "customer_id", F.col("time").alias("view_time"), "duration").agg(
        F.max(F.struct("event_id", "offer_id")).alias("view"))
    purchases = transactions_of(events)
    hours = purchases.select("customer_id", "time").dropna().distinct()
    credit = window_pairs(views, hours, key="customer_id", start="view_time", width="duration",
                          time="time", bucket_width=window_bucket_hours(offers)) \
        .groupBy("customer_id", "time").agg(F.max(F.struct("view_time", "view")).alias("latest"))
    return purchases.join(credit, ["customer_id", "time"], "left").select(
        "event_id", "customer_id", "time", F.col("latest.view.event_id").alias("view_event_id"),
        F.col("latest.view.offer_id").alias("offer_id"))


# ---------------------------------------------------------------- member features and reports

def clear_age_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    return clear_age(read_members(spark, data_dir)).select("customer_id", "age", "income")


def income_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_members(spark, data_dir).select(
        "customer_id", "income", income_bucket(F.col("income")).alias("income_bucket"))


def age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return clear_age(read_members(spark, data_dir)).select(
        "customer_id", "age", age_group(F.col("age")).alias("age_group"))


def income_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = value_counts(income_buckets(spark, data_dir), "income_bucket", "customer_count")
    return counts.orderBy(F.col("income_bucket").asc_nulls_last())


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = value_counts(age_groups(spark, data_dir), "age_group", "customer_count")
    return counts.orderBy(F.col("age_group").asc_nulls_last())


def sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members aged 118 before ('raw') and after ('cleared') clearing the marker."""
    members = read_members(spark, data_dir)

    def still_marked(frame: DataFrame, stage: str) -> DataFrame:
        return frame.agg(F.count_if(F.col("age") == UNKNOWN_AGE).cast("bigint")
                         .alias("should_be_zero")).select(F.lit(stage).alias("stage"), "should_be_zero")

    return still_marked(members, "raw").unionByName(still_marked(clear_age(members), "cleared"))


# ---------------------------------------------------------------- event reports

def event_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_day_and_hour(read_events(spark, data_dir)).select("event_id", "time", "day",
                                                                  "hour_of_day")


def event_time_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_time_interval(read_events(spark, data_dir)).select(
        "event_id", "time", "time_interval", "interval_seconds")


def time_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    featured = with_time_interval(with_day_and_hour(read_events(spark, data_dir)))
    return featured.agg(F.min("day").alias("min_day"), F.max("day").alias("max_day"),
                        F.min("hour_of_day").alias("min_hour"), F.max("hour_of_day").alias("max_hour"),
                        F.count_if(F.col("time_interval").isNull()).alias("null_intervals"))


def transactions_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = with_day_and_hour(read_events(spark, data_dir, F.col("event_type") == TRANSACTION))
    return txns.groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("transactions"),
                                           F.count_distinct("customer_id").alias("customers"))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(read_events(spark, data_dir, columns=("event_type",)), "event_type", "event_count")


def event_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremes over every delivered row; copies cannot move them, so no de-duplication."""
    return column_ranges(read_event_log(spark, data_dir), ["time", "logged_at", "event_id"])


def daily_event_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = with_day_and_hour(read_events(spark, data_dir))
    return daily.groupBy("day", "event_type").agg(F.count(F.lit(1)).alias("event_count"),
                                                  F.count_distinct("customer_id").alias("customers"))


def customer_offer_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_events(spark, data_dir, F.col("offer_id").isNotNull())
    kind = F.col("event_type")
    return events.groupBy("customer_id", "offer_id").agg(
        F.count_if(kind == RECEIVED).alias("received_count"),
        F.count_if(kind == VIEWED).alias("viewed_count"),
        F.count_if(kind == COMPLETED).alias("completed_count"),
        F.min(F.when(kind == RECEIVED, F.col("time"))).alias("first_received"),
        F.min(F.when(kind == VIEWED, F.col("time"))).alias("first_viewed"),
        F.min(F.when(kind == COMPLETED, F.col("time"))).alias("first_completed"))


def offer_response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer: members who viewed and who completed it,
    with the average and median hours from first receipt to first view and to
    first completion (negative when a view precedes the receipt). A member
    without a recorded receipt counts, but has no delay.

    First times are taken per member and offer (one partial aggregate), so the
    per-offer statistics read one row per pair, and the exact median keeps a
    count per distinct delay, which the campaign's hour range bounds.
    """
    journeys = customer_offer_journey(spark, data_dir)
    to_view = F.col("first_viewed") - F.col("first_received")
    to_complete = F.col("first_completed") - F.col("first_received")
    return journeys.groupBy("offer_id").agg(
        F.count("first_viewed").alias("viewed_pairs"),
        F.avg(to_view).alias("avg_hours_to_view"),
        F.median(to_view).cast("double").alias("median_hours_to_view"),
        F.count("first_completed").alias("completed_pairs"),
        F.avg(to_complete).alias("avg_hours_to_complete"),
        F.median(to_complete).cast("double").alias("median_hours_to_complete"))


def completions_without_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer: completions, and how many had no earlier (or same-hour) view
    of that offer by the same member, i.e. completions the offer cannot have
    influenced.

    Each completion is matched to its member's first view of the offer (one
    row per member and offer), never to every view.
    """
    events = read_events(spark, data_dir, F.col("event_type").isin(VIEWED, COMPLETED)
                         & F.col("offer_id").isNotNull())
    first_views = (events.filter(F.col("event_type") == VIEWED).groupBy("customer_id", "offer_id")
                   .agg(F.min("time").alias("_first_view")))
    completions = events.filter(F.col("event_type") == COMPLETED).join(
        first_views, ["customer_id", "offer_id"], "left")
    seen = F.col("_first_view").isNotNull() & (F.col("_first_view") <= F.col("time"))
    return completions.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("completions"),
        F.count_if(seen).alias("completed_after_view"),
        F.count_if(~seen).alias("completed_without_view"))


def member_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: purchases, offer responses and first/last purchase time.

    Events are aggregated per customer before the join, so the join carries
    one row per customer, not one per event.
    """
    kind = F.col("event_type")
    per_customer = read_events(spark, data_dir, columns=("customer_id", "event_type", "time")).groupBy("customer_id").agg(
        F.count_if(kind == TRANSACTION).alias("transactions"),
        F.count_if(kind == RECEIVED).alias("offers_received"),
        F.count_if(kind == VIEWED).alias("offers_viewed"),
        F.count_if(kind == COMPLETED).alias("offers_completed"),
        F.min(F.when(kind == TRANSACTION, F.col("time"))).alias("first_transaction"),
        F.max(F.when(kind == TRANSACTION, F.col("time"))).alias("last_transaction"))
    joined = read_members(spark, data_dir).select("customer_id").join(per_customer, "customer_id", "left")
    counts = ("transactions", "offers_received", "offers_viewed", "offers_completed")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in counts}) \
        .select("customer_id", *counts, "first_transaction", "last_transaction")


def offer_funnel_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts, views and completions per offer, age band and income bracket."""
    members = labeled_members(read_members(spark, data_dir)).select(
        "customer_id", "age_group", "income_bucket")
    offers = read_offers(spark, data_dir).select("offer_id")
    kind = F.col("event_type")
    totals = ("total_received", "total_viewed", "total_completed")
    # Counted per member and offer first, so the member join carries one row
    # per pair instead of one per event (and a very active member is
    # already reduced map-side).
    per_member = (read_events(spark, data_dir, F.col("offer_id").isNotNull())
                  .join(offers, "offer_id", "left_semi")
                  .groupBy("customer_id", "offer_id").agg(
                      F.count_if(kind == RECEIVED).alias(totals[0]),
                      F.count_if(kind == VIEWED).alias(totals[1]),
                      F.count_if(kind == COMPLETED).alias(totals[2])))
    counts = per_member.join(members, "customer_id").groupBy("offer_id", "age_group", "income_bucket") \
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in totals])
    return counts.withColumn("completion_rate_pct",
                             round_div(F.col("total_completed"), F.col("total_received"), 100))


def approx_distinct_viewers_per_offer(spark: SparkSession, data_dir: str,
                                      relative_error: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewers per offer: fixed-size sketches
    (about 48 KB per offer at this error) merged map-side, no shuffle of
    customer ids. The tight error keeps small offers, where a register
    collision would cost a whole viewer, within a few percent."""
    views = read_event_log(spark, data_dir).filter(
        (F.col("event_type") == VIEWED) & F.col("offer_id").isNotNull())
    return views.groupBy("offer_id").agg(
        F.approx_count_distinct("customer_id", relative_error).cast("bigint").alias("approx_viewers"))


# ---------------------------------------------------------------- references

def orphan_events_of(events: DataFrame, members: DataFrame, offers: DataFrame) -> DataFrame:
    """Events whose member or offer does not exist: event_id, fk_name, missing_id."""
    no_member = events.join(members.select("customer_id"), "customer_id", "left_anti").select(
        "event_id", F.lit("customer").alias("fk_name"), F.col("customer_id").alias("missing_id"))
    no_offer = (events.filter(F.col("offer_id").isNotNull())
                .join(offers.select("offer_id"), "offer_id", "left_anti")
                .select("event_id", F.lit("offer").alias("fk_name"),
                        F.col("offer_id").alias("missing_id")))
    return no_member.unionByName(no_offer)


def orphan_offer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_events_of(read_events(spark, data_dir), read_members(spark, data_dir),
                            read_offers(spark, data_dir))
