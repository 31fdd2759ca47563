"""Campaign reports on hand-built rows, boundaries, and the window join against brute force."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from loadstar.functions.numeric import round_div
from loadstar.operators.analytics import window_cover
from loadstar.plans.campaign import (age_group, clear_age, income_bucket, influence_of,
                                     offer_summary_of, with_day_and_hour, with_time_interval)
from tests.builders import MEMBER_SCHEMA, OFFER_SCHEMA, event_frame

OFFERS = [(1, "bogo", 5, 5, 48), (2, "informational", 0, 0, 24), (3, "discount", 10, 2, 48),
          (4, "informational", 0, 0, 24)]
EVENTS = ([("offer received", c, o, 0) for c, o in [(1, 1), (2, 1), (3, 1), (1, 2), (2, 4)]]
          + [("offer viewed", c, o, t) for c, o, t in [(1, 1, 5), (1, 2, 10), (1, 2, 20), (2, 2, 50)]]
          + [("offer completed", 1, 1, 6)]
          + [("transaction", 1, None, t) for t in (9, 10, 21, 30, 44, 45)]
          + [("transaction", 3, None, 12)])


def test_offer_summary_order_and_rates(spark):
    offers = spark.createDataFrame(OFFERS, OFFER_SCHEMA)
    rows = offer_summary_of(offers, event_frame(spark, EVENTS)).collect()
    got = [(r["offer_id"], r["total_received"], r["total_viewed"], r["total_completed"],
            r["completion_rate_pct"]) for r in rows]
    assert got == [(1, 3, 1, 1, Decimal("33.33")), (2, 1, 3, 0, Decimal("0.00")),
                   (4, 1, 0, 0, Decimal("0.00")), (3, 0, 0, 0, None)]


def test_informational_influence_counts_each_transaction_once(spark):
    offers = spark.createDataFrame(OFFERS, OFFER_SCHEMA)
    rows = influence_of(offers, event_frame(spark, EVENTS)).collect()
    assert [(r["offer_id"], r["total_viewed"], r["influenced_transactions"], r["transactions_per_view"])
            for r in rows] == [(2, 3, 4, Decimal("1.33"))]


def test_day_hour_and_interval_boundaries(spark):
    times = [0, 23, 24, 50, 719, -1, -25]
    events = event_frame(spark, [("transaction", 1, None, t) for t in times])
    rows = with_time_interval(with_day_and_hour(events)).orderBy("event_id").collect()
    assert [(r["day"], r["hour_of_day"]) for r in rows] == [(0, 0), (0, 23), (1, 0), (2, 2), (29, 23),
                                                            (0, -1), (-1, -1)]
    assert [r["interval_seconds"] for r in rows] == [3600 * t for t in times]
    assert rows[3]["time_interval"].total_seconds() == 50 * 3600


def test_income_and_age_labels(spark):
    members = spark.createDataFrame(
        [(1, 24, 29999), (2, 25, 30000), (3, 34, 60000), (4, 35, 80000), (5, 64, None),
         (6, 65, 120000), (7, 118, None)], MEMBER_SCHEMA)
    rows = clear_age(members).select("customer_id", "age", age_group(F.col("age")).alias("g"),
                                     income_bucket(F.col("income")).alias("b")).orderBy("customer_id").collect()
    assert [r["g"] for r in rows] == ["Under 25", "25–34", "25–34", "35–44", "55–64", "65+", None]
    assert [r["b"] for r in rows] == ["Low Income", "Lower-Mid Income", "Upper-Mid Income", "High Income",
                                      None, "High Income", None]
    assert rows[-1]["age"] is None


def test_round_div_is_exact(spark):
    df = spark.createDataFrame([(23, 160, 100), (201, 200, 1), (1, 0, 1), (-1, 8, 1), (1, 8, 1)],
                               "n bigint, d bigint, f int")
    got = [r[0] for r in df.select(
        F.when(F.col("f") == 100, round_div(F.col("n"), F.col("d"), 100))
        .otherwise(round_div(F.col("n"), F.col("d")))).collect()]
    assert got == [Decimal("14.38"), Decimal("1.01"), None, Decimal("-0.13"), Decimal("0.13")]


def test_window_cover_matches_brute_force(spark):
    rng = random.Random(7)
    windows = [(rng.randint(1, 4), rng.randint(1, 3), rng.randint(-5, 200), rng.choice([0, 1, 24, 48, 100]))
               for _ in range(300)]
    # One very active key, so many windows and points share a customer.
    windows += [(9, rng.randint(1, 3), rng.randint(0, 300), 30) for _ in range(200)]
    points = [(rng.choice([1, 2, 3, 4, 9, 9, 9]), rng.randint(-10, 320), i) for i in range(1500)]
    expected = {(c, g, p) for c, g, s, w in windows for pc, t, p in points if pc == c and s <= t <= s + w}
    wdf = spark.createDataFrame(windows, "customer bigint, grp bigint, start int, width int")
    pdf = spark.createDataFrame(points, "customer bigint, t int, pid bigint")
    got = window_cover(wdf, pdf, key="customer", group=["grp"], start="start", width="width", time="t",
                       point_id="pid", bucket_width=24).collect()
    assert {(r["customer"], r["grp"], r["pid"]) for r in got} == expected
    assert len(got) == len(expected)


def test_window_pairs_matches_brute_force(spark):
    rng = random.Random(11)
    windows = [(i, rng.choice([1, 2, 5, 5]), rng.randint(0, 200), rng.choice([0, 12, 24, 72])) for i in range(300)]
    points = [(rng.choice([1, 2, 5, 5, 5]), rng.randint(-5, 300), 1000 + i) for i in range(800)]
    expected = sorted((wid, pid) for wid, c, s, w in windows for pc, t, pid in points if pc == c and s <= t <= s + w)
    wdf = spark.createDataFrame(windows, "wid bigint, customer bigint, start int, width int")
    pdf = spark.createDataFrame(points, "customer bigint, t int, pid bigint")
    from loadstar.operators.analytics import window_pairs
    got = sorted((r["wid"], r["pid"]) for r in window_pairs(wdf, pdf, "customer", "start", "width", "t", 24).collect())
    assert got == expected
