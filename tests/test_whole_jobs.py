"""Whole loads: tables found finished, a campaign warehouse and its views. All rows are made up."""

import pytest

from loadstar.plans.campaign import offer_summary_of
from loadstar.plans.campaign_jobs import KeyViolation, load_campaign_warehouse
from loadstar.plans.warehouse_load import resume_load
from tests.builders import MEMBER_SCHEMA, OFFER_SCHEMA, event_frame, export_frame


def test_a_second_start_reports_the_tables_it_skipped(spark, out_dir):
    export_frame(spark, [{}]).write.parquet(f"{out_dir}/lines.parquet")
    for skipped in (False, True):
        rows = resume_load(spark, f"{out_dir}/lines.parquet", f"{out_dir}/warehouse").collect()
        assert len(rows) == 7 and all(tuple(r)[1:] == (skipped, 1) for r in rows)


def campaign(spark, folder, members):
    spark.createDataFrame(members, MEMBER_SCHEMA).write.parquet(f"{folder}/members.parquet")
    spark.createDataFrame([(1, "informational", 0, 0, 10), (2, "bogo", 5, 5, 24)], OFFER_SCHEMA).write.parquet(f"{folder}/offers.parquet")
    events = event_frame(spark, [("offer received", 1, 1, 0), ("offer viewed", 1, 1, 25), ("transaction", 1, None, 30),
                                 ("offer viewed", 9, 99, 1), ("transaction", 2, None, -2)])
    events.union(events.where("event_id < 3")).write.parquet(f"{folder}/offer_events.parquet")


def test_campaign_warehouse_checks_what_it_stored(spark, out_dir):
    campaign(spark, out_dir, [(1, 30, 40000), (2, 118, None)])
    checks = dict(map(tuple, load_campaign_warehouse(spark, out_dir, f"{out_dir}/w").collect()))
    assert checks == {"members": 2, "members_aged_118": 0, "offers": 2, "orphan_events": 1, "events": 4, "min_day": 0,
                      "max_day": 1, "min_hour": -2, "max_hour": 6, "null_intervals": 0}
    offers, events = (spark.read.parquet(f"{out_dir}/w/{name}") for name in ("offers", "events"))
    assert spark.table("offer_summary").collect() == offer_summary_of(offers, events).collect()
    assert [(r[0], r[3], r[4]) for r in spark.table("informational_influence").collect()] == [(1, 1, 1)]


def test_nothing_is_written_when_a_key_repeats(spark, out_dir):
    campaign(spark, out_dir, [(1, 30, 40000), (1, 31, None)])
    with pytest.raises(KeyViolation):
        load_campaign_warehouse(spark, out_dir, f"{out_dir}/w")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{out_dir}/w/offers")
