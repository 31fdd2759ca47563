"""Restarts and reruns: streams resume, loads skip committed tables, merges are idempotent."""

import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadstar.operators.keys import add_surrogate_key
from loadstar.plans import logistics
from loadstar.plans.campaign import offer_summary_of
from loadstar.plans.warehouse_load import load_warehouse, merge_by_key, table_schema
from loadstar.sources.export import EXPORT_NAMES, read_export
from loadstar.sources.tables import read_by_year, upsert_year_partitions, write_by_year, write_once
from loadstar.streaming.events import ingest_events, offer_counts_stream, event_stream
from loadstar.streaming.export import ingest_order_lines, order_lines_table
from loadstar.streaming.snapshots import latest_snapshot, write_snapshots
from tests.builders import OFFER_SCHEMA, export_frame, event_frame


def drop_file(df, folder, name):
    """Place one Parquet file with the frame's rows and types in a landing folder."""
    pq.write_table(df.toArrow(), os.path.join(folder, name))


def test_event_stream_resumes_and_ignores_late_copies(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    first = event_frame(spark, [("offer received", 1, 1, 0), ("offer viewed", 1, 1, 2), ("transaction", 1, None, 3)])
    drop_file(first.union(first.filter("event_id = 2")), landing, "part-1.parquet")
    ingest_events(spark, landing, f"{out_dir}/events", f"{out_dir}/ck").awaitTermination()
    # Later delivery: a re-sent copy of event 2 and two new events (made up for the test).
    later = event_frame(spark, [("offer received", 1, 1, 0), ("offer viewed", 1, 1, 2), ("transaction", 1, None, 3),
                                ("offer completed", 1, 1, 4), ("transaction", 2, None, 700)])
    drop_file(later.filter("event_id >= 2"), landing, "part-2.parquet")
    ingest_events(spark, landing, f"{out_dir}/events", f"{out_dir}/ck").awaitTermination()
    ids = sorted(r[0] for r in spark.read.parquet(f"{out_dir}/events").select("event_id").collect())
    assert ids == [1, 2, 3, 4, 5]


def test_running_offer_counts_match_batch_after_restart(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    events = event_frame(spark, [("offer received", c, 1 + c % 2, 0) for c in range(6)]
                         + [("offer completed", c, 1 + c % 2, 5) for c in range(3)])
    drop_file(events.filter("event_id <= 4"), landing, "a.parquet")
    counts = offer_counts_stream(event_stream(spark, landing))
    write_snapshots(counts, f"{out_dir}/counts", f"{out_dir}/ck").awaitTermination()
    drop_file(events.filter("event_id >= 3"), landing, "b.parquet")
    counts = offer_counts_stream(event_stream(spark, landing))
    write_snapshots(counts, f"{out_dir}/counts", f"{out_dir}/ck").awaitTermination()
    latest = latest_snapshot(spark, f"{out_dir}/counts", "offer_id bigint")
    offers = spark.createDataFrame([(1, "bogo", 1, 1, 24), (2, "discount", 1, 1, 24)], OFFER_SCHEMA)
    from loadstar.plans.campaign import summary_from_counts
    assert summary_from_counts(offers, latest).collect() == offer_summary_of(offers, events).collect()


def test_streamed_order_lines_keep_the_first_line_across_batches(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    raw = export_frame(spark, [{"order_item_id": "1", "quantity": "1"}, {"order_item_id": "1", "quantity": "2"},
                               {"order_item_id": "2", "quantity": "3"}])
    drop_file(raw.filter("source_row >= 2"), landing, "a.parquet")
    ingest_order_lines(spark, landing, f"{out_dir}/changes", f"{out_dir}/ck").awaitTermination()
    drop_file(raw.filter("source_row = 1"), landing, "b.parquet")
    ingest_order_lines(spark, landing, f"{out_dir}/changes", f"{out_dir}/ck").awaitTermination()
    got = {r["order_item_id"]: r["quantity"] for r in order_lines_table(spark, f"{out_dir}/changes").collect()}
    assert got == {1: 1, 2: 3}


def test_surrogate_ids_are_gap_free(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/offer_events.parquet").distinct().repartition(5)
    ids = [r[0] for r in add_surrogate_key(events, "sid").select("sid").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_load_rerun_skips_committed_tables(spark, data_dir, out_dir):
    path = f"{data_dir}/export_lines.parquet"
    first = sorted(tuple(r) for r in load_warehouse(spark, path, out_dir).collect())
    second = sorted(tuple(r) for r in load_warehouse(spark, path, out_dir).collect())
    assert first == second
    assert all(r[1] == r[2] + r[3] for r in first)
    orders = read_by_year(spark, f"{out_dir}/orders", table_schema("orders"))
    assert orders.count() == dict((r[0], r[2]) for r in first)["orders"]
    assert {r[0] for r in orders.select("year_partition").distinct().collect()} <= {"2024", "2025", "2026", "default"}


def test_write_once_refuses_unfinished_folder(spark, out_dir):
    os.makedirs(f"{out_dir}/t")
    with open(f"{out_dir}/t/part-00000.parquet", "wb") as handle:
        handle.write(b"partial")
    with pytest.raises(RuntimeError):
        write_once(spark.range(3), f"{out_dir}/t")
    assert write_once(spark.range(3), f"{out_dir}/u") is True
    assert write_once(spark.range(3), f"{out_dir}/u") is False


def test_csv_export_keeps_order_and_types(spark, out_dir):
    raw = export_frame(spark, [{"order_item_id": str(i), "customer_name": f'Name "{i}", Jr'} for i in range(1, 30)])
    csv = os.path.join(out_dir, "export.csv")
    raw.toPandas()[list(EXPORT_NAMES)].to_csv(csv, index=False)
    typed = read_export(spark, csv, fmt="csv")
    got = [(r["order_item_id"], r["customer_name"]) for r in typed.orderBy("source_row").collect()]
    assert got == [(i, f'Name "{i}", Jr') for i in range(1, 30)]


def test_year_upsert_is_idempotent(spark, data_dir, out_dir):
    path = f"{out_dir}/orders"
    stored = logistics.split_tables(spark, data_dir)["orders"]
    write_by_year(stored, path, "order_date")
    later = stored.limit(50).withColumn("order_status", F.lit("Cancelled")) \
        .withColumn("order_date", F.lit(datetime.date(2026, 6, 30)))
    for _ in range(2):
        upsert_year_partitions(spark, path, table_schema("orders"), later, ["order_id"], "order_date")
    merged = read_by_year(spark, path, table_schema("orders")).drop("year_partition")
    expected = merge_by_key(stored, later, ["order_id"])
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
